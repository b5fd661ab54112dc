-- Every valid rating with label, popularity and its movie's features.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), s AS (
  SELECT movieId, count(*) AS c, count(*) / (SELECT count(*) FROM v) AS pct,
         CAST(printf('%.2f', avg(rating)) AS DOUBLE) AS a,
         coalesce(CAST(printf('%.2f', CASE WHEN count(*) > 1 THEN sqrt(greatest((count(*) * sum(rating*rating) - sum(rating)*sum(rating)) / (count(*) * (count(*) - 1)), 0)) END) AS DOUBLE), 0.0) AS d
  FROM v GROUP BY movieId
), m AS (SELECT movieId, title, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: length(x) > 0) AS toks FROM movies),
mm AS (SELECT movieId, toks, CASE WHEN trim(title, ' ' || chr(9) || chr(13) || chr(10)) IS NOT NULL
           AND length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) >= 6
           AND regexp_matches(substr(trim(title, ' ' || chr(9) || chr(13) || chr(10)), length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) - 4, 4), '^[0-9]{4}$')
      THEN CAST(substr(trim(title, ' ' || chr(9) || chr(13) || chr(10)), length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) - 4, 4) AS INTEGER)
      ELSE 1990 END AS releaseYear FROM m)
SELECT v.userId, v.movieId, v.rating, v."timestamp",
       CAST(CASE WHEN v.rating > 3 THEN 1 ELSE 0 END AS INTEGER) AS label,
       s.c AS movie_cnt, s.pct AS Percentage,
       CASE WHEN len(mm.toks) > 0 THEN CAST(len(mm.toks) AS BIGINT) END AS genres_cnt,
       mm.toks[1] AS movieGenre1, mm.toks[2] AS movieGenre2, mm.toks[3] AS movieGenre3,
       coalesce(mm.releaseYear, 1990) AS releaseYear,
       s.c AS movieRatingCount, s.a AS movieAvgRating, s.d AS movieStdRating
FROM v JOIN s USING (movieId) LEFT JOIN mm USING (movieId)
