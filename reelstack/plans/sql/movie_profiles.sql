-- One profile per catalog movie: year, genre count, first genres, rounded statistics.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), s AS (
  SELECT movieId, count(*) AS c, CAST(printf('%.2f', avg(rating)) AS DOUBLE) AS a,
         coalesce(CAST(printf('%.2f', CASE WHEN count(*) > 1 THEN sqrt(greatest((count(*) * sum(rating*rating) - sum(rating)*sum(rating)) / (count(*) * (count(*) - 1)), 0)) END) AS DOUBLE), 0.0) AS d
  FROM v GROUP BY movieId
), m AS (SELECT movieId, title, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: length(x) > 0) AS toks FROM movies)
SELECT m.movieId, CASE WHEN trim(title, ' ' || chr(9) || chr(13) || chr(10)) IS NOT NULL
           AND length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) >= 6
           AND regexp_matches(substr(trim(title, ' ' || chr(9) || chr(13) || chr(10)), length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) - 4, 4), '^[0-9]{4}$')
      THEN CAST(substr(trim(title, ' ' || chr(9) || chr(13) || chr(10)), length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) - 4, 4) AS INTEGER)
      ELSE 1990 END AS releaseYear,
       CASE WHEN len(toks) > 0 THEN CAST(len(toks) AS BIGINT) END AS genres_cnt,
       toks[1] AS movieGenre1, toks[2] AS movieGenre2, toks[3] AS movieGenre3,
       coalesce(s.c, 0) AS movieRatingCount, coalesce(s.a, 0.0) AS movieAvgRating, coalesce(s.d, 0.0) AS movieStdRating
FROM m LEFT JOIN s USING (movieId)
