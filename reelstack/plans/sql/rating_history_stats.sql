-- Trailing statistics over each rating's up to 100 previous ratings of the user.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), y AS (SELECT movieId, CASE WHEN trim(title, ' ' || chr(9) || chr(13) || chr(10)) IS NOT NULL
           AND length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) >= 6
           AND regexp_matches(substr(trim(title, ' ' || chr(9) || chr(13) || chr(10)), length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) - 4, 4), '^[0-9]{4}$')
      THEN CAST(substr(trim(title, ' ' || chr(9) || chr(13) || chr(10)), length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) - 4, 4) AS INTEGER)
      ELSE 1990 END AS releaseYear FROM movies),
r AS (SELECT v.*, coalesce(y.releaseYear, 1990) AS releaseYear FROM v LEFT JOIN y USING (movieId)),
w AS (
  SELECT userId, movieId, rating, "timestamp",
    count(*) OVER f AS userRatingCnt,
    avg(rating) OVER f AS ar, sqrt(greatest((count(rating) OVER f * sum(rating*rating) OVER f - sum(rating) OVER f * sum(rating) OVER f) / (count(rating) OVER f * (count(rating) OVER f - 1)), 0)) AS sr,
    sqrt(greatest((count(releaseYear) OVER f * sum(releaseYear*releaseYear) OVER f - sum(releaseYear) OVER f * sum(releaseYear) OVER f) / (count(releaseYear) OVER f * (count(releaseYear) OVER f - 1)), 0)) AS sy, avg(releaseYear) OVER f AS ay
  FROM r
  WINDOW f AS (PARTITION BY userId ORDER BY "timestamp", movieId, rating ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
)
SELECT userId, movieId, rating, "timestamp", userRatingCnt,
  CAST(printf('%.2f', ar) AS DOUBLE) AS userAvgRating,
  CAST(printf('%.2f', sr) AS DOUBLE) AS userRatingStddev,
  CAST(printf('%.2f', sy) AS DOUBLE) AS userReleaseYearStddev,
  CAST(trunc(ay) AS INTEGER) AS userAvgReleaseYear
FROM w WHERE userRatingCnt >= 2
