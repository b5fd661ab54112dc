-- The first five liked movies of each rating's trailing 100-rating frame.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), w AS (
  SELECT userId, movieId, rating, "timestamp", count(*) OVER f AS n,
    list(CASE WHEN rating > 3 THEN movieId END) OVER f AS l
  FROM v
  WINDOW f AS (PARTITION BY userId ORDER BY "timestamp", movieId, rating ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
), x AS (SELECT *, list_filter(l, lambda e: e IS NOT NULL) AS ll FROM w WHERE n >= 2)
SELECT userId, movieId, rating, "timestamp", ll[1] AS userRatedMovie1, ll[2] AS userRatedMovie2,
  ll[3] AS userRatedMovie3, ll[4] AS userRatedMovie4, ll[5] AS userRatedMovie5
FROM x
