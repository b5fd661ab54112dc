-- Movie statistics from train-period ratings only.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), bnd AS (
  SELECT min("timestamp") AS t FROM (
    SELECT "timestamp", count(*) OVER (ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
           count(*) OVER () AS n FROM v) WHERE c * 5 >= n * 4
), s AS (SELECT v.*, CASE WHEN "timestamp" <= (SELECT t FROM bnd) THEN 'train' ELSE 'test' END AS split FROM v)
SELECT movieId, count(*) AS movieRatingCount,
  CAST(printf('%.2f', avg(rating)) AS DOUBLE) AS movieAvgRating,
  coalesce(CAST(printf('%.2f', CASE WHEN count(*) > 1 THEN sqrt(greatest((count(*) * sum(rating*rating) - sum(rating)*sum(rating)) / (count(*) * (count(*) - 1)), 0)) END) AS DOUBLE), 0.0) AS movieStdRating
FROM s WHERE split = 'train' GROUP BY movieId
