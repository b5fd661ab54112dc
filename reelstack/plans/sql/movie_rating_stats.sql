-- Per rated movie: count, mean and sample deviation, rounded half-even on the binary value.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
)
SELECT movieId, count(*) AS movieRatingCount,
       CAST(printf('%.2f', avg(rating)) AS DOUBLE) AS movieAvgRating,
       coalesce(CAST(printf('%.2f', CASE WHEN count(*) > 1 THEN sqrt(greatest((count(*) * sum(rating*rating) - sum(rating)*sum(rating)) / (count(*) * (count(*) - 1)), 0)) END) AS DOUBLE), 0.0) AS movieStdRating
FROM v GROUP BY movieId
