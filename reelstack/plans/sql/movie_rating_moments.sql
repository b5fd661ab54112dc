-- Per rated movie: unrounded mean, sample variance and count.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
)
SELECT movieId, avg(rating) AS AvgRating, var_samp(rating) AS RatingVar, count(*) AS ratingCnt
FROM v GROUP BY movieId
