-- Per movie: valid-rating count and its share of all valid ratings.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
)
SELECT movieId, count(*) AS movie_cnt, count(*) / (SELECT count(*) FROM v) AS Percentage
FROM v GROUP BY movieId
