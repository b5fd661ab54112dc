-- Every valid rating with the number of valid ratings of its user.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
)
SELECT userId, movieId, rating, "timestamp", count(*) OVER (PARTITION BY userId) AS user_total FROM v
