-- Each user's liked movies (rating at least 3.5) in time order.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
)
SELECT userId, list(movieId ORDER BY "timestamp", movieId, rating) AS items, CAST(count(*) AS INTEGER) AS n_items
FROM v WHERE rating >= 3.5 GROUP BY userId
