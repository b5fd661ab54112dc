-- Distinct valid ratings with the like label.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
)
SELECT userId, movieId, rating, "timestamp", CAST(CASE WHEN rating > 3 THEN 1 ELSE 0 END AS INTEGER) AS label FROM v
