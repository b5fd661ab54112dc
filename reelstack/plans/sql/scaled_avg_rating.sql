-- Min-max scaled mean rating of each rated movie.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), a AS (SELECT movieId, avg(rating) AS AvgRating FROM v GROUP BY movieId),
mm AS (SELECT min(AvgRating) AS lo, max(AvgRating) AS hi FROM a)
SELECT movieId, AvgRating, CASE WHEN hi = lo THEN 0.5 ELSE (AvgRating - lo) / (hi - lo) END AS ScaledAvgRating FROM a, mm
