-- Dot product of each rating's movie vector with its user's summed vector.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), e AS (SELECT v.userId, iv.emb FROM v JOIN item_vectors iv USING (movieId)),
d AS (SELECT userId, i, sum(CAST(emb[i] AS DOUBLE)) AS s FROM e, range(1, 11) AS q(i) GROUP BY ALL),
u AS (SELECT userId, list(s ORDER BY i) AS ue FROM d GROUP BY userId)
SELECT v.userId, v.movieId, v.rating, v."timestamp",
  CASE WHEN iv.emb IS NOT NULL THEN list_dot_product(CAST(iv.emb AS DOUBLE[]), u.ue) END AS score
FROM v LEFT JOIN item_vectors iv USING (movieId) LEFT JOIN u USING (userId)
