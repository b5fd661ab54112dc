-- Each user's element-wise sum of the vectors of every rated movie.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), e AS (SELECT v.userId, iv.emb FROM v JOIN item_vectors iv USING (movieId)),
d AS (SELECT userId, i, sum(CAST(emb[i] AS DOUBLE)) AS s, count(*) AS n FROM e, range(1, 11) AS q(i) GROUP BY ALL)
SELECT userId, list(s ORDER BY i) AS emb, max(n) AS n_rated FROM d GROUP BY userId
