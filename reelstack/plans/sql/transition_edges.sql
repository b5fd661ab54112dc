-- Adjacent liked-movie pairs with counts and transition probabilities.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), q AS (
  SELECT movieId AS src, lead(movieId) OVER (PARTITION BY userId ORDER BY "timestamp", movieId, rating) AS dst
  FROM v WHERE rating >= 3.5
), c AS (SELECT src, dst, count(*) AS cnt FROM q WHERE dst IS NOT NULL GROUP BY ALL)
SELECT src, dst, cnt, cnt / sum(cnt) OVER (PARTITION BY src) AS prob FROM c
