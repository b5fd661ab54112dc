-- Exact quantile buckets (up to 100) of each rated movie's rating count.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), c AS (SELECT movieId, count(*) AS ratingCnt FROM v GROUP BY movieId),
n AS (SELECT count(*) AS n FROM c),
sp AS (
  SELECT DISTINCT (SELECT min(c2.ratingCnt) FROM c c2 WHERE (SELECT count(*) FROM c c3 WHERE c3.ratingCnt <= c2.ratingCnt) * 100 >= i * (SELECT n FROM n)) AS q
  FROM range(1, 100) AS r(i)
)
SELECT movieId, ratingCnt, CAST((SELECT count(*) FROM sp WHERE q <= c.ratingCnt) AS INTEGER) AS ratingCntBucket FROM c
