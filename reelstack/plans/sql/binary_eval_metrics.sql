-- Log loss, accuracy and ROC AUC of the stand-in score on the test rows.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), bnd AS (
  SELECT min("timestamp") AS t FROM (
    SELECT "timestamp", count(*) OVER (ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
           count(*) OVER () AS n FROM v) WHERE c * 5 >= n * 4
), s AS (SELECT v.*, CASE WHEN "timestamp" <= (SELECT t FROM bnd) THEN 'train' ELSE 'test' END AS split FROM v),
m AS (SELECT movieId, avg(rating) / 5.0 AS p FROM s WHERE split = 'train' GROUP BY movieId),
sc AS (SELECT s.userId, s.movieId, s.rating, s."timestamp", CASE WHEN s.rating > 3 THEN 1 ELSE 0 END AS y, coalesce(m.p, 0.5) AS p
       FROM s LEFT JOIN m USING (movieId) WHERE s.split = 'test'),
h AS (SELECT p, sum(y) AS pos, sum(1 - y) AS neg FROM sc GROUP BY p),
hc AS (SELECT p, pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM h)
SELECT count(*) AS rows, CAST(sum(y) AS BIGINT) AS positives,
  avg(-(y * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7)))) AS log_loss,
  avg(CASE WHEN (p > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
  (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) END FROM hc) AS roc_auc
FROM sc
