-- Row counts per validity problem over all rating rows.
WITH g AS (
  SELECT userId, movieId, rating, "timestamp", count(*) AS n FROM ratings GROUP BY ALL
), t AS (SELECT count(*) AS total FROM ratings),
c AS (
  SELECT
    coalesce(sum(n) FILTER (WHERE rating IS NULL), 0) AS null_rating,
    coalesce(sum(n) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)), 0) AS bad_rating,
    coalesce(sum(n) FILTER (WHERE "timestamp" IS NULL), 0) AS null_timestamp,
    coalesce(sum(n) FILTER (WHERE "timestamp" IS NOT NULL AND ("timestamp" < 0 OR "timestamp" >= 10000000000)), 0) AS bad_timestamp,
    coalesce(sum(n - 1), 0) AS repeated_row,
    coalesce(sum(n) FILTER (WHERE movieId NOT IN (SELECT movieId FROM movies)), 0) AS unknown_movie,
    count(*) FILTER (WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND "timestamp" >= 0 AND "timestamp" < 10000000000) AS valid
  FROM g
)
SELECT problem, CAST(rows AS BIGINT) AS rows, rows / (SELECT total FROM t) AS share
FROM c UNPIVOT (rows FOR problem IN (null_rating, bad_rating, null_timestamp, bad_timestamp, repeated_row, unknown_movie, valid))
