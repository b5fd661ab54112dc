-- Valid data lines of the landed rating files, parsed to typed ratings.
WITH c AS (
  SELECT path, line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS l
  FROM rating_files
), f AS (
  SELECT path, line_no, l, string_split(l, ',') AS p FROM c
  WHERE l <> 'userId,movieId,rating,timestamp' AND trim(l, ' ' || chr(9)) <> ''
), g AS (
  SELECT path, line_no, len(p) AS n,
    regexp_replace(trim(p[1], ' '), '^"(.*)"$', '\1') AS u,
    regexp_replace(trim(p[2], ' '), '^"(.*)"$', '\1') AS m,
    regexp_replace(trim(p[3], ' '), '^"(.*)"$', '\1') AS r,
    regexp_replace(trim(p[4], ' '), '^"(.*)"$', '\1') AS t
  FROM f
)
SELECT path, line_no, CAST(u AS BIGINT) AS userId, CAST(m AS BIGINT) AS movieId,
       CAST(r AS DOUBLE) AS rating, CAST(t AS BIGINT) AS "timestamp"
FROM g
WHERE n = 4
  AND regexp_matches(u, '^-?[0-9]+$') AND regexp_matches(m, '^-?[0-9]+$')
  AND regexp_matches(r, '^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
  AND TRY_CAST(r AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  AND regexp_matches(t, '^-?[0-9]+$') AND TRY_CAST(t AS BIGINT) >= 0 AND TRY_CAST(t AS BIGINT) < 10000000000
