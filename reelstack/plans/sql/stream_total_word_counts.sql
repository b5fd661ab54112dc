-- Total count per word over the de-duplicated feed.
WITH l AS (SELECT DISTINCT line_id, received_at, value FROM feed_lines),
t AS (SELECT unnest(string_split(value, ' ')) AS word FROM l)
SELECT word, count(*) AS count FROM t GROUP BY ALL
