-- Word counts per one-second arrival batch of the de-duplicated feed.
WITH l AS (SELECT DISTINCT line_id, received_at, value FROM feed_lines),
t AS (SELECT date_trunc('second', received_at) AS batch_start, unnest(string_split(value, ' ')) AS word FROM l)
SELECT batch_start, word, count(*) AS count FROM t GROUP BY ALL
