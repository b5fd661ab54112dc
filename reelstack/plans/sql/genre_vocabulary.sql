-- Distinct genre tokens in code-point order with positions and vocabulary size.
WITH t AS (SELECT DISTINCT unnest(list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: length(x) > 0)) AS genre FROM movies)
SELECT genre, CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS position,
       CAST((SELECT count(*) FROM t) AS INTEGER) AS vocab_size
FROM t
