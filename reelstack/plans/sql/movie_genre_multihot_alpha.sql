-- Multi-hot positions over the alphabetical genre vocabulary for every movie.
WITH m AS (SELECT movieId, title, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: length(x) > 0) AS toks FROM movies),
vo AS (SELECT tok, CAST(row_number() OVER (ORDER BY tok) - 1 AS INTEGER) AS i FROM (SELECT DISTINCT unnest(toks) AS tok FROM m)),
e AS (SELECT m.movieId, vo.i FROM m, unnest(m.toks) AS u(tok) JOIN vo ON vo.tok = u.tok),
g AS (SELECT movieId, list_sort(list_distinct(list(i))) AS genre_positions FROM e GROUP BY movieId)
SELECT m.movieId, m.title, g.genre_positions, CAST((SELECT count(*) FROM vo) AS INTEGER) AS vocab_size
FROM m LEFT JOIN g USING (movieId)
