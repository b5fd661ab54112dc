-- Multi-hot index sets under the frequency-ordered genre index.
WITH m AS (SELECT movieId, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: length(x) > 0) AS toks FROM movies),
f AS (SELECT tok, count(*) AS c FROM (SELECT unnest(toks) AS tok FROM m) GROUP BY tok),
ix AS (SELECT tok, CAST(row_number() OVER (ORDER BY c DESC, tok) - 1 AS INTEGER) AS i FROM f),
e AS (SELECT m.movieId, ix.i FROM m, unnest(m.toks) AS u(tok) JOIN ix ON ix.tok = u.tok)
SELECT movieId, list_sort(list_distinct(list(i))) AS genreIndices,
  CAST((SELECT count(*) FROM ix) AS INTEGER) AS IndexSize
FROM e GROUP BY movieId
