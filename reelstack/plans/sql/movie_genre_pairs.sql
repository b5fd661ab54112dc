-- One row per movie and genre token occurrence.
SELECT movieId, CAST(pos AS INTEGER) AS pos, toks[pos] AS genre
FROM (SELECT movieId, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: length(x) > 0) AS toks FROM movies) m,
     range(1, len(toks) + 1) AS r(pos)
