-- Genre tokens indexed by descending frequency, ties by code points.
WITH t AS (SELECT unnest(list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: length(x) > 0)) AS genre FROM movies),
f AS (SELECT genre, count(*) AS frequency FROM t GROUP BY genre)
SELECT genre, CAST(row_number() OVER (ORDER BY frequency DESC, genre) - 1 AS INTEGER) AS genreIndex, frequency
FROM f
