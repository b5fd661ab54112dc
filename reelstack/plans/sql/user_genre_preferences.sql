-- Each user's five favourite genres over the whole liked history.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), t AS (SELECT movieId, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: length(x) > 0) AS toks FROM movies),
l AS (SELECT v.userId, v."timestamp", v.movieId, v.rating, t.toks FROM v JOIN t USING (movieId) WHERE v.rating > 3),
o AS (SELECT userId, toks, row_number() OVER (PARTITION BY userId ORDER BY "timestamp", movieId, rating) AS rn FROM l),
e AS (SELECT userId, toks[i] AS genre, rn, i FROM o, range(1, len(toks) + 1) AS q(i)),
g AS (SELECT userId, genre, count(*) AS likes, min(rn * 100000 + i) AS fp FROM e GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY likes DESC, fp) AS rank FROM g)
SELECT userId, CAST(rank AS INTEGER) AS rank, genre, likes FROM k WHERE rank <= 5
