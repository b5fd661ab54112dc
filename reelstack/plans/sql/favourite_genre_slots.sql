-- Five most frequent genres of the liked movies in each rating's trailing 100-rating frame.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), t AS (SELECT movieId, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: length(x) > 0) AS toks FROM movies),
r AS (SELECT v.*, coalesce(t.toks, []) AS toks FROM v LEFT JOIN t USING (movieId)),
w AS (
  SELECT userId, movieId, rating, "timestamp", count(*) OVER f AS n,
    flatten(list_filter(list(CASE WHEN rating > 3 THEN toks END) OVER f, lambda x: x IS NOT NULL)) AS lt
  FROM r WINDOW f AS (PARTITION BY userId ORDER BY "timestamp", movieId, rating ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
), x AS (SELECT * FROM w WHERE n >= 2),
e AS (SELECT userId, movieId, rating, "timestamp", lt[i] AS tok, i AS pos FROM x, range(1, len(lt) + 1) AS q(i)),
g AS (SELECT userId, movieId, rating, "timestamp", tok, count(*) AS c, min(pos) AS fp FROM e GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY userId, movieId, rating, "timestamp" ORDER BY c DESC, fp) AS rk FROM g),
pv AS (SELECT userId, movieId, rating, "timestamp",
  max(CASE WHEN rk = 1 THEN tok END) AS userGenre1, max(CASE WHEN rk = 2 THEN tok END) AS userGenre2,
  max(CASE WHEN rk = 3 THEN tok END) AS userGenre3, max(CASE WHEN rk = 4 THEN tok END) AS userGenre4,
  max(CASE WHEN rk = 5 THEN tok END) AS userGenre5 FROM k GROUP BY ALL)
SELECT x.userId, x.movieId, x.rating, x."timestamp", pv.userGenre1, pv.userGenre2, pv.userGenre3, pv.userGenre4, pv.userGenre5
FROM x LEFT JOIN pv USING (userId, movieId, rating, "timestamp")
