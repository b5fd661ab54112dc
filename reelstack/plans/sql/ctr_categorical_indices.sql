-- Bounded integer indices of ids and the first three movie genres.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), mi AS (SELECT movieId, CAST(row_number() OVER (ORDER BY movieId) AS INTEGER) AS movie_idx FROM (SELECT DISTINCT movieId FROM v)),
ui AS (SELECT userId, CAST(row_number() OVER (ORDER BY userId) AS INTEGER) AS user_idx FROM (SELECT DISTINCT userId FROM v)),
t AS (SELECT movieId, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: length(x) > 0) AS toks FROM movies),
voc AS (SELECT ['Film-Noir', 'Action', 'Adventure', 'Horror', 'Romance', 'War', 'Comedy', 'Western', 'Documentary', 'Sci-Fi', 'Drama', 'Thriller', 'Crime', 'Fantasy', 'Animation', 'IMAX', 'Mystery', 'Children', 'Musical'] AS g)
SELECT v.userId, v.movieId, v.rating, v."timestamp", mi.movie_idx, ui.user_idx,
  CAST(coalesce(list_position((SELECT g FROM voc), t.toks[1]), 0) AS INTEGER) AS genre_idx1,
  CAST(coalesce(list_position((SELECT g FROM voc), t.toks[2]), 0) AS INTEGER) AS genre_idx2,
  CAST(coalesce(list_position((SELECT g FROM voc), t.toks[3]), 0) AS INTEGER) AS genre_idx3
FROM v JOIN mi USING (movieId) JOIN ui USING (userId) LEFT JOIN t USING (movieId)
