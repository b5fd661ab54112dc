-- Given item vectors, and for other movies the mean vector of their genres or of all movies.
WITH tokens AS (
  SELECT DISTINCT movieId, genre FROM (
    SELECT movieId, unnest(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10)))) AS genre
    FROM movies
  ) WHERE length(genre) > 0
), elements AS (
  SELECT movieId, unnest(range(1, len(emb) + 1)) AS i, unnest(emb)::DOUBLE AS x FROM item_vectors
), genre_means AS (
  SELECT genre, i, avg(x) AS x FROM tokens JOIN elements USING (movieId) GROUP BY ALL
), movie_means AS (
  SELECT movieId, i, avg(x) AS x FROM tokens JOIN genre_means USING (genre) GROUP BY ALL
), by_genre AS (
  SELECT movieId, list(x ORDER BY i) AS emb FROM movie_means GROUP BY movieId
), overall AS (
  SELECT list(x ORDER BY i) AS emb FROM (SELECT i, avg(x) AS x FROM elements GROUP BY i) HAVING count(*) > 0
)
SELECT movieId, emb::DOUBLE[] AS emb, 'learned' AS source FROM item_vectors
UNION ALL
SELECT m.movieId, coalesce(g.emb, o.emb), CASE WHEN g.emb IS NULL THEN 'overall' ELSE 'genres' END
FROM (SELECT DISTINCT movieId FROM movies) m ANTI JOIN item_vectors USING (movieId)
LEFT JOIN by_genre g ON g.movieId = m.movieId CROSS JOIN overall o
