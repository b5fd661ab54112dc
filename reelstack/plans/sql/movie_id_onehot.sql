-- One-hot index and width of each movie id.
SELECT movieId, movieId AS hot_index, (SELECT max(movieId) + 1 FROM movies) AS width FROM movies
