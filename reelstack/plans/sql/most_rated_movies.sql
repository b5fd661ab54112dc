-- The 20 most rated movies with title and rounded share of valid ratings.
WITH v AS (
  SELECT DISTINCT userId, movieId, rating, "timestamp"
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND "timestamp" >= 0 AND "timestamp" < 10000000000
), p AS (SELECT movieId, count(*) AS movie_cnt FROM v GROUP BY movieId),
r AS (SELECT row_number() OVER (ORDER BY movie_cnt DESC, movieId) AS rank, movieId, movie_cnt FROM p)
SELECT CAST(rank AS INTEGER) AS rank, r.movieId, m.title, r.movie_cnt,
       round(r.movie_cnt / (SELECT count(*) FROM v), 6) AS Percentage
FROM r LEFT JOIN movies m USING (movieId) WHERE rank <= 20
