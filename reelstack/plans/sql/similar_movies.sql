-- The 20 most cosine-similar other movies of every item vector.
WITH a AS (SELECT movieId, CAST(emb AS DOUBLE[]) AS e FROM item_vectors),
p AS (
  SELECT x.movieId, y.movieId AS neighbour_id,
    list_dot_product(x.e, y.e) / (sqrt(list_dot_product(x.e, x.e)) * sqrt(list_dot_product(y.e, y.e))) AS cosine
  FROM a x JOIN a y ON x.movieId <> y.movieId
), r AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY cosine DESC, neighbour_id) AS rank FROM p)
SELECT movieId, CAST(rank AS INTEGER) AS rank, neighbour_id, cosine FROM r WHERE rank <= 20
