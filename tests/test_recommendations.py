"""Vector search, recommendations, co-occurrence and the merged ratings table against
plain versions on small made-up tables."""

import random

import numpy as np
import pyarrow as pa
import pytest
from reelstack.operators.encoders import genre_columns, movie_genre_counts

RATINGS = "userId long, movieId long, rating double, timestamp long"
VECTORS = "movieId long, emb array<float>"
LINES = "path string, line_no long, line string"


def clustered(rng, n, dim=6):
    centres = rng.normal(size=(12, dim)) * 4
    return centres[rng.integers(0, 12, n)] + rng.normal(size=(n, dim)) * 0.1


def full_search(ids, vectors, query, k, without=()):
    scores = sum(q * v for q, v in zip(query, vectors.T))
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] not in without][:k]
    return [(int(ids[i]), scores[i]) for i in order]


@pytest.mark.parametrize("genres", [["Drama", "drama", "War"], ["a", "A", "a_2", "A_2"]])
def test_genres_that_differ_in_case_have_columns_of_their_own(spark, scratch_dir, genres):
    assert len({n.lower() for n in genre_columns(genres).values()}) == len(genres)
    movies = spark.createDataFrame([(1, "|".join([*genres, genres[0]]))], "movieId long, genres string")
    movie_genre_counts(movies, genres).write.parquet(scratch_dir + "/counts")
    row = spark.read.parquet(scratch_dir + "/counts").first()
    assert [row[genre_columns(genres)[g]] for g in genres] == [2] + [1] * (len(genres) - 1)
