"""Vectors for the whole catalog: learned ones where there are any, else derived from genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstack.functions.columns import genre_tokens
from reelstack.operators.embeddings import vector_dim


def _mean_vector(dim: int) -> Column:
    """Element-wise mean of ``emb``, one partial aggregate for each element."""
    return F.array(*[F.avg(F.get("emb", F.lit(i)).cast("double")) for i in range(dim)])


def complete_vectors(movies: DataFrame, vectors: DataFrame) -> DataFrame:
    """(movieId, emb, source) of every movie in either table.

    ``source`` is 'learned' for given vectors; 'genres' for the mean of the movie's genre
    vectors, each of which is the mean of the given vectors of the genre's movies; and
    'overall' for the mean of all given vectors. Derived vectors never enter a mean.
    Without given vectors there are no rows.
    """
    dim = vector_dim(vectors)
    tokens = movies.select("movieId", F.explode(genre_tokens("genres")).alias("genre")).distinct()
    genres = tokens.join(vectors, "movieId").groupBy("genre").agg(_mean_vector(dim).alias("emb"))
    unknown = movies.select("movieId").distinct().join(vectors, "movieId", "left_anti")
    by_genre = (
        tokens.join(unknown, "movieId", "left_semi")
        .join(genres, "genre")
        .groupBy("movieId")
        .agg(_mean_vector(dim).alias("by_genre"))
    )
    # One row, or none without given vectors.
    overall = vectors.agg(F.count("*").alias("n"), _mean_vector(dim).alias("overall")).where("n > 0")
    derived = (
        unknown.join(by_genre, "movieId", "left")
        .crossJoin(F.broadcast(overall))
        .select(
            "movieId",
            F.coalesce("by_genre", "overall").alias("emb"),
            F.when(F.col("by_genre").isNotNull(), "genres").otherwise("overall").alias("source"),
        )
    )
    learned = vectors.select("movieId", F.col("emb").cast("array<double>"), F.lit("learned").alias("source"))
    return learned.unionByName(derived)
