"""Item-side tables: rating statistics, catalog cleaning and the item profile.

Per-movie statistics are partial aggregates (map-side combine), so a very
popular movie never shuffles its raw ratings. Title and genre parsing runs
once per movie on the profile, never once per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.functions.columns import (
    clean_title,
    exact_sample_stddev,
    genre_tokens,
    release_year,
    round_half_even_binary,
)


def movie_rating_stats(valid: DataFrame, digits: int = 2) -> DataFrame:
    """Count, mean and sample deviation of each movie's valid ratings, the
    latter two rounded; a single rating has deviation 0.0."""
    return valid.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("movieRatingCount"),
        round_half_even_binary(F.avg("rating"), digits).alias("movieAvgRating"),
        F.coalesce(
            round_half_even_binary(exact_sample_stddev("rating"), digits), F.lit(0.0)
        ).alias("movieStdRating"),
    )


def movie_rating_moments(valid: DataFrame) -> DataFrame:
    """Unrounded mean, sample variance (NULL for one rating) and count."""
    return valid.groupBy("movieId").agg(
        F.avg("rating").alias("AvgRating"),
        F.var_samp("rating").alias("RatingVar"),
        F.count(F.lit(1)).alias("ratingCnt"),
    )


def parsed_movies(movies: DataFrame) -> DataFrame:
    """Movies with the parsed release year and genre token array."""
    return movies.select(
        "movieId",
        "title",
        release_year("title").alias("releaseYear"),
        genre_tokens("genres").alias("genre_list"),
    )


def movie_catalog(movies: DataFrame, links: DataFrame) -> DataFrame:
    """One typed row per movie: clean title, release year, genre list and
    external ids (NULL when the movie has no link row)."""
    cat = movies.select(
        "movieId",
        clean_title("title").alias("title_clean"),
        release_year("title").alias("releaseYear"),
        genre_tokens("genres").alias("genres"),
    )
    lk = links.select("movieId", "imdbId", "tmdbId")
    return cat.join(lk, "movieId", "left")


def movie_profiles(movies: DataFrame, valid: DataFrame, digits: int = 2) -> DataFrame:
    """One profile per catalog movie, ready to join to ratings: release year,
    genre count, first three genres and rounded rating statistics (0 and 0.0
    when the movie has no valid rating)."""
    stats = movie_rating_stats(valid, digits)
    p = parsed_movies(movies)
    g = F.col("genre_list")
    return p.join(stats, "movieId", "left").select(
        "movieId",
        "releaseYear",
        F.when(F.size(g) > 0, F.size(g).cast("bigint")).alias("genres_cnt"),
        F.get(g, 0).alias("movieGenre1"),
        F.get(g, 1).alias("movieGenre2"),
        F.get(g, 2).alias("movieGenre3"),
        F.coalesce("movieRatingCount", F.lit(0).cast("bigint")).alias("movieRatingCount"),
        F.coalesce("movieAvgRating", F.lit(0.0)).alias("movieAvgRating"),
        F.coalesce("movieStdRating", F.lit(0.0)).alias("movieStdRating"),
    )


def genre_pairs(movies: DataFrame) -> DataFrame:
    """One row per movie and genre token occurrence, with 1-based position."""
    return movies.select(
        "movieId", F.posexplode(genre_tokens("genres")).alias("pos0", "genre")
    ).select("movieId", (F.col("pos0") + 1).cast("int").alias("pos"), "genre")


def genre_frequencies(movies: DataFrame) -> DataFrame:
    """Token occurrence counts across the catalog, repeats within a movie included."""
    return (
        movies.select(F.explode(genre_tokens("genres")).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
