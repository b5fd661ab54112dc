"""Entry points of the catalog, item-statistics and encoder jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from reelstack.operators import encoders as E
from reelstack.operators import items as I
from reelstack.plans.common import load_valid, write_table
from reelstack.session import job_dir
from reelstack.sources import tables


def movie_catalog_load_job(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    cat = I.movie_catalog(tables.read_movies(spark, tables_dir), tables.read_links(spark, tables_dir))
    write_table(cat, out_path)
    return spark.read.parquet(out_path)


def movie_catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_catalog_load_job(spark, tables_dir, job_dir(spark, "movie_catalog", tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.movie_rating_stats(load_valid(spark, tables_dir))


def movie_rating_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.movie_rating_moments(load_valid(spark, tables_dir))


def movie_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.movie_profiles(tables.read_movies(spark, tables_dir), load_valid(spark, tables_dir))


def movie_genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.genre_pairs(tables.read_movies(spark, tables_dir))


def genre_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.genre_vocabulary(tables.read_movies(spark, tables_dir))


def genre_string_index_job(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Index genres by frequency, reusing the index saved at ``model_path``
    by an earlier run when there is one."""
    movies = tables.read_movies(spark, tables_dir)
    model = E.load_or_fit_genre_indexer(movies, model_path)
    return E.genre_string_index(movies, model)


def genre_string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres by frequency; the fitted index is saved for later runs on the same tables."""
    return genre_string_index_job(spark, tables_dir, job_dir(spark, "genre_string_index", tables_dir))


def movie_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count column per genre on each movie, zero where the genre is missing."""
    movies = tables.read_movies(spark, tables_dir)
    return E.movie_genre_counts(movies, E.sorted_vocabulary(movies))


def movie_genre_multihot(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies = tables.read_movies(spark, tables_dir)
    return E.movie_genre_multihot(movies, E.fit_genre_indexer(movies))


def movie_genre_multihot_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies = tables.read_movies(spark, tables_dir)
    return E.movie_genre_multihot_alpha(movies, E.sorted_vocabulary(movies))


def movie_id_onehot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.movie_id_onehot(tables.read_movies(spark, tables_dir))


def rating_count_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = I.movie_rating_moments(load_valid(spark, tables_dir)).select("movieId", "ratingCnt")
    return E.exact_quantile_buckets(counts, "ratingCnt", "ratingCntBucket", 100)


def scaled_avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    avg = I.movie_rating_moments(load_valid(spark, tables_dir)).select("movieId", "AvgRating")
    return E.min_max_scaled(avg, "AvgRating", "ScaledAvgRating")


def movie_rating_encoders_job(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Fit the bucket and scaling encoders on the rating moments, save them,
    then reload the saved model and apply it without refitting."""
    moments = I.movie_rating_moments(load_valid(spark, tables_dir))
    if moments.limit(1).count() == 0:
        return spark.createDataFrame(
            [],
            "movieId bigint, AvgRating double, RatingVar double, ratingCnt bigint, "
            "ratingCntBucket int, ScaledAvgRating double",
        )
    E.rating_encoder_pipeline().fit(moments).write().overwrite().save(model_path)
    return E.apply_rating_encoders(PipelineModel.load(model_path), moments)


def movie_rating_encoders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_encoders_job(spark, tables_dir, job_dir(spark, "movie_rating_encoders", tables_dir))
