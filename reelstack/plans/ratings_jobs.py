"""Entry points of the rating-table jobs: each takes a session and the folder
holding the raw tables and returns the job's result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstack.operators import ratings as R
from reelstack.plans.common import load_valid, write_table
from reelstack.session import job_dir
from reelstack.sources import tables


def ratings_clean_table_job(
    spark: SparkSession, tables_dir: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write the clean rating table and the quarantine of invalid rows, each
    replacing its previous version, and return the clean table as written."""
    raw = tables.read_ratings(spark, tables_dir)
    write_table(R.clean_ratings(raw), clean_path)
    write_table(R.quarantined_ratings(raw), quarantine_path)
    return spark.read.parquet(clean_path)


def ratings_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "ratings_clean_table", tables_dir)
    return ratings_clean_table_job(spark, tables_dir, f"{root}/clean", f"{root}/quarantine")


def ratings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.quality_report(
        tables.read_ratings(spark, tables_dir), tables.read_movies(spark, tables_dir)
    )


def rating_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_labels(load_valid(spark, tables_dir))


def movie_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.movie_popularity(load_valid(spark, tables_dir))


def user_rating_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_rating_totals(load_valid(spark, tables_dir))


def most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.most_rated_movies(load_valid(spark, tables_dir), tables.read_movies(spark, tables_dir))


def ratings_file_ingest_job(
    spark: SparkSession, tables_dir: str, ratings_path: str, quarantine_path: str, counts_path: str
) -> DataFrame:
    """Parse the landed lines once, write valid ratings, quarantined lines and
    per-file counts, and return the valid ratings as written."""
    from reelstack.sources import rating_files as RF
    from reelstack.session import cut_lineage

    classified = cut_lineage(RF.classify_lines(tables.read_rating_files(spark, tables_dir)))
    write_table(RF.valid_rows(classified), ratings_path)
    write_table(RF.quarantine_rows(classified), quarantine_path)
    write_table(RF.file_counts(classified), counts_path)
    return spark.read.parquet(ratings_path)


def ratings_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "ratings_file_ingest", tables_dir)
    return ratings_file_ingest_job(
        spark, tables_dir, f"{root}/ratings", f"{root}/quarantine", f"{root}/file_counts"
    )
