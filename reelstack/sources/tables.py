"""Typed readers for the raw tables.

Each table is read with a declared schema, so types are fixed at the source
and Parquet pushdown and column pruning apply to every later filter and
projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

LINKS_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("imdbId", T.StringType()),
        T.StructField("tmdbId", T.LongType()),
    ]
)

RATING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ITEM_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("emb", T.ArrayType(T.FloatType())),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "links": LINKS_SCHEMA,
    "rating_files": RATING_FILES_SCHEMA,
    "item_vectors": ITEM_VECTORS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def read_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "links")


def read_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_files")


def read_item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_vectors")


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Stream the files of one raw table, which may be a single file or a folder."""
    path = table_path(tables_dir, name)
    # A pattern, unlike a plain path, may name a single file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )
