"""Entry points of the feed word-count streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstack.session import job_dir
from reelstack.streaming import word_counts as W


def _run(spark: SparkSession, tables_dir: str, root: str, per_second: bool) -> None:
    query = W.run_feed_counts(
        spark,
        f"{tables_dir.rstrip('/')}/feed_lines.parquet",
        root,
        per_second=per_second,
    )
    query.awaitTermination()


def stream_batch_word_counts_run(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Run the per-second count stream to the end of the landed feed (resuming
    from ``root``'s checkpoint) and return the published counts."""
    _run(spark, tables_dir, root, True)
    return W.published_batch_counts(spark, root)


def stream_total_word_counts_run(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    _run(spark, tables_dir, root, False)
    return W.published_totals(spark, root)


def stream_batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_batch_word_counts_run(spark, tables_dir, job_dir(spark, "stream_batch_word_counts", tables_dir))


def stream_total_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_total_word_counts_run(spark, tables_dir, job_dir(spark, "stream_total_word_counts", tables_dir))
