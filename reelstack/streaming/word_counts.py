"""Word counts over the landed text feed, read as a stream.

Lines are split at every single space; tokens keep case, punctuation and
Unicode form, and empty strings between adjacent spaces count as the word ''.
A line delivered twice (same ``line_id``) counts once, however late it arrives
and whatever lies between.

Two results:

* per-second counts: each second of ``received_at`` is one batch, and counts
  restart every batch;
* running totals per word over the whole feed.

Every micro-batch stages its lines by the hour of their arrival and looks only at the
hours that it touches, so its cost doesn't grow with the age of the stream. Per-second
counts of those hours are made anew. Running totals are the last ones plus the words of
the lines that no earlier micro-batch had. No state expires, so files may come in any
order. A retried micro-batch replaces its own lines and starts from the same totals, so
restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelstack.sources.tables import FEED_LINES_SCHEMA

HOUR = "coalesce(cast(floor(unix_seconds(received_at) / 3600) as bigint), -1)"

TOTALS = "word string, count bigint, epoch bigint"


def tokens(value: F.Column) -> F.Column:
    """Split at every single space, keeping empty tokens."""
    return F.split(value, " ", -1)


def read_feed_stream(spark: SparkSession, table: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Stream the files of a Parquet table, which may be one file or a folder."""
    # A pattern, unlike a plain path, may name a single file.
    return (
        spark.readStream.schema(FEED_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{table[:-1]}[{table[-1]}]")
    )


def batch_word_counts(lines: DataFrame) -> DataFrame:
    """(batch_start, word, count) of a static or micro-batch frame of lines."""
    return (
        lines.select(
            F.date_trunc("second", F.col("received_at")).alias("batch_start"),
            F.explode(tokens(F.col("value"))).alias("word"),
        )
        .groupBy("batch_start", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_totals(lines: DataFrame) -> DataFrame:
    """(word, count) of a static or micro-batch frame of lines."""
    return (
        lines.select(F.explode(tokens(F.col("value"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _update(root: str, per_second: bool):
    """Take one micro-batch into the tables under ``root``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.withColumn("hour", F.expr(HOUR)).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        _replace_partitions(lines, f"{root}/lines", "hour", "epoch")
        # At most one value for each hour that the feed covers.
        touched = [r["hour"] for r in lines.select("hour").distinct().collect()]
        if not touched:
            return
        staged = (
            spark.read.schema(f"{_ddl(FEED_LINES_SCHEMA)}, hour bigint, epoch bigint")
            .option("basePath", f"{root}/lines")
            .parquet(*[f"{root}/lines/hour={hour}" for hour in touched])
            .where(F.col("epoch") <= epoch_id)
        )
        if per_second:
            counts = batch_word_counts(staged.dropDuplicates(["hour", "line_id"]))
            counts = counts.withColumn("hour", F.expr(HOUR.replace("received_at", "batch_start")))
            _replace_partitions(counts, f"{root}/counts", "hour")
        else:
            _add_totals(spark, root, staged, epoch_id)

    return write


def _replace_partitions(rows: DataFrame, path: str, *keys: str) -> None:
    """Write ``rows`` in place of the partitions that they belong to, in few files each."""
    (
        rows.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def _add_totals(spark: SparkSession, root: str, staged: DataFrame, epoch_id: int) -> None:
    """Add the words of this micro-batch's new lines to the totals.

    Two tables take turns, so the totals before the micro-batch stay readable until the
    next one.
    """
    first = staged.groupBy("hour", "line_id").agg(
        F.min("epoch").alias("epoch"), F.min_by("value", "epoch").alias("value")
    )
    added = word_totals(first.where(F.col("epoch") == epoch_id))
    tables = [_published(spark, f"{root}/totals-{i}", TOTALS).where(F.col("epoch") < epoch_id) for i in range(2)]
    # The time of each table; a table that an unfinished attempt has written counts as empty.
    times = [t.agg(F.coalesce(F.max("epoch"), F.lit(-1))).first()[0] for t in tables]
    last = int(times[1] > times[0])
    totals = tables[last].select("word", "count").unionByName(added)
    totals = totals.groupBy("word").agg(F.sum("count").alias("count"))
    totals = totals.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
    totals.write.mode("overwrite").parquet(f"{root}/totals-{1 - last}")


def _ddl(schema) -> str:
    return schema if isinstance(schema, str) else ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schema
    )


def run_feed_counts(
    spark: SparkSession,
    table: str,
    root: str,
    per_second: bool = True,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
    processing_time: str = "1 second",
):
    """Start the counting stream, or resume the one that ``root`` holds; returns
    the streaming query handle."""
    writer = (
        read_feed_stream(spark, table, max_files_per_trigger)
        .writeStream.foreachBatch(_update(root, per_second))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def _published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A result table; empty when the feed has produced no batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def published_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = _published(spark, f"{root}/counts", "batch_start timestamp, word string, count bigint")
    return counts.select("batch_start", "word", "count")


def published_totals(spark: SparkSession, root: str) -> DataFrame:
    tables = [_published(spark, f"{root}/totals-{i}", TOTALS) for i in range(2)]
    both = tables[0].unionByName(tables[1])
    newest = both.agg(F.max("epoch")).first()[0]
    return both.where(F.col("epoch") == newest).select("word", "count")
