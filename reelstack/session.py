"""Session helpers: a tuned local session for tests and tools, and the shared
folders that jobs write to.

Jobs never invent a machine-local folder: lineage cuts and job outputs live
under the shared folder the cluster names in ``spark.checkpoint.dir``, or
under ``spark.reelstack.output.dir`` when that is set.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.reelstack.output.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "reelstack",
) -> SparkSession:
    """A session with the settings the jobs are written for.

    ``checkpoint_dir`` is applied only when the cluster has not named one.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and not _named_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _named_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    return named or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, registering it with the context.

    Raises when the session names none: lineage cuts must go to shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = _named_checkpoint_dir(spark)
    if not named:
        raise ValueError(
            "spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder"
        )
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs run through ``(spark, tables_dir)`` write tables."""
    named = spark.conf.get(OUTPUT_DIR_CONF, None)
    if named:
        return named.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/reelstack-output"


def job_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A stable per-job folder, keyed by the input folder when given, so a
    rerun on the same input replaces (or resumes) the previous output and
    runs on other inputs never mix."""
    base = f"{output_root(spark)}/{name}"
    if source is None:
        return base
    key = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{base}/src={key}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write the rows to a table of their own in the shared folder and read them from there;
    survives executor loss. Columns that are not used later are not read again."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
