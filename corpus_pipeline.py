"""Clean a corpus of documents in stages and turn it into token ids.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that the
stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm import decontamination, near_duplicates, personal_data, pieces, toxicity
from reelstack.llm.queries import read_table, tokenizer_path
from reelstack.session import ensure_checkpoint_dir


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``found``, whatever their other columns are called."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("own_id"))
    ids = found.select(F.col("doc_id").alias("found_id")).distinct()
    return rows.join(ids, F.expr("own_id <=> found_id"), "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that are scored as toxic.

    Documents that share an id, or have none, go together if any of them is toxic.
    """
    scored = toxicity.score_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, scored.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows with the same id and text count as one document.
    """
    groups = near_duplicates.group_near_duplicates(docs, shingle_words=5)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash")
    chosen = (
        groups.groupBy(F.coalesce("group", F.struct("doc_id", "row_hash").cast("string").cast("binary")))
        .agg(F.min(order).alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.row_hash").alias("kept_hash"))
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("doc_id").alias("own_id"),
        F.xxhash64("text").alias("own_hash"),
    )
    kept = rows.join(chosen, F.expr("own_id <=> kept_id and own_hash = kept_hash"), "left_semi")
    return kept.dropDuplicates(["own_id", "own_hash"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that contain benchmark items.

    Missing texts contain none. Documents that share an id, or have none, go together.
    """
    return _without(docs, decontamination.find_contaminated(docs, read_table(spark, tables_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count the characters anew."""
    clean = personal_data.redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return clean
    kind = docs.schema["n_chars"].dataType
    return clean.withColumn("n_chars", F.length("text").cast(kind))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return pieces.encode_texts(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written under the shared checkpoint
    folder and read again, and return what the last one gives."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
