"""Entry points of the corpus operators: ``query(spark, tables_dir) -> DataFrame``
over the whole tables ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm import (
    decontamination,
    divergence,
    fertility,
    licenses,
    main_text,
    near_duplicates,
    personal_data,
    pieces,
    repeats,
    token_files,
    toxicity,
)
from reelstack.session import ensure_checkpoint_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(folder: str | None = None, name: str = PIECE_MODEL) -> str:
    """A vocabulary in ``folder``, by default the pieces in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    return decontamination.find_contaminated(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence mentions and matched licence templates of every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from a part of the labels."""
    return toxicity.score_toxicity(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return pieces.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_path())


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates.group_near_duplicates(docs, shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    cleaned = repeats.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 35-word passages that repeat."""
    cleaned = repeats.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, tokenizer measures and verdict of every document."""
    return fertility.score_quality(read_table(spark, tables_dir, "documents"), tokenizer_path())


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the spans found
    by format, and all spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])
    by_format = F.filter("found", lambda s: s["kind"] < len(personal_data.KINDS) - 1)

    def written(spans: F.Column) -> F.Column:
        named = F.transform(
            spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])
        )
        return F.array_join(named, ",")

    of_kind = F.transform("found", lambda s: s["kind"])
    counts = [
        (F.size("found") - F.size(F.array_remove(of_kind, k))).cast("long").alias(f"n_{name}")
        for k, name in enumerate(personal_data.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts[:4],
        F.sha2(written(by_format).cast("binary"), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of the token ids of every document, read from the binary
    files that they are written to."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, folder, tokenizer_path(name=WORD_MODEL), END_OF_DOCUMENT)
    read = token_files.read_token_files(spark, folder, with_ids=False)
    return read.select("doc_id", "start", F.col("n_ids").alias("n_tokens"), F.col("crc").alias("ids_crc32"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set them apart."""
    return divergence.compare_sources(read_table(spark, tables_dir, "documents"))
