"""Find documents that contain benchmark items, with DataFrame functions only.

A test item is short and a document may be long, so the question is containment:
which share of the item's word shingles does the document hold? Items are divided
by size. Small ones are looked up by all their shingles; of larger ones only the
shingles with the smallest hashes, a MinHash sketch, are looked up. Documents that
hold enough of a sketch are then verified on the item's full set of shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: (largest number of shingles, sketch size, matches that make a candidate). With
#: four fifths of an item present, fewer matches have a chance below one in a million.
SIZE_CLASSES = ((24, None, None), (96, 24, 7), (None, 32, 12))
#: Items up to which their sketches (at most 32 numbers each) are sent to every task.
BROADCAST_ITEMS = 200_000


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(items: DataFrame) -> DataFrame:
    """Items with their word count per shingle and their distinct shingles as text."""
    return (
        items.withColumn("words", _words(F.col("item_text")))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
        .withColumn(
            "shingles",
            F.expr(
                "array_distinct(transform(sequence(0, size(words) - length),"
                " i -> array_join(slice(words, i + 1, length), ' ')))"
            ),
        )
        .select("item_id", "length", "shingles", F.size("shingles").alias("n_shingles"))
        .distinct()
    )


def _sketches(items: DataFrame) -> DataFrame:
    """One row per looked-up shingle: item, hash and the matches that are needed."""
    ranked = F.sort_array(F.transform("shingles", lambda s: F.xxhash64(s)))
    n = F.col("n_shingles")
    size, needed = n, F.ceil(CONTAINMENT * n - 1e-9)
    for (smaller, _, _), (_, sketch, least) in zip(SIZE_CLASSES, SIZE_CLASSES[1:]):
        size = F.when(n > smaller, sketch).otherwise(size)
        needed = F.when(n > smaller, least).otherwise(needed)
    return items.select(
        "item_id",
        "n_shingles",
        "length",
        needed.alias("needed"),
        F.explode(F.slice(ranked, F.lit(1), size.cast("int"))).alias("hash"),
    )


def find_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """(doc_id, item_id, n_shingles, containment) of every document that holds at
    least four fifths of an item's distinct five-word shingles.

    An item of fewer than five words counts as one shingle; items and documents
    without words match nothing. Repeated rows give one result, and other columns
    are ignored.
    """
    items = _shingles(
        benchmark.selectExpr(f"`{item_id_column}` as item_id", f"`{item_text_column}` as item_text")
    )
    sketches = _sketches(items)
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    if benchmark.count() <= BROADCAST_ITEMS:
        sketches = F.broadcast(sketches)

    texts = docs.selectExpr(
        f"`{id_column}` as doc_id", f"`{text_column}` as text", f"xxhash64(`{text_column}`) as row_hash"
    )
    words = texts.select("doc_id", "row_hash", _words(F.col("text")).alias("words"))
    found = []
    for length in lengths or [SHINGLE_WORDS]:
        spaced = [c for i in range(length) for c in (F.lit(" "), F.expr(f"words[at + {i}]"))][1:]
        found.append(
            words.select(
                "doc_id",
                "row_hash",
                "words",
                F.expr(
                    f"explode(if(size(words) < {length}, array(), sequence(0, size(words) - {length}))) as at"
                ),
            )
            .select("doc_id", "row_hash", F.lit(length).alias("length"), F.xxhash64(F.concat(*spaced)).alias("hash"))
            .join(sketches, ["length", "hash"])
        )
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    candidates = (
        hits.groupBy("doc_id", "row_hash", "item_id", "n_shingles", "needed")
        .agg(F.countDistinct("hash").alias("matches"))
        .where(F.col("matches") >= F.col("needed"))
        .selectExpr("doc_id as found_id", "row_hash as found_hash", "item_id", "n_shingles")
        .join(items, ["item_id", "n_shingles"])
    )

    same = F.expr("doc_id <=> found_id and row_hash = found_hash")
    line = F.concat(F.lit(" "), F.array_join(_words(F.col("text")), " "), F.lit(" "))
    held = F.filter(
        "shingles", lambda s: F.contains(F.col("line"), F.concat(F.lit(" "), s, F.lit(" ")))
    )
    return (
        texts.join(candidates, same)
        .select("doc_id", "item_id", "n_shingles", "shingles", line.alias("line"))
        .select("doc_id", "item_id", "n_shingles", (F.size(held) / F.col("n_shingles")).alias("containment"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.max("containment").alias("containment"))
        .where(F.col("containment") >= CONTAINMENT)
    )
