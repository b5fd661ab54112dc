"""Toxicity scores by logistic regression, learned with FTRL-proximal updates.

Features are the words, word pairs and word pairs with one word between them
that occur in a text, and the beginnings of its words, so that inflected forms of
a known word are recognised. All are hashed into a fixed number of slots. Every slot has its own
learning rate, and L1 regularisation leaves most weights at zero, so the model is
a few thousand numbers however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.llm.text import LETTERS_AND_DIGITS, Texts, Words, list_array, map_texts, mix

SLOT_BITS = 20
ALPHA, BETA, L1, L2 = 1.0, 1.0, 5.0, 1.0
EPOCHS = 4
#: Weight of a toxic text in learning, as most texts are not toxic.
TOXIC_WEIGHT = 2.0
#: Lengths in bytes of the word beginnings that are features.
STEMS = (4, 5, 6)
#: Labelled documents used for fitting; others are only scored.
SAMPLE_ROWS = 10_000
#: Slot of the constant term.
CONSTANT = 1 << SLOT_BITS


def _slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of every text and the text each belongs to, with repeats."""
    words = Words(texts, LETTERS_AND_DIGITS)
    h, owner = words.hash, words.text
    parts, owners = [h], [owner]
    for gap, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        same = owner[gap:] == owner[:-gap]
        parts.append(mix(h[:-gap][same] * np.uint64(factor) + h[gap:][same]))
        owners.append(owner[gap:][same])
    for size in STEMS:
        parts.append(texts.hashes(words.starts, np.minimum(words.starts + size, words.ends)))
        owners.append(owner)
    return np.concatenate(parts) >> np.uint64(64 - SLOT_BITS), np.concatenate(owners)


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class FtrlProximal:
    """Online logistic regression with per-slot rates and L1 sparsity."""

    def __init__(self) -> None:
        self.z = np.zeros(CONSTANT + 1)
        self.n = np.zeros(CONSTANT + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, slots: np.ndarray, label: int) -> None:
        """One step on a text, given its distinct slots."""
        w = self.weights(slots)
        slope = (_sigmoid(w.sum()) - label) * (TOXIC_WEIGHT if label else 1.0)
        n = self.n[slots]
        self.z[slots] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / ALPHA * w
        self.n[slots] += slope * slope


def _distinct(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of each text, the constant term last, and their counts."""
    slot, owner = _slots(texts)
    every = np.arange(len(texts), dtype=np.uint64) << np.uint64(32)
    keys = np.concatenate(
        ((owner.astype(np.uint64) << np.uint64(32)) | slot, every | np.uint64(CONSTANT))
    )
    keys = np.unique(keys)
    counts = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(texts))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int32), counts


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Learn from (doc_id, text, label) rows; return the slots in use and weights.

    The rows are a bounded sample: their features are computed where the texts are
    and brought together in one task, which passes over them in a random order that
    is the same every time. Only the weights reach the caller.
    """

    def features(batch: pa.RecordBatch) -> dict:
        slots, counts = _distinct(Texts(batch.column("text"), lower=True))
        return {"label": batch.column("label"), "slots": list_array(slots, counts)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rows = FtrlProximal(), []
        for batch in batches:
            slots = [np.array(x.values) for x in batch.column("slots")]
            rows += zip(slots, batch.column("label").to_pylist(), strict=True)
        order = np.random.default_rng(1)
        for _ in range(EPOCHS):
            for i in order.permutation(len(rows)):
                model.learn(*rows[i])
        w = model.weights(slice(None))
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_pydict({"slot": used, "weight": w[used]})

    rows = (
        map_texts(labelled.select("text", "label"), features, "label int, slots array<int>")
        .repartition(1)
        .sortWithinPartitions(F.hash("slots"), "slots", "label")
        .mapInArrow(run, "slot long, weight double")
        .toPandas()
    )
    return rows["slot"].to_numpy(np.int64), rows["weight"].to_numpy(np.float64)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``score`` to (doc_id, text) rows and leave the text out."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    dense: list[np.ndarray] = []

    def one(batch: pa.RecordBatch) -> dict:
        if not dense:
            used, weights = shared.value
            dense.append(np.zeros(CONSTANT + 1))
            dense[0][used] = weights
        slot, owner = _slots(Texts(batch.column("text"), lower=True))
        heavy = dense[0][slot] != 0
        keys = np.unique((owner[heavy].astype(np.uint64) << np.uint64(32)) | slot[heavy])
        total = np.bincount(
            (keys >> np.uint64(32)).astype(np.int64),
            dense[0][(keys & np.uint64(0xFFFFFFFF)).astype(np.int64)],
            minlength=batch.num_rows,
        )
        return {"doc_id": batch.column("doc_id"), "score": _sigmoid(total + dense[0][CONSTANT])}

    return map_texts(docs.select("doc_id", "text"), one, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents that are never learned from: a fifth, chosen by their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    ``labels`` holds doc_id and toxic. At most ``sample_rows`` labelled documents,
    chosen by a hash of their id, are learned from, and none that is held out. An
    id labelled twice counts as toxic if any label says so. Missing and empty texts
    get the score of a text without known features. Without labels nothing is known
    to be toxic, and every score is 0.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    # The chosen labels are bounded by sample_rows, so they can be sent to every task.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = fit(labelled)
    scored = score(docs, model)
    if not len(model[0]):
        scored = scored.withColumn("score", F.lit(0.0))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
