"""How far the sources of a language differ in the words they use.

Only terms that enough documents of a language have are compared. They are found without
ever counting all terms: level by level, prefixes of terms are counted by the documents
that have them, and a prefix with too few documents is given up with everything that
begins with it. What is left at the end are whole terms. The surviving prefixes travel as
a bit table of a fixed size; a prefix that only shares a bit stays longer than needed and
is given up at a later level.

All figures are exact whole numbers, so they don't depend on how Spark deals the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstack.llm.text import Texts, Words, map_texts, mix, stored

#: Bytes of the prefixes that are counted before whole terms are.
LEVELS = (4, 8)
#: The bit table has 2 ** TABLE_BITS bits: 16 MB.
TABLE_BITS = 27
BUCKET_BITS = 15
SLICE_BYTES = 1 << 22
#: Shares of a group are counted in parts of this.
SCALE = 1_000_000_000
#: Terms that one task compares between all sources of a language.
BLOCK_TERMS = 4_096

_codes = np.arange(256)
TERM_BYTES = (
    ((_codes >= 0x41) & (_codes <= 0x5A)) | ((_codes >= 0x61) & (_codes <= 0x7A)) | (_codes >= 0x80)
)


class Terms:
    """The terms of a slice of texts that can still be kept."""

    def __init__(self, batch: pa.RecordBatch, survivors: tuple[int, np.ndarray] | None):
        self.texts = Texts(batch.column("text"), lower=True)
        words = Words(self.texts, TERM_BYTES)
        self.starts, self.ends, self.text, self.hash = words.starts, words.ends, words.text, words.hash
        self.lang = batch.column("lang_key").to_numpy().view(np.uint64)
        if survivors is not None:
            size, table = survivors
            bit = self.prefixes(size) & np.uint64((1 << TABLE_BITS) - 1)
            alive = (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1
            at = np.flatnonzero(alive)
            self.starts, self.ends, self.text, self.hash = (
                x[at] for x in (self.starts, self.ends, self.text, self.hash)
            )

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of language and the first ``size`` bytes of each term, or all it has."""
        hashes = self.texts.hashes(self.starts, np.minimum(self.starts + size, self.ends))
        return mix(hashes ^ self.lang[self.text])


def _in_documents(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places of the first of each value in each text."""
    pairs = mix(values + (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return np.unique(pairs, return_index=True)[1]


def surviving_prefixes(
    rows: DataFrame, size: int, min_docs: int, before: tuple[int, np.ndarray] | None
) -> np.ndarray:
    """A bit table of the prefixes of ``size`` bytes in at least ``min_docs`` documents."""
    sent = rows.sparkSession.sparkContext.broadcast(before)

    def count(batch: pa.RecordBatch) -> dict:
        terms = Terms(batch, sent.value)
        prefixes = terms.prefixes(size)
        prefixes, docs = np.unique(prefixes[_in_documents(prefixes, terms.text)], return_counts=True)
        return {"prefix": prefixes.view(np.int64), "docs": docs}

    counted = map_texts(rows.select("lang_key", "text"), count, "prefix long, docs long", size=SLICE_BYTES)
    kept = counted.groupBy("prefix").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    bit = kept.select(F.col("prefix").bitwiseAND((1 << TABLE_BITS) - 1).alias("bit"))
    buckets = bit.groupBy(F.shiftright("bit", BUCKET_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND((1 << BUCKET_BITS) - 1)).alias("bits")
    )
    table = np.zeros((1 << (TABLE_BITS - BUCKET_BITS), 1 << (BUCKET_BITS - 3)), np.uint8)
    for row in buckets.collect():
        table[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def count_terms(rows: DataFrame, min_docs: int, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """(lang, source, term, n, docs) of all terms that can have enough documents."""
    before = None
    for size in levels:
        before = size, surviving_prefixes(rows, size, min_docs, before)
    sent = rows.sparkSession.sparkContext.broadcast(before)

    def count(batch: pa.RecordBatch) -> dict:
        terms = Terms(batch, sent.value)
        pairs = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        names, group = np.unique(
            np.array([f"{len(x['lang'])}:{x['lang']}{x['source']}" for x in pairs.to_pylist()], object), return_inverse=True
        )
        own = mix(terms.hash + (group[terms.text].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        _, at, term, n = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
        docs = np.bincount(term[_in_documents(own, terms.text)], minlength=len(at))
        sizes = terms.ends[at] - terms.starts[at]
        ends = np.cumsum(sizes)
        # The bytes of one example of each term, one after the other.
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(terms.starts[at] - ends + sizes, sizes)
        offsets = np.concatenate(([0], ends)).astype(np.int32)
        text = pa.StringArray.from_buffers(
            len(at), pa.py_buffer(offsets.tobytes()), pa.py_buffer(terms.texts.data[source].tobytes())
        )
        owner = pa.array(terms.text[at])
        return {
            "lang": batch.column("lang").take(owner),
            "source": batch.column("source").take(owner),
            "term": text,
            "n": n,
            "docs": docs,
        }

    found = map_texts(rows, count, "lang string, source string, term string, n long, docs long", size=SLICE_BYTES)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str, terms: str) -> F.Column:
    """One more than the share of ``count`` in parts of ``SCALE``, smoothed by two."""
    exact = f"(cast({count} as decimal(19,0)) + 2) * {SCALE} div ({total} + 2 * {terms})"
    return F.expr(f"cast(1 + {exact} as long)")


def _distance(p: str, q: str) -> F.Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _compare(pdf: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of a language over one block of terms.

    Rows without a term give a source's share of the terms that it lacks.
    """
    bare = pdf["term"].isna()
    sources = pdf[bare].sort_values("source")
    names = sources["source"].to_numpy()
    lacking = sources["p"].to_numpy(np.int64)
    found = pdf[~bare]
    term, terms = pd.factorize(found["term"])
    shares = np.repeat(lacking[:, None], len(terms), axis=1)
    shares[np.searchsorted(names, found["source"].to_numpy()), term] = found["p"].to_numpy(np.int64)
    out = []
    for i in range(len(names) - 1):
        p, q = shares[i], shares[i + 1 :]
        out.append(((p - q) ** 2 // (p + q)).sum(axis=1))
    a, b = np.triu_indices(len(names), 1)
    value = np.concatenate(out) if out else np.empty(0, np.int64)
    return pd.DataFrame({"lang": pdf["lang"].iloc[0], "a": names[a], "b": names[b], "value": value})


def compare_sources(
    docs: DataFrame,
    min_docs: int = 10,
    top_terms: int = 10,
    levels: tuple[int, ...] = LEVELS,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of every language.

    ``docs`` has text, lang and source, where a missing value is an empty one; other
    columns are ignored and repeated rows count as documents of their own. A term is a
    run of letters, where all characters beyond ASCII count as letters and A-Z as a-z.
    Compared are the terms in at least ``min_docs`` documents of the language.

    In part ``pair``, item is another source and value the distance of the two, the sum of
    (p - q)² / (p + q) over the shares p and q of each term; in part ``term``, item is one
    of the ``top_terms`` terms that set the source apart most from its whole language.
    Ranks start with the largest value; equal ones are in the order of the items. Sources
    without any term are compared like all others. An empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = rows.withColumn("lang_key", F.xxhash64("lang"))
    counts = stored(count_terms(rows, min_docs, levels), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = kept.where(F.col("docs") >= min_docs).drop("docs")
    cells = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")

    per_source = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    per_lang = (
        cells.groupBy("lang", "term")
        .agg(F.first("lang_n").alias("lang_n"))
        .groupBy("lang")
        .agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    )
    sources = (
        rows.groupBy("lang", "source")
        .agg(F.lit(0).alias("n"))
        .join(per_source, ["lang", "source"], "left")
        .join(per_lang, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
    )
    sources = stored(sources, "sources")
    shares = cells.join(sources.drop("n"), ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))

    apart = (
        shares.withColumn("q", _share("lang_n", "lang_total", "terms"))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    apart = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    blocks = F.expr(f"cast(ceil(greatest(terms, 1) / {block_terms}) as int)")
    bare = sources.select(
        "lang",
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
        "source",
        F.lit(None).cast("string").alias("term"),
        F.when(F.col("terms") > 0, _share("n", "total", "terms")).otherwise(1).alias("p"),
    )
    found = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "source", "term", "p")
    sums = (
        found.unionByName(bare)
        .groupBy("lang", "block")
        .applyInPandas(_compare, "lang string, a string, b string, value long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
    )
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = sums.select("lang", both.alias("x"), "value").select(
        "lang", "x.source", F.lit("pair").alias("part"), "x.item", "value"
    )
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(apart)
