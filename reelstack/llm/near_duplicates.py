"""Group near-duplicate documents with SuperMinHash signatures.

Each text becomes its set of distinct runs of a few words; equal sets are handled as one.
A SuperMinHash signature gives every element a rank order over all places of the
signature, so places are correlated and the estimate varies less than with
independent hashes. Elements are taken through their orders step by step, and a
text is finished as soon as no later step can lower any place.

Sets that agree in a band of their signatures form families. Within a family, sets
are compared in full, and the links found are joined to groups by union-find.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.llm.components import connected
from reelstack.llm.text import Texts, Words, list_array, map_texts, mix, stored

#: Least similarity of a link, in percent of the union.
SIMILARITY = 80
#: 48 bands of 7 places: two sets of similarity 0.8 agree in none of them once in
#: 80,000 cases, two of similarity 0.1 in any once in 200,000.
BANDS, BAND_ROWS = 48, 7
#: A prime that holds all bands, so that every step size visits every place.
PLACES = 337
#: Shingles that one task compares at a time; larger families are cut into blocks.
BLOCK_SHINGLES = 2_000_000
#: Sets of a large family that are shown to each of its blocks.
SHARED_SETS = 64

_EMPTY = np.uint64((1 << 64) - 1)


def signatures(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures of several sets, given as one run of element hashes.

    In step ``j`` an element offers the value ``j`` plus a random fraction to the
    ``j``-th place of its own order. A set takes no further steps once all its
    places hold values below the next step's.
    """
    n = len(counts)
    places = np.full(n * PLACES, _EMPTY)
    owner = np.repeat(np.arange(n), counts)
    first = (mix(elements ^ np.uint64(0xA5A5A5A5A5A5A5A5)) % np.uint64(PLACES)).astype(np.int64)
    stride = (mix(elements + np.uint64(1)) % np.uint64(PLACES - 1)).astype(np.int64) + 1
    for step in range(PLACES):
        if not len(elements):
            break
        fraction = mix(elements + np.uint64(0x9E3779B97F4A7C15 * (step + 2) % (1 << 64)))
        value = np.uint64(step << 32) | (fraction >> np.uint64(32))
        np.minimum.at(places, owner * PLACES + (first + step * stride) % PLACES, value)
        highest = places.reshape(n, PLACES).max(axis=1)
        going = (highest >= np.uint64((step + 1) << 32))[owner]
        elements, owner = elements[going], owner[going]
        first, stride = first[going], stride[going]
    return places.reshape(n, PLACES)


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash per band of each signature."""
    rows = signature[:, : BANDS * BAND_ROWS].reshape(len(signature), BANDS, BAND_ROWS)
    value = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(BAND_ROWS):
        value = mix(value + rows[:, :, i])
    return value.view(np.int64)


def _shingles(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle."""
    words = Words(texts)
    runs, at = words.shingles(size)
    cuts = np.searchsorted(words.text[at], np.arange(len(texts) + 1))
    sets = [np.unique(runs[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    for n in np.unique(words.counts[(words.counts > 0) & (words.counts < size)]):
        runs, at = words.shingles(int(n))
        for i in np.flatnonzero(words.counts[words.text[at]] == n):
            sets[words.text[at[i]]] = runs[i : i + 1]
    return sets


def _sign(batch: pa.RecordBatch, size: int) -> dict:
    texts = Texts(batch.column("text"), lower=True)
    sets = _shingles(texts, size)
    counts = np.array([len(x) for x in sets])
    keys = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
    values = bands(signatures(np.concatenate(sets), counts))
    data, at = texts.data.tobytes(), texts.offsets.tolist()
    pack = zstandard.ZstdCompressor(level=3).compress
    return {
        "doc_id": batch.column("doc_id"),
        "row_hash": batch.column("row_hash"),
        "set_id": pa.array(keys, pa.binary()),
        "n_shingles": counts.astype(np.int64),
        "bands": list_array(values.ravel(), np.full(len(sets), BANDS)),
        "packed": pa.array([pack(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
    }


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first set of its group, linking sets of enough similarity.

    Groups are grown one set at a time against the sets not reached yet, so a
    family of near copies takes a few passes, not one per pair.
    """
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    cuts = np.concatenate(([0], np.cumsum(sizes)))
    own = [codes[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    marked = np.zeros(len(codes) and codes.max() + 1, bool)
    roots = np.arange(len(sets))
    left, left_codes = np.arange(len(sets)), codes
    queue: list[int] = []
    root = 0
    while len(left):
        if not queue:
            root = int(left[0])
            queue, left, left_codes = [root], left[1:], left_codes[sizes[root] :]
            continue
        at = queue.pop()
        marked[own[at]] = True
        ends = np.cumsum(sizes[left])
        common = np.diff(np.concatenate(([0], np.cumsum(marked[left_codes])))[np.append(0, ends)])
        marked[own[at]] = False
        linked = 100 * common >= SIMILARITY * (sizes[left] + sizes[at] - common)
        if linked.any():
            roots[left[linked]] = root
            queue += left[linked].tolist()
            left_codes = left_codes[np.repeat(~linked, sizes[left])]
            left = left[~linked]
    return roots


def _link_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Link the sets of each (family, block); rows arrive ordered by them."""

    def rows():
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("family", "block", "set_id", "packed")]
            yield from zip(*columns, strict=True)

    for _, group in groupby(rows(), key=lambda r: r[:2]):
        unpack = zstandard.ZstdDecompressor().decompress
        keys, sets = [], []
        for _, _, key, packed in group:
            keys.append(key)
            sets += _shingles(Texts(pa.array([unpack(packed).decode()])), size)
        roots = link_sets(sets)
        links = [(keys[i], keys[r]) for i, r in enumerate(roots) if i != r]
        yield pa.RecordBatch.from_pydict(
            {
                "a": pa.array([a for a, _ in links], pa.binary()),
                "b": pa.array([b for _, b in links], pa.binary()),
            }
        )


def _links(members: DataFrame, size: int) -> DataFrame:
    """Links within each (family, block) of (family, block, set_id, packed) rows."""
    return (
        members.repartition("family", "block")
        .sortWithinPartitions("family", "block", "set_id")
        .mapInArrow(lambda batches: _link_groups(batches, size), "a binary, b binary")
    )


def _verified(sets: DataFrame, families: DataFrame, size: int) -> DataFrame:
    """All links between sets of one family, confirmed on the full sets.

    A family within ``BLOCK_SHINGLES`` is compared in one task. A larger one is cut
    into blocks, each compared with a few shared sets, which joins most copies. Sets
    that stay outside the family's main group are then compared with every block.
    """
    sized = families.join(sets.select("set_id", "n_shingles"), "set_id")
    cut = sized.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"),
        F.count("*").alias("members"),
    )
    place = F.xxhash64("set_id")
    members = families.join(cut, "family").join(sets.select("set_id", "packed"), "set_id")
    shared = (F.col("blocks") > 1) & (
        F.pmod(F.xxhash64(place), F.ceil(F.col("members") / SHARED_SETS)) == 0
    )
    own = F.pmod(place, F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.explode(F.when(shared, every).otherwise(F.array(own))).alias("block")
    links = stored(_links(members.select("family", blocks, "set_id", "packed"), size), "near")
    large = stored(cut.where("blocks > 1"), "large")
    if large.isEmpty():
        return links

    groups = families.join(large, "family").join(
        connected(links).withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    groups = groups.withColumn("root", F.coalesce("root", "set_id"))
    main = (
        groups.groupBy("family", "root")
        .count()
        .groupBy("family")
        .agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    )
    groups = groups.join(main, "family").withColumn("outside", F.col("root") != F.col("main"))
    groups = stored(groups.select("family", "set_id", "blocks", "outside"), "outside")
    chunks = (
        groups.where("outside")
        .join(sets.select("set_id", "n_shingles"), "set_id")
        .groupBy("family")
        .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("chunks"))
    )
    rows = groups.join(chunks, "family").join(sets.select("set_id", "packed"), "set_id")
    chunk = F.pmod(F.xxhash64(place), F.col("chunks")).cast("int")
    # Task (i, j) holds block i and the sets of chunk j that are outside the main group.
    with_chunks = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda j: own * F.col("chunks") + j)
    with_blocks = F.transform(every, lambda i: i * F.col("chunks") + chunk)
    tasks = F.array_distinct(
        F.when(F.col("outside"), F.concat(with_chunks, with_blocks)).otherwise(with_chunks)
    )
    more = _links(rows.select("family", F.explode(tasks).alias("block"), "set_id", "packed"), size)
    return links.unionByName(stored(more, "near"))


def group_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5
) -> DataFrame:
    """One row per document: doc_id, row_hash, group, n_shingles, component_id, kept.

    Documents are linked if they share enough of their runs of ``shingle_words`` words.
    ``component_id`` is the smallest id among all documents that links lead to, and
    ``kept`` marks the documents that bear it. Texts without words are linked with
    nothing and have no ``group``. A document without an id is kept only if no other
    member of its group has one; repeated rows give repeated results. ``row_hash`` is
    a hash of the text and tells rows apart that share an id.
    """
    rows = docs.selectExpr(
        f"`{id_column}` as doc_id", f"`{text_column}` as text", f"xxhash64(`{text_column}`) as row_hash"
    )
    signed = stored(
        map_texts(
            rows,
            lambda batch: _sign(batch, shingle_words),
            "doc_id long, row_hash long, set_id binary, n_shingles long, bands array<long>, packed binary",
        ),
        "signed",
    )
    sets = signed.where("set_id is not null").dropDuplicates(["set_id"])
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    buckets = (
        banded.groupBy("band")
        .agg(F.min("set_id").alias("least"), F.count("*").alias("n"))
        .where("n > 1")
        .select("band", "least")
    )
    candidates = (
        banded.join(buckets, "band").where("set_id != least").selectExpr("set_id as a", "least as b")
    )
    pointed = connected(candidates)
    families = stored(
        pointed.selectExpr("node as set_id", "root as family").unionByName(
            pointed.selectExpr("root as set_id", "root as family").distinct()
        ),
        "families",
    )
    roots = connected(_verified(sets, families, shingle_words)).withColumnRenamed("node", "set_id")
    least = (
        signed.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("least_id"))
        .join(roots, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    named = least.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = least.join(named, "root").selectExpr("set_id", "root as group", "component_id")
    return (
        signed.select("doc_id", "row_hash", "set_id", "n_shingles")
        .join(groups, "set_id", "left")
        .withColumn(
            "component_id", F.expr("if(set_id is null, doc_id, component_id)")
        )
        .select(
            "doc_id",
            "row_hash",
            "group",
            "n_shingles",
            "component_id",
            F.expr("doc_id <=> component_id").alias("kept"),
        )
    )
