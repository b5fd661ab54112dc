"""Find and remove passages that repeat, by seeds that are extended to full length.

A passage is a window of a fixed number of units: bytes, or words. Every window
names one short seed within it, the one with the smallest hash, so equal windows
name equal seeds, and neighbouring windows mostly share theirs. Only seeds travel:

1. Texts are packed into blocks. Each block reports its seeds, each with a hash of
   the stretch of windows around it; equal stretches of a block are reported once.
2. Seeds are brought together by hash. Where the whole stretch is equal too, all
   its windows repeat. Where only the seed is equal, the match must be extended.
3. For those stretches the blocks report single windows, and the ones that occur
   elsewhere extend the match to its exact ends.
4. Each block joins the windows it has to remove and returns what is left.

A passage that a large part of the corpus shares costs one entry per block in any
step, however many documents of the block have it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.llm.text import Hashes, Texts, Words, list_array, map_texts, stored

BLOCK_BYTES = 1 << 20
#: Text whose seeds one task brings together.
BUCKET_BYTES = 8 << 20
SEEDS = "bucket int, block long, anchor array<long>, stretch array<long>, rank array<long>, many array<boolean>"
ANSWERS = "block long, bucket int, entry array<int>, least array<long>, open array<boolean>"
WINDOWS = "bucket int, block long, anchor array<long>, rank array<long>, many array<boolean>"
REPEATED = "block long, bucket int, entry array<int>"


@dataclass(frozen=True)
class Rule:
    """What counts as a repeat.

    ``units`` turns texts into one hash per unit and the first unit of each text.
    With ``first_stays`` a passage stays in the documents with the smallest id that
    have it; otherwise all places of a repeated passage are removed. Texts are packed
    into blocks of ``block`` bytes, and one task brings together the seeds of
    ``bucket`` bytes; rules with many seeds need smaller ones.
    """

    units: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    window: int
    seed: int
    first_stays: bool
    block: int = BLOCK_BYTES
    bucket: int = BUCKET_BYTES


def _blocks(batch: pa.RecordBatch) -> dict:
    texts = Texts(batch.column("text"))
    packed = zstandard.ZstdCompressor(level=6).compress(texts.data.tobytes())
    return {
        "block": pa.array([int.from_bytes(os.urandom(8), "little") >> 1], pa.int64()),
        "doc_id": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
        "length": pa.array([np.diff(texts.offsets).tolist()], pa.list_(pa.int64())),
        "packed": pa.array([packed], pa.binary()),
    }


#: Bits of a sort key that hold a place; blocks are far smaller than that.
PLACE = np.uint64((1 << 28) - 1)


def _earliest(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` hashes the place of its smallest, the first of equals."""
    least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[step:], least[:-step])
        span += step
    return (least & PLACE).view(np.int64)


class Block:
    """The texts of a block with their stretches of windows, in a fixed order.

    Stretches are grouped into entries: equal seed and equal content. ``least`` is
    the smallest rank known for each entry's content; places of a higher rank go.
    """

    def __init__(self, row: dict, rule: Rule, buckets: int):
        self.rule, self.buckets = rule, buckets
        self.doc_id = row["doc_id"]
        data = zstandard.ZstdDecompressor().decompress(row["packed"])
        offsets = np.concatenate(([0], np.cumsum(row["length"]))).astype(np.int64)
        column = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(row["length"]), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )
        self.texts = Texts(column)
        values, self.first = rule.units(self.texts)
        self.hashes, self.size = Hashes(values), len(values)
        self._find()

    def _find(self) -> None:
        rule, last = self.rule, self.size - self.rule.window + 1
        owner = np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), np.diff(self.first))
        start, length = np.empty(0, np.int64), np.empty(0, np.int64)
        anchor = np.empty(0, np.uint64)
        if last > 0:
            seeds = self.hashes.each(rule.seed)
            named = _earliest(seeds, rule.window - rule.seed + 1)
            whole = np.flatnonzero(owner[:last] == owner[rule.window - 1 :])
            named = named[whole]
            opens = np.flatnonzero(np.diff(named, prepend=-1))
            start, length = whole[opens], np.diff(opens, append=len(whole))
            anchor = seeds[named[opens]]
        stretch = self.hashes(start, start + length + rule.window - 1)
        ids = np.array([-(1 << 62) if x is None else x for x in self.doc_id], np.int64)
        rank = ids[owner[start]] if rule.first_stays else np.zeros(len(start), np.int64)
        order = np.lexsort((rank, stretch, anchor))
        self.start, self.length, self.rank = start[order], length[order], rank[order]
        anchor, stretch = anchor[order], stretch[order]
        new = np.ones(len(order), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (stretch[1:] != stretch[:-1])
        self.head = np.flatnonzero(new)
        self.entry = np.cumsum(new) - 1
        self.anchor, self.stretch = anchor[self.head], stretch[self.head]
        self.many = np.diff(self.head, append=len(order)) > 1
        self.own_rank = self.rank[self.head]
        self.least = np.where(self.many & (not rule.first_stays), -1, self.own_rank)
        self.open = np.zeros(len(self.head), bool)
        self.cuts = self._cuts(self.anchor)

    def _cuts(self, hashes: np.ndarray) -> np.ndarray:
        """Where each bucket begins among sorted hashes."""
        return np.searchsorted(_bucket(hashes, self.buckets), np.arange(self.buckets + 1))

    def hear(self, answers: list[dict]) -> None:
        """Take in what other blocks have."""
        for answer in answers:
            at = self.cuts[answer["bucket"]] + np.asarray(answer["entry"], np.int64)
            self.least[at] = np.minimum(self.least[at], answer["least"])
            self.open[at] = answer["open"]

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, entry and offset of all single windows of the open entries."""
        entries = np.flatnonzero(self.open)
        first, length = self.start[self.head[entries]], self.length[self.head[entries]]
        owner = np.repeat(entries, length)
        offset = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        start = np.repeat(first, length) + offset
        hashes = self.hashes(start, start + self.rule.window)
        order = np.lexsort((offset, owner, hashes))
        return hashes[order], owner[order], offset[order]

    def removed(self, repeated: list[dict]) -> np.ndarray:
        """Which units stand in a window that has to go."""
        gone = self.rank > self.least[self.entry]
        steps = np.zeros(self.size + 1, np.int64)
        np.add.at(steps, self.start[gone], 1)
        np.add.at(steps, (self.start + self.length + self.rule.window - 1)[gone], -1)
        if repeated:
            hashes, owner, offset = self.windows()
            cuts = self._cuts(hashes)
            at = np.concatenate([cuts[r["bucket"]] + np.asarray(r["entry"], np.int64) for r in repeated])
            ends = np.append(self.head, len(self.start))
            # The window is gone from every place of its entry that the entry itself left.
            times = ends[owner[at] + 1] - ends[owner[at]]
            member = np.repeat(ends[owner[at]], times) + (
                np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            )
            start = self.start[member] + np.repeat(offset[at], times)
            np.add.at(steps, start, 1)
            np.add.at(steps, start + self.rule.window, -1)
        return np.cumsum(steps[:-1]) > 0


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _by_bucket(block: int, cuts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    full = np.flatnonzero(np.diff(cuts))
    counts = np.diff(cuts)[full]
    return pa.RecordBatch.from_pydict(
        {"bucket": full.astype(np.int32), "block": np.full(len(full), block, np.int64)}
        | {name: list_array(values, counts) for name, values in columns.items()}
    )


def _gathered(table: pa.Table, names: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """The listed columns as flat arrays, behind them each entry's row and place."""
    table = table.combine_chunks()
    flat = [table.column(n).combine_chunks().flatten().to_numpy(zero_copy_only=False) for n in names]
    counts = np.array([len(x) for x in table.column(names[0])], np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return *flat, row, place.astype(np.int32)


def _replies(table: pa.Table, row: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """Send entries, ordered by row, back to the blocks that the rows came from."""
    order = np.argsort(row, kind="stable")
    rows, counts = np.unique(row, return_counts=True)
    return pa.table(
        {"block": table.column("block").take(rows), "bucket": table.column("bucket").take(rows)}
        | {name: list_array(values[order], counts) for name, values in columns.items()}
    )


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of runs of equal keys, and the run of each entry."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _match_seeds(table: pa.Table, first_stays: bool) -> pa.Table:
    anchor, stretch, rank, many, row, place = _gathered(table, ("anchor", "stretch", "rank", "many"))
    order = np.lexsort((rank, stretch, anchor))
    anchor, stretch, rank, many = anchor[order], stretch[order], rank[order], many[order]
    heads, group = _groups(anchor, stretch)
    if not len(heads):
        return _replies(table, row, {"entry": place, "least": rank, "open": many})
    least = rank[heads]
    if not first_stays:
        least = np.where(np.add.reduceat(1 + many.astype(np.int64), heads) > 1, -1, 0)
    anchors, of_anchor = _groups(anchor)
    contents = np.bincount(of_anchor[heads], minlength=len(anchors))
    first = rank == rank[heads][group] if first_stays else np.isin(np.arange(len(rank)), heads)
    opened = (contents[of_anchor] > 1) & first
    told = opened | (least[group] < rank)
    return _replies(
        table,
        row[order][told],
        {"entry": place[order][told], "least": least[group][told], "open": opened[told]},
    )


def _match_windows(table: pa.Table, first_stays: bool) -> pa.Table:
    anchor, rank, many, row, place = _gathered(table, ("anchor", "rank", "many"))
    order = np.lexsort((rank, anchor))
    anchor, rank, many = anchor[order], rank[order], many[order]
    heads, group = _groups(anchor)
    if not len(heads):
        return _replies(table, row, {"entry": place})
    if first_stays:
        told = rank > rank[heads][group]
    else:
        told = (np.add.reduceat(1 + many.astype(np.int64), heads) > 1)[group] & ~many
    return _replies(table, row[order][told], {"entry": place[order][told]})


def remove_repeats(
    docs: DataFrame,
    rule: Rule,
    finish: Callable[[Block, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply a rule to (doc_id, text) rows; ``finish`` turns a block and its removed
    units into the columns of ``schema``, one row per document."""
    blocks = stored(
        map_texts(
            docs.select("doc_id", "text"),
            _blocks,
            "block long, doc_id array<long>, length array<long>, packed binary",
            size=rule.block,
        ),
        "blocks",
    )
    total = blocks.agg(F.sum(F.expr("aggregate(length, 0L, (a, x) -> a + x)"))).first()[0] or 0
    buckets = 1 + total // rule.bucket

    def each(function: Callable[[Block, dict], pa.RecordBatch]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    yield function(Block(row, rule, buckets), row)

        return run

    def seeds(block: Block, row: dict) -> pa.RecordBatch:
        columns = {
            "anchor": block.anchor.view(np.int64),
            "stretch": block.stretch.view(np.int64),
            "rank": block.own_rank,
            "many": block.many,
        }
        return _by_bucket(row["block"], block.cuts, columns)

    def windows(block: Block, row: dict) -> pa.RecordBatch:
        block.hear(row["answers"])
        hashes, owner, _ = block.windows()
        columns = {
            "anchor": hashes.view(np.int64),
            "rank": block.own_rank[owner],
            "many": block.least[owner] < block.own_rank[owner],
        }
        return _by_bucket(row["block"], block._cuts(hashes), columns)

    def last(block: Block, row: dict) -> pa.RecordBatch:
        block.hear(row["answers"] or [])
        return pa.RecordBatch.from_pydict(finish(block, block.removed(row["repeated"] or [])))

    first_stays = rule.first_stays
    answers = stored(
        blocks.mapInArrow(each(seeds), SEEDS)
        .groupBy("bucket")
        .applyInArrow(lambda t: _match_seeds(t, first_stays), ANSWERS)
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "entry", "least", "open")).alias("answers")),
        "answers",
    )
    repeated = (
        blocks.join(answers.where("exists(answers, a -> exists(a.open, o -> o))"), "block")
        .mapInArrow(each(windows), WINDOWS)
        .groupBy("bucket")
        .applyInArrow(lambda t: _match_windows(t, first_stays), REPEATED)
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "entry")).alias("repeated"))
    )
    return blocks.join(answers, "block", "left").join(repeated, "block", "left").mapInArrow(each(last), schema)


def _bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.values, texts.offsets


def _whole_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return words.hash, words.first


def _per_text(marked: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
    return sums[first[1:]] - sums[first[:-1]]


def _remaining(data: np.ndarray, kept: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The kept bytes of each text."""
    ends = np.concatenate(([0], np.cumsum(_per_text(kept, offsets)))).astype(np.int32)
    left = np.ascontiguousarray(data[kept])
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(left)]
    )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every byte range of ``length`` that a document with a smaller id has too.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept``, the
    remaining bytes. Missing texts count as empty. A document without an id comes
    before all others; documents that share an id do not take passages from each
    other.
    """

    def finish(block: Block, gone: np.ndarray) -> dict:
        texts = block.texts
        opens, _ = texts.runs(gone)
        return {
            "doc_id": pa.array(block.doc_id, pa.int64()),
            "n_bytes": np.diff(texts.offsets),
            "n_removed": texts.per_text(gone),
            "n_spans": np.diff(np.searchsorted(opens, texts.offsets)).astype(np.int64),
            "kept": _remaining(texts.data, ~gone, texts.offsets),
        }

    rows = docs.selectExpr(f"`{id_column}` as doc_id", f"`{text_column}` as text")
    # Shorter seeds repeat by chance in ordinary text, and each such match has to be extended.
    rule = Rule(_bytes, length, min(20, length), True, BLOCK_BYTES // 2, BUCKET_BYTES // 4)
    return remove_repeats(
        rows, rule, finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = 35, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every run of ``length`` words that also stands anywhere else.

    Returns doc_id, n_words, n_removed and ``kept``, the remaining words joined by
    single spaces. Missing texts have no words. Rows that repeat take all their long
    passages from each other.
    """

    def finish(block: Block, gone: np.ndarray) -> dict:
        texts, first = block.texts, block.first
        starts, ends = texts.runs(Words(texts).marked)
        data = np.append(texts.data, np.uint8(0))
        starts, ends = starts[~gone], ends[~gone]
        left = np.diff(first) - _per_text(gone, first)
        # A space follows every kept word but the last of its text.
        spaced = np.ones(len(starts), np.int64)
        spaced[np.cumsum(left)[left > 0] - 1] = 0
        data[ends[spaced > 0]] = 0x20
        steps = np.zeros(len(data) + 1, np.int8)
        np.add.at(steps, starts, 1)
        np.add.at(steps, ends + spaced, -1)
        kept = np.cumsum(steps[: len(texts.data)], dtype=np.int8) > 0
        return {
            "doc_id": pa.array(block.doc_id, pa.int64()),
            "n_words": np.diff(first).astype(np.int64),
            "n_removed": _per_text(gone, first),
            "kept": _remaining(data[:-1], kept, texts.offsets),
        }

    rows = docs.selectExpr(f"`{id_column}` as doc_id", f"`{text_column}` as text")
    rule = Rule(_whole_words, length, min(12, length), False)
    return remove_repeats(rows, rule, finish, "doc_id long, n_words long, n_removed long, kept binary")
