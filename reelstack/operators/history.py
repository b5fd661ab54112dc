"""Trailing user-history features over a bounded frame of earlier ratings.

Each rating sees the up to ``frame`` ratings of the same user just before it,
in the order timestamp, movieId, rating (numeric order; the rating key makes
the order total). A plain ``Window.partitionBy("userId")`` would put a bulk
account holding a tenth of all rows into one task, so the frame is computed
over chunks:

1. **Chunks with a halo.** Users with at most ``chunk_rows`` ratings are one chunk
   each. The ratings of the few others get positions (see ``ordered_positions``) and
   are cut into chunks of ``chunk_rows``; the last ``frame`` rows of each chunk are
   copied into the next one as read-only halo rows. A row's frame then always lies
   inside its own chunk, and no task holds a whole bulk account.
2. **Running totals.** One sort puts each chunk in order, and its rows are read in batches
   together with the ``frame`` rows before them. What a frame holds is the difference
   between a running total at the current row and at the frame's first row: the same work
   for each row whatever the frame's length, and exact for sums that are exact in their
   type. A task never holds more than a batch, however long the history.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstack.functions.columns import LIKE_THRESHOLD

HISTORY_ORDER = ["timestamp", "movieId", "rating"]
DEFAULT_FRAME = 100
DEFAULT_CHUNK_ROWS = 20_000
DEFAULT_BLOCK_SECONDS = 3600
#: Rows whose tokens are counted at once. Each token that occurs there takes a column, so
#: long stretches cost more the more tokens there are.
FEW_TOKENS_ROWS, MANY_TOKENS_ROWS = 1_000, 250


def ordered_positions(
    df: DataFrame,
    group: str = "userId",
    order: list[str] = HISTORY_ORDER,
    time_col: str = "timestamp",
    block_seconds: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row within its group in the
    given order (``order`` must start with ``time_col`` and be total).

    Rows are counted per (group, time block); a window over those counts, at most one row
    per block of the data's span whatever its volume, gives each block's offset, and a
    ``row_number`` inside each block adds the rank within it.
    """
    blk = F.floor(F.col(time_col) / F.lit(block_seconds))
    d = df.where(F.col(group).isNotNull() & F.col(time_col).isNotNull()).withColumn("_blk", blk)
    counts = d.groupBy(group, "_blk").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group, "_blk", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_boff")
    )
    # Every row has an offset. An inner join would add a filter of its own below ``df``,
    # which would then be computed once more.
    joined = d.join(offsets, [group, "_blk"], "left")
    within = Window.partitionBy(group, "_blk").orderBy(*order)
    return joined.withColumn(
        "_pos", F.col("_boff") + F.row_number().over(within) - F.lit(1)
    ).drop("_boff", "_blk")


def with_chunks(
    df: DataFrame,
    frame: int = DEFAULT_FRAME,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    group: str = "userId",
    order: list[str] = HISTORY_ORDER,
    time_col: str = "timestamp",
) -> DataFrame:
    """Add ``_chunk`` and ``_halo``, which marks the copies that only serve as history."""
    size = max(int(chunk_rows), int(frame), 1)
    df = df.where(F.col(group).isNotNull())
    # At most one row for every ``size`` rows, so each task can have all of them.
    busy = df.groupBy(group).count().where(F.col("count") > size).select(group, F.lit(True).alias("_busy"))
    marked = df.join(F.broadcast(busy), group, "left")
    single = marked.where("_busy is null").select(
        *df.columns, F.lit(0).cast("bigint").alias("_chunk"), F.lit(False).alias("_halo")
    )
    pos = ordered_positions(marked.where("_busy").select(*df.columns), group, order, time_col)
    chunk = F.floor(F.col("_pos") / F.lit(size))
    own = F.struct(chunk.alias("_chunk"), F.lit(False).alias("_halo"))
    copy = F.struct((chunk + 1).alias("_chunk"), F.lit(True).alias("_halo"))
    in_halo = F.pmod(F.col("_pos"), F.lit(size)) >= F.lit(size - frame)
    copies = F.explode(F.when(in_halo, F.array(own, copy)).otherwise(F.array(own)))
    return single.unionByName(pos.select(*df.columns, copies.alias("_copy")).select(*df.columns, "_copy.*"))


@dataclass(frozen=True)
class History:
    """What to find out about the up to ``frame`` rows before each row.

    ``sums``: columns to add up, with the value that stands for a missing one; gives
    ``_<column>_sum`` and ``_<column>_squares``. ``liked``: a column of which the values at
    the first ``slots`` liked ratings are wanted (``newest``: at the latest ones, latest
    first); gives ``_liked1`` and so on. ``tokens``: a column of lists; gives
    ``_frequent1`` and so on, the ``slots`` tokens that liked ratings have most often, ties
    by first appearance. More than ``counted_tokens`` different ones are counted in shorter
    stretches of rows, with the same result.
    """

    frame: int = DEFAULT_FRAME
    sums: dict[str, int] = field(default_factory=dict)
    liked: str | None = None
    tokens: str | None = None
    slots: int = 5
    newest: bool = False
    counted_tokens: int = 64

    def schema(self, columns: T.StructType) -> list[T.StructField]:
        """The added columns; ``_n`` is the number of rows in the frame."""
        added = [T.StructField("_n", T.LongType())]
        for c in self.sums:
            kind = T.DoubleType() if columns[c].dataType == T.DoubleType() else T.LongType()
            added += [T.StructField(f"_{c}_sum", kind), T.StructField(f"_{c}_squares", kind)]
        if self.liked:
            kind = columns[self.liked].dataType
            added += [T.StructField(f"_liked{i + 1}", kind) for i in range(self.slots)]
        if self.tokens:
            added += [T.StructField(f"_frequent{i + 1}", T.StringType()) for i in range(self.slots)]
        return added

    def add(self, rows: pa.Table, starts: np.ndarray, past: int) -> list[pa.Array]:
        """The added columns of all rows but the first ``past``; ``starts`` has where the
        frame of each row begins."""
        now = np.arange(past, rows.num_rows)
        start = starts[past:]
        added = [pa.array(now - start)]
        for c, missing in self.sums.items():
            values = rows[c].fill_null(missing).to_numpy()
            values = values.astype(np.float64 if values.dtype.kind == "f" else np.int64)
            for x in (values, values * values):
                upto = np.concatenate((np.zeros(1, x.dtype), np.cumsum(x)))
                added.append(pa.array(upto[now] - upto[start]))
        likes = rows["rating"].fill_null(0).to_numpy() > LIKE_THRESHOLD
        if self.liked:
            places = np.append(np.flatnonzero(likes), 0)
            upto = np.concatenate(([0], np.cumsum(likes)))
            values = rows[self.liked].combine_chunks()
            for i in range(self.slots):
                at = upto[now] - 1 - i if self.newest else upto[start] + i
                missing = upto[now] - upto[start] <= i
                added.append(values.take(pa.array(places[np.where(missing, 0, at)], mask=missing)))
        if self.tokens:
            added += self._frequent(rows[self.tokens].combine_chunks(), likes, starts, past)
        return added

    def _frequent(self, lists: pa.ListArray, likes: np.ndarray, starts: np.ndarray, past: int) -> list[pa.Array]:
        coded = pc.list_flatten(lists).dictionary_encode()
        row = pc.list_parent_indices(lists).to_numpy()
        place = np.arange(len(row)) - np.searchsorted(row, row)
        code = coded.indices.to_numpy()
        kept = likes[row]
        row, place, code = row[kept], place[kept], code[kept]
        best = np.full((len(starts) - past, self.slots), -1)
        step = FEW_TOKENS_ROWS if len(coded.dictionary) <= self.counted_tokens else MANY_TOKENS_ROWS
        for a in range(past, len(starts), step):
            b = min(a + step, len(starts))
            held = slice(*np.searchsorted(row, (starts[a], b)))
            found = most_frequent(
                row[held] - starts[a], place[held], code[held], starts[a:b] - starts[a], np.arange(a, b) - starts[a], self.slots
            )
            best[a - past : b - past, : found.shape[1]] = found
        return [coded.dictionary.take(pa.array(np.maximum(x, 0), mask=x < 0)) for x in best.T]


def most_frequent(
    row: np.ndarray, place: np.ndarray, code: np.ndarray, start: np.ndarray, end: np.ndarray, k: int
) -> np.ndarray:
    """For each frame from row ``start`` to before ``end``, the up to ``k`` codes that stand
    in it most often, ties by first appearance; -1 where there are fewer. Code number i
    stands at ``place[i]`` of ``row[i]``, in ascending order."""
    if not len(row):
        return np.empty((len(start), 0), np.int64)
    codes, column = np.unique(code, return_inverse=True)
    rows, width, span = int(end[-1]) + 1, len(codes), int(place.max()) + 1
    cell = row * width + column
    upto = np.zeros((rows + 1, width), np.int64)
    np.cumsum(np.bincount(cell, minlength=rows * width).reshape(rows, width), axis=0, out=upto[1:])
    count = upto[end] - upto[start]
    first = np.full(rows * width, rows * span)
    # From the last to the first, so that the first place of a code in a row stays.
    first[cell[::-1]] = (row * span + place)[::-1]
    first = np.minimum.accumulate(first.reshape(rows, width)[::-1], axis=0)[::-1]
    absent = np.iinfo(np.int64).max
    key = ((count.max() - count) * (rows * span + 1) + first[start]) * width + np.arange(width)
    key[count == 0] = absent
    k = min(k, width)
    key = np.sort(np.partition(key, k - 1, axis=1)[:, :k], axis=1)
    return np.where(key == absent, -1, codes[key % width])


def _reader(history: History, group: str, names: list[str]):
    """Adds the history to rows that come sorted by group, chunk and time."""
    needed = {group, "_chunk", "rating", *history.sums, history.liked, history.tokens} - {None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]).select(sorted(needed))
            rows = pa.concat_tables([before, rows]).combine_chunks() if before else rows
            past = rows.num_rows - batch.num_rows
            at = np.arange(rows.num_rows)
            new = np.zeros(len(at), bool)
            for c in (group, "_chunk"):
                values = rows[c].to_numpy()
                new[1:] |= values[1:] != values[:-1]
            starts = np.maximum(np.maximum.accumulate(np.where(new, at, 0)), at - history.frame)
            kept = [c for c in batch.schema.names if c not in ("_chunk", "_halo")]
            columns = [batch.column(c) for c in kept] + history.add(rows, starts, past)
            yield pa.RecordBatch.from_arrays(columns, names).filter(pc.invert(batch.column("_halo")))
            before = rows.slice(max(0, rows.num_rows - history.frame))

    return run


def with_trailing(
    df: DataFrame,
    history: History,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    group: str = "userId",
    order: list[str] = HISTORY_ORDER,
    time_col: str = "timestamp",
    items: DataFrame | None = None,
) -> DataFrame:
    """Add what ``history`` asks for. Row count is kept.

    ``items`` has columns to add by ``movieId``.
    """
    rows = with_chunks(df, history.frame, chunk_rows, group, order, time_col)
    if items is not None:
        rows = rows.join(items, "movieId", "left")
    given = [f for f in rows.schema if f.name not in ("_chunk", "_halo")]
    schema = T.StructType([*given, *history.schema(rows.schema)])
    ordered = rows.repartition(group, "_chunk").sortWithinPartitions(group, "_chunk", *order)
    return ordered.mapInArrow(_reader(history, group, schema.names), schema)
