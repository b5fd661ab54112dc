"""Words, lines and hashes of whole texts, computed on Arrow buffers.

A batch is cut into slices of about a megabyte. One slice holds whole texts
only, so its arrays grow with the longest single text and never with the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from reelstack.session import ensure_checkpoint_dir

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)

_codes = np.arange(256)
SPACE_SEPARATED = ~((_codes == 0x20) | ((_codes >= 9) & (_codes <= 13)))
LETTERS_AND_DIGITS = (
    ((_codes >= 0x30) & (_codes <= 0x39))
    | ((_codes >= 0x41) & (_codes <= 0x5A))
    | ((_codes >= 0x61) & (_codes <= 0x7A))
    | (_codes >= 0x80)
)
LOWER = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be used alone."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _grown(powers: np.ndarray, factor: int, size: int) -> np.ndarray:
    if len(powers) > size:
        return powers
    steps = np.full(1 << int(size).bit_length(), np.uint64(factor))
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Hashes:
    """64-bit hashes of any range of a sequence, equal for equal content everywhere."""

    def __init__(self, values: np.ndarray):
        global _powers, _inverse_powers
        _powers = _grown(_powers, _BASE, len(values) + 1)
        _inverse_powers = _grown(_inverse_powers, _BASE_INVERSE, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        values = (self.sums[ends] - self.sums[starts]) * _inverse_powers[starts]
        return mix(values + (ends - starts).astype(np.uint64))

    def each(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` values."""
        values = self.sums[size:] - self.sums[:-size]
        values *= _inverse_powers[: len(values)]
        values += np.uint64(size)
        return mix(values)


class Texts:
    """The texts of one slice as one run of UTF-8 bytes; a missing text is empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        self.data = raw[at[0] : at[-1]]
        self.offsets = at - at[0]
        if lower:
            self.data = LOWER[self.data]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        sums = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest marked runs; none crosses a text's end."""
        if not len(mask):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(mask))]
        opens = mask.copy()
        opens[1:] &= ~mask[:-1]
        opens[edges] = mask[edges]
        closes = mask.copy()
        closes[:-1] &= ~mask[1:]
        closes[edges - 1] = mask[edges - 1]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    @cached_property
    def values(self) -> np.ndarray:
        """A random 64-bit value for each byte, by which ranges of bytes are hashed."""
        return _BYTE_VALUES[self.data]

    @cached_property
    def hashes(self) -> Hashes:
        return Hashes(self.values)


class Words:
    """The words of a slice: byte ranges, hashes and the text each belongs to."""

    def __init__(self, texts: Texts, letters: np.ndarray = SPACE_SEPARATED):
        self.marked = letters[texts.data]
        self.starts, self.ends = texts.runs(self.marked)
        self.first = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.hash = texts.hashes(self.starts, self.ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words of one text, and their first words."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        value = self.hash[:n].copy()
        for i in range(1, size):
            value *= np.uint64(_BASE)
            value += self.hash[i : i + n]
        at = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
        return mix(value[at]), at


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    part = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(low, high - low)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], dict | None],
    schema: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to slices of every partition; no shuffle is needed.

    ``function`` returns the columns of the result by name, as arrays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, size):
                out = function(part)
                if out is not None:
                    yield pa.RecordBatch.from_pydict(out)

    return df.mapInArrow(run, schema)


def list_array(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Lists of the given lengths over one flat array."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it again.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no repeated work. The files stay until the folder is cleared.
    """
    spark: SparkSession = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
