"""Write the token ids of a corpus as binary files, and read them back.

Documents lie in ascending order of their ids, each file holding a range of them. A
file has, in this order:

* ``b"IDS1"``, the bytes of an id (2 or 4), and the SHA-256 of the shared dictionary;
* one Zstandard frame for each document, compressed on its own with that dictionary,
  which lets even a short document shrink and be read without its neighbours;
* an Arrow table with document id, place of the frame, number of ids and their CRC-32;
* the place of that table, as eight bytes.

The dictionary is trained once on serialized ids of a bounded sample of documents and
stored beside the files. A Parquet table, ``files``, lists the files that belong to the
result and how many ids precede each; what a lost task left behind is not in it. The
folder must be one that PyArrow can write to from every node.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstack.llm.text import list_array, map_texts, slices

MAGIC = b"IDS1"
HEADER = "<4sB32s"
HEADER_BYTES = struct.calcsize(HEADER)
PLACE = "<Q"
PLACE_BYTES = struct.calcsize(PLACE)
DICTIONARY = "dictionary"
SLICE_BYTES = 1 << 23
#: Documents in a file, about.
FILE_DOCS = 20_000
#: Documents that the dictionary is trained on, the longest text among them, and its size.
SAMPLE_DOCS = 2_000
SAMPLE_BYTES = 20_000
DICTIONARY_BYTES = 64_000
#: Words whose ids are remembered by each worker process. When so many are new, those not
#: met since the last time are forgotten.
CACHED_WORDS = 500_000
LEVEL = 3

_encoders: dict[str, WordEncoder] = {}
_dictionaries: dict[str, zstandard.ZstdCompressionDict] = {}


class WordEncoder:
    """Token ids of many texts at once, equal to those of the vocabulary's library.

    Vocabularies that drop white space give a word the same ids wherever it stands, so
    each distinct word is encoded once. All others encode whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        words = ["Ab", "c,", "'s", "12", "é."]
        apart = [i for ids in self._encode(words) for i in ids]
        self.by_word = all(self._encode([gap.join(words)])[0] == apart for gap in (" ", "\n", " \n  "))
        # A token that stands between words and is never part of one.
        plain = [
            (i, t.content)
            for i, t in self.tokenizer.get_added_tokens_decoder().items()
            if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)
        ]
        self.mark = plain[-1] if plain else None

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before, a thousand at a time with a mark between them."""
        kind = f"<u{self.width}"
        odd = words
        if self.mark is not None:
            number, mark = self.mark
            # Words that hold a part of the mark could join it.
            odd = [w for w in words if mark[:2] in w or mark[-2:] in w]
            words = [w for w in words if not (mark[:2] in w or mark[-2:] in w)]
            parts = [words[i : i + 1000] for i in range(0, len(words), 1000)]
            for part, ids in zip(parts, self._encode([mark.join(p) for p in parts]), strict=True):
                ids = np.array(ids, kind)
                at = [*np.flatnonzero(ids == number).tolist(), len(ids)]
                data, start = ids.tobytes(), 0
                for word, end in zip(part, at, strict=True):
                    self.known[word] = data[start * self.width : end * self.width]
                    start = end + 1
        for word, ids in zip(odd, self._encode(odd), strict=True):
            self.known[word] = np.array(ids, kind).tobytes()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        texts = pc.fill_null(texts, "")
        kind = f"<u{self.width}"
        if not self.by_word:
            found = self._encode(texts.to_pylist())
            return np.array([i for ids in found for i in ids], kind), np.array([len(x) for x in found], np.int64)
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        ids = list(map(self.known.get, words))
        if None in ids:
            missing = [w for w, x in zip(words, ids, strict=True) if x is None]
            if len(self.known) + len(missing) > CACHED_WORDS:
                self.known, self.older = {}, self.known
            again = {w: self.older[w] for w in missing if w in self.older}
            self.known |= again
            self._learn([w for w in missing if w not in again])
            ids = [self.known[w] if x is None else x for w, x in zip(words, ids, strict=True)]
        binary = pa.array(ids, pa.large_binary())
        # Words one after the other: taking them by code copies their ids in text order.
        taken = binary.take(coded.indices)
        ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset : taken.offset + len(taken) + 1]
        data = taken.buffers()[2]
        flat = np.frombuffer(data, kind) if data is not None else np.empty(0, kind)
        flat = flat[ends[0] // self.width : ends[-1] // self.width]
        bounds = split.offsets.to_numpy()
        return flat, np.diff((ends - ends[0])[bounds - bounds[0]]) // self.width


def encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _with_end(flat: np.ndarray, counts: np.ndarray, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    if end_id is None:
        return flat, counts
    return np.insert(flat, np.cumsum(counts), end_id), counts + 1


def _as_bytes(flat: np.ndarray, counts: np.ndarray) -> Iterator[memoryview]:
    data, ends = memoryview(flat.tobytes()), np.cumsum(counts) * flat.itemsize
    for start, end in zip((ends - counts * flat.itemsize).tolist(), ends.tolist(), strict=True):
        yield data[start:end]


def train_dictionary(docs: DataFrame, total: int, tokenizer_path: str, end_id: int | None) -> bytes:
    """A Zstandard dictionary for the ids of short documents.

    It is trained on up to ``SAMPLE_DOCS`` of the ``total`` documents, drawn by a hash of
    their ids among those of at most ``SAMPLE_BYTES`` bytes. Too few documents give an
    empty dictionary.
    """
    one_in = max(total // (2 * SAMPLE_DOCS), 1)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0
    short = docs.where(drawn & F.octet_length("text").between(1, SAMPLE_BYTES))
    sample = short.select("text").orderBy(F.xxhash64("text"), "text").limit(SAMPLE_DOCS)
    flat, counts = encoder(tokenizer_path)(pa.array([r["text"] for r in sample.collect()], pa.string()))
    ids = [bytes(x) for x in _as_bytes(*_with_end(flat, counts, end_id))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b""


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"[a-z0-9]+:/", path):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _read(place: fs.FileSystem, path: str) -> bytes:
    with place.open_input_stream(path) as stream:
        return stream.read()


def _dictionary(folder: str, digest: bytes) -> zstandard.ZstdCompressionDict | None:
    """The dictionary with this hash, or None for the empty one."""
    key = digest.hex()
    if key not in _dictionaries:
        place, root = _folder(folder)
        data = _read(place, f"{root}/{DICTIONARY}-{key}")
        if hashlib.sha256(data).digest() != digest:
            raise ValueError(f"the dictionary {key} in {folder} is damaged")
        _dictionaries[key] = zstandard.ZstdCompressionDict(data) if data else None
    return _dictionaries[key]


FRAMES = "doc_id long, part int, n_ids long, crc long, frame binary"
FILES = "part int, file string, n_docs long, n_ids long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int | None = None,
    file_docs: int = FILE_DOCS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every text, add ``end_id`` to each, and write all ids to a new ``folder``.

    Missing and empty texts have only the end id. Documents without an id come first;
    documents that share one lie side by side in an order fixed by their ids. Other
    columns are ignored. An empty table gives a folder without documents.
    """
    rows = docs.selectExpr(f"cast(`{id_column}` as long) as doc_id", f"`{text_column}` as text")
    total = rows.count()
    parts = max(-(-total // file_docs), 1)
    shares = [i / parts for i in range(1, parts)]
    bounds = rows.agg(F.percentile_approx("doc_id", shares)).first()[0] if shares else None
    bounds = np.array(bounds or [], np.int64)

    dictionary = train_dictionary(rows, total, tokenizer_path, end_id)
    digest = hashlib.sha256(dictionary).digest()
    place, root = _folder(folder)
    place.create_dir(root)
    with place.open_output_stream(f"{root}/{DICTIONARY}-{digest.hex()}") as out:
        out.write(dictionary)

    def encode(batch: pa.RecordBatch) -> dict:
        flat, counts = _with_end(*encoder(tokenizer_path)(batch.column("text")), end_id)
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(folder, digest))
        wide = flat.astype("<u4")
        numbers = batch.column("doc_id")
        return {
            "doc_id": numbers,
            "part": np.searchsorted(bounds, pc.fill_null(numbers, -1 << 63), "left").astype(np.int32),
            "n_ids": counts,
            "crc": [zlib.crc32(x) for x in _as_bytes(wide, counts)],
            "frame": pa.array([press.compress(x) for x in _as_bytes(flat, counts)], pa.binary()),
        }

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = _folder(folder)
        out, index, at, part = None, [], HEADER_BYTES, 0
        # A name of its own for every attempt: only that of the one that counts is listed.
        name = f"{uuid.uuid4().hex}.ids"
        for batch in batches:
            for piece in slices(batch, "frame"):
                if out is None:
                    part = piece.column("part")[0].as_py()
                    out = place.open_output_stream(f"{root}/{name}")
                    out.write(struct.pack(HEADER, MAGIC, encoder(tokenizer_path).width, digest))
                frames = piece.column("frame")
                sizes = pc.binary_length(frames).to_numpy().astype(np.int64)
                out.write(b"".join(frames.to_pylist()))
                starts = at + np.cumsum(sizes) - sizes
                index.append(
                    pa.record_batch(
                        [piece.column("doc_id"), pa.array(starts), piece.column("n_ids"), piece.column("crc")],
                        ["doc_id", "at", "n_ids", "crc"],
                    )
                )
                at += int(sizes.sum())
        if out is None:
            return
        table = pa.Table.from_batches(index)
        with pa.ipc.new_stream(out, table.schema) as stream:
            stream.write_table(table)
        out.write(struct.pack(PLACE, at))
        out.close()
        total = pc.sum(table["n_ids"]).as_py()
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "file": [name], "n_docs": [len(table)], "n_ids": [total]}
        )

    frames = map_texts(rows, encode, FRAMES, size=SLICE_BYTES)
    ordered = frames.repartitionById(parts, "part").sortWithinPartitions("doc_id", "n_ids", "crc")
    listed = ordered.mapInArrow(write, FILES)
    listed.write.parquet(f"{folder.rstrip('/')}/files")


class TokenFile:
    """One file, opened for reading single documents."""

    def __init__(self, folder: str, name: str):
        place, root = _folder(folder)
        self.file = place.open_input_file(f"{root}/{name}")
        magic, self.width, digest = struct.unpack(HEADER, self.file.read_at(HEADER_BYTES, 0))
        if magic != MAGIC:
            raise ValueError(f"{name} in {folder} holds no token ids")
        size = self.file.size()
        self.end = struct.unpack(PLACE, self.file.read_at(PLACE_BYTES, size - PLACE_BYTES))[0]
        table = self.file.read_at(size - PLACE_BYTES - self.end, self.end)
        self.index = pa.ipc.open_stream(table).read_all()
        self.bounds = np.append(self.index["at"].to_numpy(), self.end)
        self.press = zstandard.ZstdDecompressor(dict_data=_dictionary(folder, digest))

    def ids(self, first: int, last: int) -> list[np.ndarray]:
        """Ids of the documents at the places ``first`` to ``last - 1`` of the index."""
        start = int(self.bounds[first])
        data = memoryview(self.file.read_at(int(self.bounds[last]) - start, start))
        at = (self.bounds[first : last + 1] - start).tolist()
        frames = [data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        return [np.frombuffer(self.press.decompress(x), f"<u{self.width}") for x in frames]


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: list[int] | None = None, with_ids: bool = True
) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_ids, crc
    (CRC-32 of the ids as read, each in four bytes, low one first) and ids.

    With ``doc_ids``, only the frames of those documents are read. Without ``with_ids``,
    the ids are read and checked, but left out of the rows.
    """
    files = spark.read.schema(FILES).parquet(f"{folder.rstrip('/')}/files")
    # One row per file, so a single ordered window is enough.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    wanted = None if doc_ids is None else pa.array(doc_ids, pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                counts = file.index["n_ids"].to_numpy()
                starts = row["before"] + np.cumsum(counts) - counts
                crcs = file.index["crc"].to_numpy()
                for a, b in _runs(file, wanted):
                    ids = file.ids(a, b)
                    found = np.array([zlib.crc32(x.astype("<u4")) for x in ids], np.int64)
                    if (found != crcs[a:b]).any():
                        raise ValueError(f"{row['file']} in {folder} is damaged")
                    out = {
                        "doc_id": file.index["doc_id"].slice(a, b - a).combine_chunks(),
                        "start": starts[a:b],
                        "n_ids": np.array([len(x) for x in ids], np.int64),
                        "crc": found,
                    }
                    if with_ids:
                        out["ids"] = list_array(np.concatenate(ids).astype(np.int32), out["n_ids"])
                    yield pa.RecordBatch.from_pydict(out)

    spread = listed.repartition(max(files.count(), 1))
    return spread.mapInArrow(read, "doc_id long, start long, n_ids long, crc long" + ", ids array<int>" * with_ids)


def _runs(file: TokenFile, wanted: pa.Array | None) -> Iterator[tuple[int, int]]:
    """Places of the documents to read, as runs of about a megabyte of frames."""
    if wanted is not None:
        for i in np.flatnonzero(pc.is_in(file.index["doc_id"], wanted).to_numpy()).tolist():
            yield i, i + 1
        return
    cuts = np.flatnonzero(np.diff(file.bounds[:-1] >> 20)) + 1
    edges = [0, *cuts.tolist(), len(file.index)]
    yield from ((a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if a < b)
