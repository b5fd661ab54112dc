"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them.

The encoder is a Viterbi search for the segmentation with the best total piece
score. It reads a text as a stream: only boundaries within one longest piece of
the current character are kept, and ids are written out as soon as all surviving
paths run through the same boundary. Scores are log-probabilities; vocabularies built by
merges have none, and get them from the order of the merges. Characters outside the vocabulary become
their UTF-8 bytes, so decoding always gives back the exact text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from reelstack.llm.text import list_array, map_texts

SPACE = "▁"
CHUNK = re.compile(r" *+[^ \n]++| ++|\n")
LOWEST = float("-inf")
#: Chunks whose ids are remembered by each worker process; the memory is emptied when full.
CACHED_CHUNKS = 500_000
LONGEST_CACHED = 48
#: Offset of Zipf's law: the piece of the n-th merge has a probability in proportion to
#: 1 / (n + ZIPF_OFFSET). Between 100 and 1,000 it changes few ids.
ZIPF_OFFSET = 100

_codecs: dict[str, PieceCodec] = {}


class PieceCodec(dict):
    """Encoder and decoder for one vocabulary file.

    As a mapping it gives the ids of a chunk (a word with all spaces before it,
    spaces alone or a line break), packed as 32-bit integers, and remembers short
    chunks. Pieces that reach beyond a chunk are not used, so every path of the
    search runs through the chunks' ends.
    """

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.byte_ids = [0] * 256
        pieces: dict[str, tuple[float, tuple[int, ...]]] = {}
        self.decoded: list[bytes] = []
        given = [model.get_score(i) for i in range(model.get_piece_size())]
        # The scores of a vocabulary built by merges number them: 0, -1, -2 and so on.
        merged = all(score <= 0 and score.is_integer() for score in given)
        for i, score in enumerate(given):
            piece = model.id_to_piece(i)
            raw = piece.replace(SPACE, " ").encode()
            if model.is_byte(i):
                raw = bytes([int(piece[3:-1], 16)])
                self.byte_ids[raw[0]] = i
            elif model.is_control(i) or model.is_unknown(i):
                raw = b""
            elif CHUNK.fullmatch(piece.replace(SPACE, " ")):
                pieces[piece] = (-log(ZIPF_OFFSET - score) if merged else score, (i,))
            self.decoded.append(raw)
        self.longest = max(map(len, pieces))
        #: The pieces as a tree: sign -> (signs that follow, score, ids), without ids
        #: where signs only begin a piece.
        self.tree: dict[str, tuple] = {}
        for piece, (score, ids) in sorted(pieces.items()):
            following = self.tree
            for sign in piece[:-1]:
                following = following.setdefault(sign, ({}, LOWEST, ()))[0]
            following[piece[-1]] = ({}, score, ids)
        #: Pairs of signs that stand next to each other in any piece.
        self.joined = {p[i : i + 2].replace(SPACE, " ") for p in pieces for i in range(len(p) - 1)}
        #: Score of each byte of a character without a piece.
        self.spelled = min(score for score, _ in pieces.values()) - 1

    def __missing__(self, chunk: str) -> bytes:
        # Where no piece joins two signs, all paths run through the boundary between them.
        joined = self.joined
        cuts = [i for i in range(1, len(chunk)) if chunk[i - 1 : i + 1] not in joined]
        if cuts:
            parts = map(chunk.__getitem__, map(slice, [0, *cuts], [*cuts, len(chunk)]))
            ids = b"".join([self[part] for part in parts])
        else:
            ids = array("i", self.viterbi(chunk)).tobytes()
        if len(chunk) <= LONGEST_CACHED:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def viterbi(self, text: str) -> Iterator[int]:
        """Ids of the best segmentation of ``text``, each as soon as it is certain.

        Pieces write a space as a sign of its own; where a text holds that very
        sign, it is spelled in bytes, as are all characters without a piece.
        """
        stream = text.replace(SPACE, "\uffff").replace(" ", SPACE)
        tree, longest, size = self.tree, self.longest, len(stream)
        # Of each boundary in the window, counted from ``done``: the score of the best
        # path to it, where its last piece begins, and that piece's ids.
        scores, starts, ids = [0.0], [0], [()]
        done = at = 0
        while done + at < size:
            # Paths through a long run of spaces may stay apart; steps then grow with the window.
            stop = min(at + max(2 * longest, at), size - done)
            more = stop + longest + 1 - len(scores)
            scores += [LOWEST] * more
            starts += [0] * more
            ids += [()] * more
            window = stream[done : done + stop + longest]
            for at in range(at, stop):
                so_far, to, following = scores[at], at, tree
                for sign in window[at : at + longest]:
                    if sign not in following:
                        break
                    following, score, piece = following[sign]
                    to += 1
                    score += so_far
                    if score > scores[to]:
                        scores[to], starts[to], ids[to] = score, at, piece
                if scores[at + 1] == LOWEST:
                    spelled = tuple(self.byte_ids[b] for b in text[done + at].encode())
                    ids[at + 1], starts[at + 1] = spelled, at
                    scores[at + 1] = so_far + self.spelled * len(spelled)
            at += 1
            if done + at < size:
                shared = self._shared(scores, starts, at)
                yield from self._path(starts, ids, shared)
                scores, ids = scores[shared:], ids[shared:]
                starts = [x - shared for x in starts[shared:]]
                done, at = done + shared, at - shared
        yield from self._path(starts, ids, at)

    @staticmethod
    def _shared(scores: list, starts: list, at: int) -> int:
        """The last boundary that all paths still open at ``at`` run through."""
        live = {b for b in range(at, len(scores)) if scores[b] != LOWEST}
        while len(live) > 1:
            last = max(live)
            live.remove(last)
            live.add(starts[last])
        return live.pop()

    @staticmethod
    def _path(starts: list, ids: list, end: int) -> Iterator[int]:
        pieces = []
        while end > 0:
            pieces.append(ids[end])
            end = starts[end]
        for piece in reversed(pieces):
            yield from piece

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text. Like every word, the first one has a space before it."""
        if not text:
            return np.empty(0, np.int32)
        chunks = CHUNK.findall(" " + text)
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that the ids were made from."""
        return b"".join(map(self.decoded.__getitem__, ids))[1:].decode()


def codec(path: str) -> PieceCodec:
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encode_texts(
    docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, ids, n_ids, and whether the ids decode to the text.

    Missing and empty texts have no ids. Repeated rows give repeated results and
    other columns are ignored.
    """

    def one(batch: pa.RecordBatch) -> dict:
        pieces = codec(model_path)
        texts = pc.fill_null(batch.column("text"), "").to_pylist()
        ids = [pieces.encode(text) for text in texts]
        counts = np.array([len(x) for x in ids], np.int64)
        intact = [pieces.decode(x.tolist()) == text for x, text in zip(ids, texts, strict=True)]
        return {
            "doc_id": batch.column("doc_id"),
            "ids": list_array(np.concatenate(ids), counts),
            "n_ids": counts,
            "intact": pa.array(intact, pa.bool_()),
        }

    rows = docs.selectExpr(f"`{id_column}` as doc_id", f"`{text_column}` as text")
    return map_texts(rows, one, "doc_id long, ids array<int>, n_ids long, intact boolean")


def decode_ids(
    encoded: DataFrame, model_path: str, id_column: str = "doc_id", ids_column: str = "ids"
) -> DataFrame:
    """Turn (doc_id, ids) rows back into texts; missing and empty ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_path)
        for batch in batches:
            texts = [pieces.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())}
            )

    rows = encoded.selectExpr(f"`{id_column}` as doc_id", f"`{ids_column}` as ids")
    return rows.mapInArrow(run, "doc_id long, text string")
