"""Quality rules from how a public tokenizer sees a text.

Natural text in a language costs a typical number of characters per token, needs
few byte-fallback tokens and spreads over many tokens, more so the longer it is. For
every language and length the rules take the quartiles of these measures over all
documents, and reject texts that lie far outside them: random letters, encoded data,
tables and lists of symbols. Plain counts (symbols, repeated lines and words) are
reported beside them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.llm.text import Texts, Words, map_texts, mix, stored

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
#: Distance from the nearer quartile, in quartile ranges, beyond which a text is rejected.
FENCE = 2.0
#: Least quartile range of each measure, so that uniform corpora reject nothing by chance.
LEAST_RANGE = {"chars_per_token": 0.05, "byte_share": 0.02, "token_entropy": 0.25}
#: Fewer documents than this have no quartiles of their own.
LEAST_DOCUMENTS = 50
#: Stands for texts of all lengths.
ANY_LENGTH = -1
#: Texts with fewer tokens are too short for the measures to tell anything.
LEAST_TOKENS = 50
CACHED_WORDS = 500_000

_models: dict[str, WordTokens] = {}


class WordTokens(dict):
    """Token ids of single words by the vocabulary at ``path``, as packed 32-bit
    integers. Pieces never reach across a space, so words can be encoded alone."""

    def __init__(self, path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.model.encode(word.decode("utf-8", "replace")), np.int32).tobytes()
        if len(word) <= 48:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _tokens(path: str) -> WordTokens:
    if path not in _models:
        _models[path] = WordTokens(path)
    return _models[path]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once, and which repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_other = later.copy()
    any_other[order[:-1][same]] = True
    return any_other, later


def _measure(batch: pa.RecordBatch, path: str) -> dict:
    texts = Texts(batch.column("text"))
    words = Words(texts)
    n = len(texts)
    leading = (texts.data & 0xC0) != 0x80

    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    three, at = words.shingles(3)
    repeated, _ = _repeats(three ^ salt[words.text[at]])
    covered = np.zeros(len(words.hash), bool)
    for step in range(3):
        covered[at[repeated] + step] = True

    starts, ends = texts.runs(texts.data != 0x0A)
    marked = np.concatenate(([0], np.cumsum(words.marked)))
    full = marked[ends] > marked[starts]
    starts, ends = starts[full], ends[full]
    line_text = np.searchsorted(texts.offsets, starts, "right") - 1
    _, again = _repeats(texts.hashes(starts, ends) ^ salt[line_text])

    encode, data = _tokens(path), texts.data.tobytes()
    n_tokens, n_bytes, entropy = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
    for i, (low, high) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], strict=True)):
        ids = np.frombuffer(b"".join(map(encode.__getitem__, data[low:high].split())), np.int32)
        if len(ids):
            kinds, times = np.unique(ids, return_counts=True)
            share = times / len(ids)
            n_tokens[i], entropy[i] = len(ids), -(share * np.log2(share)).sum()
            n_bytes[i] = times[encode.is_byte[kinds]].sum()
    chars = texts.per_text(words.marked & leading)
    least = np.maximum(n_tokens, 1)
    return {
        "doc_id": batch.column("doc_id"),
        "lang": batch.column("lang"),
        "n_words": words.counts.astype(np.int64),
        "word_chars": chars,
        "n_symbols": texts.per_text(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(line_text[again], minlength=n).astype(np.int64),
        "n_repeat_words": np.bincount(words.text[covered], minlength=n).astype(np.int64),
        "n_tokens": n_tokens,
        "chars_per_token": chars / least,
        "byte_share": n_bytes / least,
        "token_entropy": entropy,
    }


def score_quality(
    docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """One row per document with its counts, tokenizer measures and verdict.

    ``kept`` is false for texts under 50 words, texts of which over half the words
    stand in repeated three-word windows, and texts outside the bands of their
    language and length. Bands need 50 documents: rare lengths are held against the
    whole language, and rare languages against nothing. Missing texts count as empty;
    documents without a language form a group of their own; repeated rows give repeated
    results; other columns are ignored.
    """
    rows = docs.selectExpr(
        f"`{id_column}` as doc_id",
        f"`{text_column}` as text",
        f"coalesce(cast(`{lang_column}` as string), '') as lang",
    )
    measured = stored(
        map_texts(
            rows,
            lambda batch: _measure(batch, model_path),
            "doc_id long, lang string, n_words long, word_chars long, n_symbols long,"
            " n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double,"
            " byte_share double, token_entropy double",
        ),
        "quality",
    )
    # Lengths are told apart by powers of two.
    measured = measured.withColumn("length", F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int"))
    # Written first, so that Spark knows its size and sends it to the rows if it is small.
    bands = stored(
        measured.where(F.col("n_tokens") >= LEAST_TOKENS)
        .withColumn("length", F.explode(F.array("length", F.lit(ANY_LENGTH))))
        .groupBy("lang", "length")
        .agg(F.count("*").alias("n"), *[F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in LEAST_RANGE])
        .where(F.col("n") >= LEAST_DOCUMENTS),
        "bands",
    )
    own = bands.select("lang", "length", F.struct(*LEAST_RANGE).alias("own"))
    whole = bands.where(F.col("length") == ANY_LENGTH).select("lang", F.struct(*LEAST_RANGE).alias("whole"))
    outside = F.lit(False)
    for measure, least in LEAST_RANGE.items():
        band = F.coalesce(F.col("own")[measure], F.col("whole")[measure])
        reach = FENCE * F.greatest(band[1] - band[0], F.lit(least))
        outside = outside | ~F.col(measure).between(band[0] - reach, band[1] + reach)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = (F.col("n_tokens") >= LEAST_TOKENS) & outside
    return (
        measured.join(own, ["lang", "length"], "left")
        .join(whole, "lang", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~(failed | F.coalesce(judged, F.lit(False))))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "chars_per_token", "byte_share", "token_entropy",
        )
    )
