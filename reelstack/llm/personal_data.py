"""Find personal data: fixed formats first, then identifiers known by their context.

Mail addresses, network addresses, payment cards and phone numbers are matched by
format. They, and long hexadecimal keys, are the seeds of a bootstrapping step:
the words before an identifier form a pattern, and Spark scores patterns and
identifiers in turns over the graph that links them. A pattern is trusted as far
as the identifiers in it are, and an identifier as far as its best pattern is.
Identifiers of other shapes that stand in well-trusted patterns are then reported.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.llm.text import map_texts, stored

KINDS = ("email", "ip", "card", "phone", "id")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
#: Identifier-like tokens: letters and digits, also over single signs within. Those
#: that are long enough and hold a digit count.
TOKEN = re.compile(r"[A-Za-z0-9_]++(?:[-./+][A-Za-z0-9_]++)*+")
LEAST_LENGTH = 8
KEY = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})")
#: What stands before an identifier: up to three words, and signs or spaces.
CONTEXT = re.compile(
    r"(?<![^\W\d_])((?:[^\W\d_]++[ \t]++){0,2}[^\W\d_]++)([ \t]*[=:#\"'.][ =:#\"'\t]*|[ \t]+)\Z"
)
CONTEXT_CHARS = 60

ROUNDS = 3
#: Trust from which a pattern reports the identifiers in it.
TRUSTED = 0.8
#: Different identifiers that a pattern must have.
LEAST_SUPPORT = 5


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _mails(text: str) -> list[tuple[int, int]]:
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            spans.append((start, host.end()))
        # What lies before this sign was looked at; a later name begins behind it.
        free = host.end() if host else at + 1
        at = text.find("@", free)
    return spans


def find_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of everything that matches by format, in order."""
    spans = [(a, b, 0) for a, b in _mails(text)]
    if DIGITS.search(text):
        for m in ADDRESS.finditer(text):
            parts = [part.lstrip("0") for part in m[0].split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                spans.append((m.start(), m.end(), 1))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((m.start(), m.end(), 2))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 10 <= len(DIGITS.findall(m[0])) <= 15:
                    spans.append((m.start(), m.end(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def find_tokens(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Identifiers with each pattern of one to three words before them, seeds among them."""
    found = []
    starts = {a: (b, True) for a, b, _ in spans}
    for m in TOKEN.finditer(text):
        if m.end() - m.start() >= LEAST_LENGTH and m.start() not in starts and DIGITS.search(m[0]):
            starts[m.start()] = (m.end(), bool(KEY.fullmatch(m[0])))
    ends = {a: b for a, b, _ in sorted(spans)}
    covered = 0
    for start, (end, seed) in sorted(starts.items()):
        covered = max(covered, ends.get(start, 0))
        before = CONTEXT.search(text[max(0, start - CONTEXT_CHARS) : start])
        if before:
            words = before[1].lower().split()
            signs = re.sub(r"\s+", " ", before[2])
            for first in range(len(words)):
                found.append(
                    {"start": start, "end": end, "seed": seed, "known": start < covered,
                     "pattern": " ".join(words[first:]) + signs, "value": text[start:end]}
                )
    return found


FOUND = "array<struct<start:int,kind:int,end:int>>"
TOKENS = "array<struct<start:int,end:int,seed:boolean,known:boolean,pattern:string,value:string>>"
SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
TOKEN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_()), ("known", pa.bool_()),
     ("pattern", pa.string()), ("value", pa.string())]
)


def _scan(batch: pa.RecordBatch) -> dict:
    texts = pc.fill_null(batch.column("text"), "").to_pylist()
    spans = [find_formats(text) for text in texts]
    tokens = [find_tokens(t, s) if DIGITS.search(t) else [] for t, s in zip(texts, spans, strict=True)]
    named = [[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in spans]
    return {
        "doc_id": batch.column("doc_id"),
        "row_hash": batch.column("row_hash"),
        "found": pa.array(named, pa.list_(SPAN)),
        "tokens": pa.array(tokens, pa.list_(TOKEN_TYPE)),
    }


def trusted_patterns(tokens: DataFrame) -> DataFrame:
    """Score patterns and identifiers in turns; return the patterns worth trusting.

    ``tokens`` holds pattern, value and seed. Seeds keep full trust. In each round a
    pattern with enough identifiers gets their mean trust, and every other identifier
    that of its best pattern.
    """
    edges = stored(
        tokens.groupBy("pattern", F.xxhash64("value").alias("value")).agg(F.max("seed").alias("seed")),
        "patterns",
    )
    trust = edges.select("pattern", "value", "seed", F.col("seed").cast("double").alias("trust"))
    for _ in range(ROUNDS):
        patterns = (
            trust.groupBy("pattern")
            .agg(F.avg("trust").alias("mean"), F.count("*").alias("support"))
            .where(F.col("support") >= LEAST_SUPPORT)
        )
        values = (
            edges.join(patterns, "pattern")
            .groupBy("value")
            .agg(F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("mean"))).alias("trust"))
        )
        trust = edges.join(values, "value")
    return (
        trust.groupBy("pattern")
        .agg(F.avg("trust").alias("mean"), F.count("*").alias("support"))
        .where((F.col("mean") >= TRUSTED) & (F.col("support") >= LEAST_SUPPORT))
        .select("pattern")
    )


def find_personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All spans of each document: doc_id, row_hash and ``found``, a sorted list of
    (start, kind, end) in code points, ``kind`` being a place in ``KINDS``.

    ``row_hash`` is a hash of the text and tells rows apart that share an id.
    Missing and empty texts have no spans; repeated rows give repeated results.
    """
    rows = docs.selectExpr(
        f"`{id_column}` as doc_id", f"`{text_column}` as text", f"xxhash64(`{text_column}`) as row_hash"
    )
    scanned = stored(
        map_texts(rows, _scan, f"doc_id long, row_hash long, found {FOUND}, tokens {TOKENS}"), "scan"
    )
    tokens = scanned.select("doc_id", "row_hash", F.explode("tokens").alias("t")).select(
        "doc_id", "row_hash", "t.*"
    )
    extra = (
        tokens.where("not known")
        .join(trusted_patterns(tokens), "pattern")
        .groupBy(F.col("doc_id").alias("extra_id"), F.col("row_hash").alias("extra_hash"))
        .agg(
            F.collect_set(
                F.struct("start", F.lit(KINDS.index("id")).alias("kind"), "end")
            ).alias("extra")
        )
    )
    same = F.expr("doc_id <=> extra_id and row_hash = extra_hash")
    every = F.concat("found", F.coalesce("extra", F.expr(f"cast(array() as {FOUND})")))
    return scanned.join(extra, same, "left").select(
        "doc_id", "row_hash", F.sort_array(every).alias("found")
    )


def redact_personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The same rows and columns with every span of personal data replaced by its
    kind in angle brackets; overlapping spans are replaced as one."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_redact(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.expr(f"`{id_column}`").alias("own_id"),
        F.expr(f"xxhash64(`{text_column}`)").alias("own_hash"),
    )
    found = (
        find_personal_data(docs, id_column, text_column)
        .where(F.size("found") > 0)
        .dropDuplicates(["doc_id", "row_hash"])
    )
    same = F.expr("own_id <=> doc_id and own_hash = row_hash")
    text = F.col("row")[text_column]
    return rows.join(found, same, "left").select(
        *[
            F.when(F.col("found").isNull(), text).otherwise(redacted(text, "found")).alias(c)
            if c == text_column
            else F.col("row")[c].alias(c)
            for c in docs.columns
        ]
    )


def _redact(text: str | None, spans: list | None) -> str | None:
    if text is None or spans is None:
        return text
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"<{KINDS[span['kind']]}>"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])
