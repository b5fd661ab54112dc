"""The comparison of sources against whole-number sums over all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from reelstack.llm.divergence import compare_sources

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs, min_docs, top):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").translate(LOWER))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    rows = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= min_docs]
        others = sorted(s for x, s in groups if x == lang)

        def shares(n, kept=kept):
            total = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 2) // total for t in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        own, whole = shares(counts[lang, source]), shares(sum((counts[lang, s] for s in others), Counter()))
        pairs = []
        for other in others:
            if other != source:
                theirs = shares(counts[lang, other])
                pairs.append((-sum(distance(own[t], theirs[t]) for t in kept), other.encode()))
        terms = [
            (-distance(own[t], whole[t]), t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t]
        ]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            rows += [(lang, source, part, x.decode(), -v, i) for i, (v, x) in enumerate(found, 1)]
    return sorted(rows)


def made_up_documents():
    draw = random.Random(4)
    words = [f"{a}{b}{c}" for a in ("the", "Über", "中文") for b in ("", "ab", "longer") for c in "xyzäq"]
    docs = [
        (" ".join(draw.choices(words, k=30)) + f" only{i}", draw.choice(["en", "de", None]), draw.choice("abc"))
        for i in range(80)
    ]
    long_text = "rare " * 30_000
    return [*docs, docs[0], docs[0], (None, "en", None), ("1 2 3", "fr", "a"), ("", "fr", "b"), (long_text, "en", "é"), ("", "it", "a")]


@pytest.mark.parametrize("levels", [(1,), (2, 5), (4, 8)])
def test_equals_plain_version(spark, levels):
    docs = made_up_documents()
    rows = [(*d, "term", 7) for d in docs]
    table = spark.createDataFrame(rows, "text string, lang string, source string, term string, n int").repartition(4)
    got = compare_sources(table, min_docs=5, top_terms=4, levels=levels, block_terms=7).collect()
    assert sorted(map(tuple, got)) == plain(docs, 5, 4)


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
