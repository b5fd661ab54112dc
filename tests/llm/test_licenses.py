"""Licence templates on whole licence texts, and phrase places against a plain search."""

import random
import re

import pytest

from reelstack.llm import licenses


def written_out(label, name="Jane Doe"):
    """A licence as people write it: optional parts left in, names filled in."""
    text = re.sub(r"<<var:\d+>>", name, licenses.TEMPLATES[label])
    return re.sub(r"<<optional:(.*?)>>", r"\1", text)


def labels(text):
    return licenses.scan(text.lower().encode())[4]


@pytest.mark.parametrize("label", ["mit-text", "isc-text", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause"])
def test_whole_licences(label):
    text = written_out(label)
    assert labels(f"Copyright 2020.\n{text.upper()} And more.") == {label}
    # An added restriction, a changed word or a missing end is another licence.
    words = text.split()
    for changed in (
        re.sub(r"(Th\w+ software is provided)", r"You pay us. \1", text, flags=re.I),
        " ".join(words[:20] + ["never"] + words[20:]),
        " ".join(words[:-3]),
    ):
        found = licenses.scan(changed.lower().encode())
        assert found[4] == set() and 0 < found[5] < 1


@pytest.mark.parametrize(
    "text, expected",
    [
        ("x_cc_by_4.0", {"cc-by-4.0"}),
        ("CC BY-NC 4.0", {"cc-by-nc-4.0"}),
        ("under the terms of the MIT License", {"mit-grant"}),
        ("Foo is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
         " License as published by the Free Software Foundation, either version 3 of the License, or later.",
         {"gpl-notice", "gpl-3.0"}),
        ("GNU General Public License version 2", {"gpl-2.0"}),
        ("GNU General Public License", set()),
        ("", set()),
    ],
)
def test_notices(text, expected):
    assert labels(text) == expected


def test_phrases_and_odd_rows(spark):
    draw = random.Random(9)
    pieces = ["MIT", "License", "license,", "apache", "General Public", "LICENSE", "é", "licenses", "_", "x1"]
    texts = [" ".join(draw.choices(pieces, k=draw.randrange(30))) for _ in range(300)]
    texts += [None, "", "MIT License " * 20_000, texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [
            (at, label)
            for phrase, label in licenses.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        got = rows[i]
        assert (got.n_words, got.n_base) == (len(words), len(places))
        assert (got.first_word, got.last_word) == (min(starts, default=None), max(starts, default=None))
        assert got.base_labels == ",".join(sorted({label for _, label in places}))
