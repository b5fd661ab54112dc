"""Find licence statements by matching texts against licence templates.

A template is licence wording with mark-up. Plain words are mandatory,
``<<optional: ... >>`` may be missing as a whole, and ``<<var:N>>`` stands for up
to N words of any kind (names, years). Each template is compiled into a small
automaton over words; a text is accepted where all mandatory words follow each
other exactly, with only the marked regions free. Case, punctuation and line
breaks do not matter.

Short mentions such as "MIT License" are counted as well, as phrases.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstack.llm.text import LETTERS_AND_DIGITS, Texts, map_texts

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Phrases that name a licence, and the label each gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met:"
    " <<optional:1.>> Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer."
    " <<optional:2.>> Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)
BSD_ADVERTISING = (
    " <<optional:3.>> All advertising materials mentioning features or use of this software must"
    " display the following acknowledgement: This product includes software developed by <<var:12>>"
)
BSD_NAMES = (
    " Neither the name of <<var:12>> nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission."
)
BSD_DISCLAIMER = (
    " This software is provided by <<var:12>> \"as is\" and any express or implied warranties,"
    " including, but not limited to, the implied warranties of merchantability and fitness for a"
    " particular purpose are disclaimed. In no event shall <<var:12>> be liable for any direct,"
    " indirect, incidental, special, exemplary, or consequential damages (including, but not"
    " limited to, procurement of substitute goods or services; loss of use, data, or profits; or"
    " business interruption) however caused and on any theory of liability, whether in contract,"
    " strict liability, or tort (including negligence or otherwise) arising in any way out of the"
    " use of this software, even if advised of the possibility of such damage."
)

#: Licence wording with its optional and replaceable regions, by label. Whole licences run to
#: the end of their mandatory wording; the others are notices that name a licence.
TEMPLATES = {
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of"
        " <<var:6>> (the \"Software\"), to deal in the Software without restriction, including"
        " without limitation the rights to use, copy, modify, merge, publish, distribute,"
        " sublicense, and/or sell copies of the Software, and to permit persons to whom the"
        " Software is furnished to do so, subject to the following conditions: The above"
        " copyright notice and this permission notice <<optional:(including the next paragraph)>>"
        " shall be included in all copies or substantial portions of the Software."
        " The Software is provided \"as is\", without warranty of any kind, express or implied,"
        " including but not limited to the warranties of merchantability, fitness for a particular"
        " purpose and noninfringement. In no event shall <<var:12>> be liable for any claim, damages"
        " or other liability, whether in an action of contract, tort or otherwise, arising from, out"
        " of or in connection with the Software or the use or other dealings in the Software."
    ),
    "isc-text": (
        "Permission to use, copy, modify, and<<optional:/or>> distribute this software for any"
        " purpose with or without fee is hereby granted, provided that the above copyright notice"
        " and this permission notice appear in all copies."
        " The software is provided \"as is\" and <<var:12>> disclaims all warranties with regard to"
        " this software including all implied warranties of merchantability and fitness. In no event"
        " shall <<var:12>> be liable for any special, direct, indirect, or consequential damages or any"
        " damages whatsoever resulting from loss of use, data or profits, whether in an action of"
        " contract, negligence or other tortious action, arising out of or in connection with the use"
        " or performance of this software."
    ),
    "bsd-2-clause": BSD_GRANT + BSD_DISCLAIMER,
    "bsd-3-clause": BSD_GRANT + " <<optional:3.>>" + BSD_NAMES + BSD_DISCLAIMER,
    "bsd-4-clause": BSD_GRANT + BSD_ADVERTISING + " <<optional:4.>>" + BSD_NAMES + BSD_DISCLAIMER,
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 <<optional:(the \"License\"); you may not"
        " use this file except in compliance with the License.>>"
    ),
    "gpl-notice": (
        "is free software: you can redistribute it and/or modify it under the"
        " terms of the GNU <<optional:Lesser>> General Public License as published by the Free"
        " Software Foundation"
    ),
    "gpl-3.0": (
        "GNU General Public License <<optional:as published by the FSF>>"
        " <<optional:as published by the Free Software Foundation>> <<optional:either>> version 3"
    ),
    "gpl-2.0": (
        "GNU General Public License <<optional:as published by the FSF>>"
        " <<optional:as published by the Free Software Foundation>> <<optional:either>> version 2"
    ),
    "mit-grant": "<<optional:Released>> under the <<optional:terms of the>> MIT License",
    "cc-by-nc-4.0": "CC BY NC 4.0",
    "cc-by-4.0": "CC BY 4.0",
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ),
}

REGION = re.compile(r"<<(optional|var):(.*?)>>", re.S)


def _words(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


class Template:
    """A template as an automaton: state ``i`` waits for the ``i``-th word.

    ``skips[i]`` holds the states reachable from ``i`` without reading a word;
    ``free[i]`` says how many words of any kind may be read while waiting there.
    """

    def __init__(self, markup: str):
        self.words: list[bytes] = []
        self.jumps: dict[int, int] = {}
        self.free: dict[int, int] = {}
        mandatory: list[bytes] = []
        at = 0
        for region in [*REGION.finditer(markup), None]:
            plain = _words(markup[at : region.start() if region else None])
            self.words += plain
            mandatory += plain
            if region is None:
                break
            at = region.end()
            if region[1] == "var":
                self.free[len(self.words)] = int(region[2])
            elif inner := _words(region[2]):
                self.jumps[len(self.words)] = len(self.words) + len(inner)
                self.words += inner
        # The longest mandatory word is likely the rarest; texts without it cannot match.
        self.key = max(mandatory, key=len)
        self.heads = {self.words[i] for i in self._closure({0: 0}) if i < len(self.words)}

    def _closure(self, states: dict[int, int]) -> dict[int, int]:
        todo = list(states)
        while todo:
            state = todo.pop()
            target = self.jumps.get(state)
            if target is not None and target not in states:
                states[target] = 0
                todo.append(target)
        return states

    def match(self, words: list[bytes], start: int) -> tuple[bool, int]:
        """Whether the automaton accepts from ``start``, and how far it came."""
        last = len(self.words)
        states = self._closure({0: 0})
        furthest = 0
        for at in range(start, len(words) + 1):
            if last in states:
                return True, last
            if at == len(words) or not states:
                break
            following: dict[int, int] = {}
            for state, used in states.items():
                if self.words[state] == words[at]:
                    following[state + 1] = 0
                if used < self.free.get(state, 0):
                    following[state] = min(following.get(state, used + 1), used + 1)
            states = self._closure(following)
            furthest = max([furthest, *states])
        return False, furthest


@cache
def _compiled() -> tuple[dict[str, Template], list, dict[bytes, list[str]], re.Pattern]:
    """Templates by label, phrases, the labels of each key word, and the pattern of these words."""
    templates = {label: Template(markup) for label, markup in TEMPLATES.items()}
    phrases = [(_words(phrase), label) for phrase, label in PHRASES.items()]
    keys: dict[bytes, list[str]] = {phrase[-1]: [] for phrase, _ in phrases}
    for label, template in templates.items():
        keys.setdefault(template.key, []).append(label)
    return templates, phrases, keys, re.compile(b"|".join(map(re.escape, keys)))


def scan(text: bytes) -> tuple[int, int | None, int | None, set[str], set[str], float]:
    """Phrase places, their first and last word, labels and score of one lower-case text.

    The score is 1 for an accepted template, else the share of the best-matching
    template's words that were read in order, at most 0.9. Only templates whose key word
    stands in the text are tried.
    """
    templates, phrases, keys, pattern = _compiled()
    if not pattern.search(text):
        return 0, None, None, set(), set(), 0.0
    words = WORD.findall(text)
    heads: dict[bytes, list[str]] = {}
    for label in [label for key in keys.keys() & set(words) for label in keys[key]]:
        for word in templates[label].heads:
            heads.setdefault(word, []).append(label)
    places: list[int] = []
    named: set[str] = set()
    found: set[str] = set()
    score = 0.0
    for at, word in enumerate(words):
        for phrase, label in phrases:
            if word == phrase[0] and words[at : at + len(phrase)] == phrase:
                places.append(at)
                named.add(label)
        for label in heads.get(word, ()):
            template = templates[label]
            accepted, read = template.match(words, at)
            if accepted:
                found.add(label)
                score = 1.0
            else:
                score = max(score, 0.9 * read / len(template.words))
    if places:
        score = max(score, 0.5)
    return len(places), min(places, default=None), max(places, default=None), named, found, score


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the licence statements in its whole text.

    A missing or empty text gives zero counts, empty labels and score 0. Repeated
    rows give repeated results; other columns are ignored.
    """

    def one(batch: pa.RecordBatch) -> dict:
        texts = Texts(batch.column("text"), lower=True)
        starts, _ = texts.runs(LETTERS_AND_DIGITS[texts.data])
        counts = np.diff(np.searchsorted(starts, texts.offsets))
        data, at = texts.data.tobytes(), texts.offsets.tolist()
        rows = []
        for low, high in zip(at[:-1], at[1:], strict=True):
            text = data[low:high]
            n, first, last, named, found, score = scan(text)
            rows.append((n, first, last, ",".join(sorted(named)), ",".join(sorted(named | found)), score))
        columns = list(zip(*rows, strict=True))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
        names = ["n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        return {"doc_id": batch.column("doc_id"), "n_words": counts.astype(np.int64)} | {
            name: pa.array(values, kind) for name, values, kind in zip(names, columns, kinds, strict=True)
        }

    rows = docs.selectExpr(f"`{id_column}` as doc_id", f"`{text_column}` as text")
    return map_texts(
        rows,
        one,
        "doc_id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double",
    )
