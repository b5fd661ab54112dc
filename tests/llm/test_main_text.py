"""Main texts of small pages made up for the test, and of given pages against a plain reading."""

import os
import time
from html.parser import HTMLParser

import pytest

from reelstack.llm.main_text import extract, extract_main_text

PROSE = "A long sentence, with more to say. And one more, to end."


@pytest.mark.parametrize(
    "inner, expected",
    [
        (f"<svg/><p>{PROSE}</p>", PROSE),
        (f"<svg viewBox='0 0 1 1'><path d=''/><text>no</text></svg><p>{PROSE}</p>", PROSE),
        ("<p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds, always.</p>", "Here x=2 holds, always."),
        (f"<p>{PROSE * 9}</p><section class='side-effects'><p>{PROSE}</p></section>", f"{PROSE * 9} {PROSE}"),
        (f"<p>{PROSE * 9}</p><div id=social-policy><p>{PROSE}</p></div>", f"{PROSE * 9} {PROSE}"),
        (f"<p>{PROSE * 9}</p><div class='share-links'><p>{PROSE}</p></div>", PROSE * 9),
        (f"<p>One, <span class='ad'>Buy <span>now</span>.</span>two.</p><p>{PROSE}</p>", f"One, two. {PROSE}"),
        (f"<p>One, <span class='ad'>two.</p><p>{PROSE}</p>", f"One, two. {PROSE}"),
        (f"<p>{PROSE}</p><ul><li><a>Home</a><li><a>Shop</a><li><a>Help</a></ul>", PROSE),
        (f"<p>{PROSE}</p><ul><li>Flour<li><a>Eggs</a><li>Milk</ul>", f"{PROSE} Flour Eggs Milk"),
    ],
)
def test_parts_of_an_article(inner, expected):
    assert extract(f"<body><nav>Home</nav><article><h1>Head</h1>{inner}</article><footer>(c)</footer>") == f"Head {expected}"


def test_link_lists_without_a_named_article():
    menu = "".join(f"<div><a>Some longer name of a page, number {i}.</a></div>" for i in range(40))
    assert extract(f"<body><section>{menu}</section><div><p>{PROSE}</p><p>{PROSE}</p></div>") == f"{PROSE} {PROSE}"


def test_deep_and_unclosed_pages_take_little_time():
    start = time.monotonic()
    assert extract("<div>" * 50_000 + PROSE + "</p>" * 50_000) == PROSE
    assert extract("<span class=ad>x " * 20_000).count("x") == 20_000
    assert time.monotonic() - start < 20


class ArticleReader(HTMLParser):
    """The text of the article element, without scripts and marked parts."""

    def __init__(self):
        super().__init__()
        self.text, self.skipped, self.inside = [], [], False

    def handle_starttag(self, tag, attrs):
        if tag == "article":
            self.inside = True
        words = set((dict(attrs).get("class") or "").split())
        if self.skipped and tag == self.skipped[-1] or tag in ("script", "style") or words & {"ad", "comments", "share"}:
            self.skipped.append(tag)
        if tag in ("p", "h1", "h2", "h3", "li", "div", "br", "section"):
            self.text.append(" " if tag != "br" else "")

    def handle_endtag(self, tag):
        if self.skipped and self.skipped[-1] == tag:
            self.skipped.pop()
        if tag == "article":
            self.inside = False

    def handle_data(self, data):
        if self.inside and not self.skipped:
            self.text.append(data)


def test_given_pages(spark, sf0001):
    pages = spark.read.parquet(os.path.join(sf0001, "pages.parquet"))
    got = {r["page_id"]: r for r in extract_main_text(pages).collect()}
    named = 0
    for row in pages.collect():
        if "<article" in (row["html"] or ""):
            named += 1
            reader = ArticleReader()
            reader.feed(row["html"])
            assert got[row["page_id"]].text.replace(" ", "") == "".join("".join(reader.text).split())
    assert named > 0 and len(got) == pages.count()


def test_odd_rows(spark):
    page = f"<article><p>{PROSE}</p></article>"
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", page, None), (3, "u", page, None), (None, "u", page * 2_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.text, r.n_chars) for r in extract_main_text(pages).collect())
    whole = " ".join([PROSE] * 2_000)
    assert got == [(0, whole, len(whole)), (1, "", 0), (2, "", 0)] + [(3, PROSE, len(PROSE))] * 2
