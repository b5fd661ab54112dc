"""Extract the main text of web pages by tag-path ratios.

A page is read as text blocks, each under the path of block tags above it. Text
length and punctuation are summed per path and set against the number of blocks:
prose has long blocks with punctuation, menus and notices have short ones without.
Text in links counts for neither. The two ratios are smoothed over neighbouring paths,
multiplied, and paths over the threshold are content. The element that holds most of
the content is the article; its blocks and all other content are the result, without
lists of links and without parts that are marked as something else (navigation,
adverts, comments, forms and the like).
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelstack.llm.text import map_texts

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>?",
    re.S,
)
MARKS = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
SPACES = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?…、。，]")

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup or not shown.
OPAQUE = frozenset(
    "script style noscript template textarea title iframe svg select annotation annotation-xml".split()
)
#: Elements within a line of text; they do not end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr img"
    " math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder"
    " munderover mstyle mpadded mphantom menclose mtable mtr mtd".split()
)
#: Elements that an open element of the same group ends by itself.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Block elements before which an open paragraph ends.
PARAGRAPH_ENDS = frozenset(
    "p div article section aside header footer nav main ul ol dl table form h1 h2 h3 h4 h5 h6"
    " blockquote pre figure address hr fieldset details".split()
)
#: Elements that do not belong to an article's text; only a form may hold all of it.
ASIDE = frozenset("nav footer aside form button dialog menu head".split())
#: Words in class, id or role that mark adverts, also within a line.
ADVERT_MARKS = frozenset("ad ads advert adverts advertisement banner promo sponsored sponsor".split())
#: Words that mark a part as something other than the article.
ASIDE_MARKS = ADVERT_MARKS | frozenset(
    "nav navigation navbar menu"
    " breadcrumb breadcrumbs sidebar side aside footer header masthead cookie cookies consent notice"
    " popup modal newsletter subscribe signup share social related recommended comment comments"
    " respond discussion replies widget toolbar search login".split()
)
#: Marks of readers' remarks, which can be longer than the article they stand below.
REMARK_MARKS = frozenset("comment comments respond discussion replies".split())
#: Words that say nothing about a part's content, as in ``site-footer`` or ``share-links``.
LAYOUT_WORDS = frozenset(
    "site page main top bottom left right box bar block list links link area section wrapper wrap"
    " container inner outer panel unit slot item items group buttons button row col column".split()
)
#: Elements that are never marked, whatever their class says about the layout.
UNMARKED = frozenset("html body main article".split())
#: Elements that hold text of an article but never a whole one.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol pre blockquote td th tr table thead tbody tfoot dt dd dl".split())
WORD = re.compile(r"[a-z]+")
#: Blocks from which on a path within the article can be a list of links.
LINK_BLOCKS = 3


@dataclass
class Part:
    """A marked element: the one around it, and the share of the page's prose up to which
    it is no part of the article. An ``unsure`` mark may name a topic, as in
    ``side-effects``, and does not hold for prose."""

    around: int = 0
    share: float = 0.0
    unsure: bool = False


@dataclass
class Page:
    """Blocks of a page in order, each with its path, its innermost marked part, its text
    and the share of it that is in links. Paths are numbers, each above those below it."""

    tags: list[str] = field(default_factory=lambda: [""])
    above: list[int] = field(default_factory=lambda: [0])
    within: list[bool] = field(default_factory=lambda: [False])
    parts: list[Part] = field(default_factory=lambda: [Part()])
    blocks: list[tuple[int, int, str, float]] = field(default_factory=list)


def _classes(attributes: str) -> list[list[str]]:
    """The words of every class, id and role."""
    return [WORD.findall(name) for m in MARKS.finditer(attributes or "") for name in m[1].lower().split()]


def _part(tag: str, attributes: str, around: int, in_article: bool) -> Part | None:
    """What the tag, class, id and role of an element mark it as, if anything.

    A form or a class such as ``with-sidebar`` may also wrap the article itself.
    """
    if tag in UNMARKED:
        return None
    if (tag != "form" and tag in ASIDE) or (tag == "header" and not in_article):
        return Part(around, 1.0)
    marked = [words for words in _classes(attributes) if not ASIDE_MARKS.isdisjoint(words)]
    if not marked:
        return Part(around, 0.5) if tag == "form" else None
    sure = any(ASIDE_MARKS.union(LAYOUT_WORDS).issuperset(words) for words in marked)
    remarks = any(not REMARK_MARKS.isdisjoint(words) for words in marked)
    return Part(around, 0.9 if remarks else 0.5, unsure=in_article and tag != "form" and not sure)


def _end_of(tag: str, page: str, at: int) -> int | None:
    """Where the element ends whose start tag ends at ``at``, or None if it isn't closed."""
    depth = 1
    for m in re.compile(rf"<(/?){re.escape(tag)}\b[^>]*>", re.I).finditer(page, at):
        depth += -1 if m[1] else 1
        if not depth:
            return m.end()
    return None


def read_page(page: str) -> Page:
    """Split a page into blocks. Unclosed elements end where their parent does."""
    out = Page()
    known: dict[tuple[int, str], int] = {}
    # Each open element: its tag, its path and its innermost marked part.
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    open_tags: Counter[str] = Counter()
    unclosed: set[str] = set()
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        raw = "".join(text)
        line = SPACES.sub(" ", html.unescape(raw)).strip()
        if line:
            out.blocks.append((stack[-1][1], stack[-1][2], line, min(linked / len(raw.strip()), 1.0)))
        text.clear()
        linked = 0

    while m := MARKUP.search(page, at):
        text.append(page[at : m.start()])
        linked += len(text[-1]) if in_link else 0
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = not m[1] if tag == "a" else in_link
            if not m[1] and tag not in VOID and tag not in unclosed and "=" in m[3]:
                if any(words and ADVERT_MARKS.union(LAYOUT_WORDS).issuperset(words)
                       and not ADVERT_MARKS.isdisjoint(words) for words in _classes(m[3])):
                    end = _end_of(tag, page, at)
                    if end is None:
                        unclosed.add(tag)
                    else:
                        at, in_link = end, in_link and tag != "a"
            continue
        flush()
        if m[1]:
            while open_tags[tag]:
                ended = stack.pop()[0]
                open_tags[ended] -= 1
                if ended == tag:
                    break
            continue
        if tag in OPAQUE:
            if tag == "svg" and m[3].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        in_link = False
        if stack[-1][0] in CLOSES.get(tag, set()) | ({"p"} if tag in PARAGRAPH_ENDS else set()):
            open_tags[stack.pop()[0]] -= 1
        _, above, part = stack[-1]
        path = known.setdefault((above, tag), len(out.tags))
        if path == len(out.tags):
            out.tags.append(tag)
            out.above.append(above)
            out.within.append(out.within[above] or tag in ("article", "main"))
        marked = _part(tag, m[3], part, out.within[above])
        if marked:
            part = len(out.parts)
            out.parts.append(marked)
        stack.append((tag, path, part))
        open_tags[tag] += 1
    text.append(page[at:])
    flush()
    return out


def aside_parts(page: Page) -> list[bool]:
    """Whether each marked part is no part of the article."""
    # The length of all text, and of that in sentences.
    length, prose = np.zeros((2, len(page.parts)))
    for _, part, text, linked in page.blocks:
        length[part] += len(text)
        prose[part] += len(text) * (1 - linked) if PUNCTUATION.search(text) else 0
    for i in range(len(page.parts) - 1, 0, -1):
        length[page.parts[i].around] += length[i]
        prose[page.parts[i].around] += prose[i]
    weight = prose if prose[0] else length
    aside = [False]
    for i, part in enumerate(page.parts[1:], 1):
        topic = part.unsure and prose[i] >= 0.8 * length[i]
        aside.append(aside[part.around] or not topic and weight[i] <= part.share * weight[0])
    return aside


def _smoothed(values: np.ndarray) -> np.ndarray:
    """Each value with a quarter of either neighbour's weight."""
    padded = np.pad(values, 1, mode="edge")
    return padded[:-2] / 4 + padded[1:-1] / 2 + padded[2:] / 4


def content_paths(blocks: list[tuple[int, int, str, float]]) -> tuple[set[int], set[int]]:
    """Paths whose fused ratio of text and punctuation to blocks is at least average, and
    those that are lists of links."""
    order: dict[int, int] = {}
    for path, *_ in blocks:
        order.setdefault(path, len(order))
    n, length, signs, free = np.zeros((4, len(order)))
    for path, _, text, linked in blocks:
        i = order[path]
        n[i] += 1
        length[i] += len(text)
        free[i] += len(text) * (1 - linked)
        signs[i] += len(PUNCTUATION.findall(text)) * (1 - linked)
    links = {path for path, i in order.items() if n[i] >= LINK_BLOCKS and free[i] <= 0.1 * length[i]}
    if not free.any():
        # A page of nothing but links is taken for what it is.
        free, links = length, set()
    fused = np.sqrt(_smoothed(free / n) * _smoothed((1 + signs) / n))
    # A path that holds a large share of the page's text is content however it is cut up.
    fused = fused * (0.5 + free / free.sum())
    return {path for path, i in order.items() if fused[i] >= fused.mean() - 1e-9}, links


def extract(source: str) -> str:
    """The main text of one page: its blocks in order, joined by single spaces."""
    page = read_page(source)
    aside = aside_parts(page)
    blocks = [block for block in page.blocks if not aside[block[1]]]
    if not blocks:
        return ""
    chosen, links = content_paths(blocks)
    # The article is the innermost element above nearly all of the chosen text.
    weight = [0] * len(page.tags)
    for path, _, text, _ in blocks:
        weight[path] += len(text) if path in chosen else 0
    for path in range(len(weight) - 1, 0, -1):
        weight[page.above[path]] += weight[path]
    article = max(path for path, w in enumerate(weight) if w >= 0.8 * weight[0])
    while page.tags[article] in LEAVES:
        article = page.above[article]
    # Where the page names its article, that is taken whole.
    around = [article]
    while around[-1]:
        around.append(page.above[around[-1]])
    for tag in ("article", "main"):
        named = [path for path in around if page.tags[path] == tag]
        if named:
            article = named[-1]
            break
    inside = [False] * len(page.tags)
    for path in range(len(inside)):
        inside[path] = path == article or inside[page.above[path]]
    return " ".join(text for path, _, text, _ in blocks if path not in links and (path in chosen or inside[path]))


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    Missing, empty and text-free pages give an empty text. Markup may be broken:
    unclosed elements end where their parent does. The time does not depend on how
    deeply elements are nested. Repeated rows give repeated
    results and other columns are ignored.
    """

    def one(batch: pa.RecordBatch) -> dict:
        texts = [extract(page) for page in pc.fill_null(batch.column("html"), "").to_pylist()]
        return {
            "page_id": batch.column("page_id"),
            "url": batch.column("url"),
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(map(len, texts), pa.int64()),
        }

    rows = pages.selectExpr(
        f"`{id_column}` as page_id", f"`{url_column}` as url", f"`{html_column}` as html"
    )
    return map_texts(rows, one, "page_id long, url string, text string, n_chars long", "html")
