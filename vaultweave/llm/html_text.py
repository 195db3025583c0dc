"""Main text of web pages from flat text blocks.

A page is cut into blocks at block-level tags.  Each block is described by its words,
its share of linked words, the same two of its neighbours, and whether an element
around it is named as content or as something beside it.  A decision tree, trained on
the small labelled table below, keeps or drops each block.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.llm.bytes import slices

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("article aside body details dialog div fieldset figure footer form header li main menu nav ol section table td tr ul".split())
CONTENT_TAGS = frozenset(("article", "main"))
BESIDE_TAGS = frozenset(("aside", "button", "dialog", "footer", "form", "header", "menu", "nav"))
# Words in class, id and role attributes of elements beside the main text.
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promoted promotion "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that only say where or how such an element is set: 'site-header' is one, 'entry-header' and 'search-results-table' are not.
PLACING_WORDS = frozenset(
    "area bar block bottom box buttons column container content dialog feed fixed global inner item items left links list main middle outer overlay page panel "
    "posts primary respond right section secondary site slot space sticky thread top unit wrap wrapper".split()
)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|svg|textarea|select|button|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][\w:-]*)([^>]*)>|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# A block with this share of linked words is a menu or a list of links.
MOSTLY_LINKED = 0.5

# Longer blocks count as this long: beyond it, length says nothing more.
LONG = 40

# words, linked share, words before, linked share before, words after, linked share after,
# place (1: in an element named as content, -1: in one named as something beside it, 0: neither), main text
LABELLED = """
    8 1.0   0 0.0   9 0.9   0 0
   10 0.9   8 1.0  12 0.0   0 0
    1 1.0   1 1.0   1 1.0   0 0
    1 1.0   1 1.0  40 0.0   0 0
    2 1.0   0 0.0   1 1.0   0 0
   40 0.8  10 0.9   8 0.7   0 0
   25 0.6  40 0.0   5 0.5   0 0
    4 0.0   1 1.0   2 1.0   0 0
    5 0.0   1 1.0   1 1.0   0 0
    5 0.0   0 0.0   1 1.0   0 0
    3 0.3  40 0.0   6 0.8   0 0
    9 0.1  40 0.0   0 0.0   0 0
    6 0.0  40 0.0   0 0.0   0 0
    7 0.0   5 0.7   9 0.6   0 0
    3 0.0   4 0.0   2 0.0   0 0
    1 0.0   1 0.0   1 0.0   0 0
    2 0.0   2 0.0   2 0.0   0 0
    1 0.0   0 0.0   1 0.0   0 0
    3 0.0   2 0.0   0 0.0   0 0
   12 0.0   8 0.8   8 0.8   0 0
   12 0.0   1 1.0   0 0.0   0 0
    3 0.0   0 0.0   0 0.0   0 1
    8 0.0   0 0.0   0 0.0   0 1
    6 0.0   3 0.0   5 0.0   0 0
   40 0.0   1 1.0  40 0.0   0 1
   40 0.0  40 0.0  30 0.1   0 1
   40 0.0  40 0.0   0 0.0   0 1
   40 0.0   0 0.0   0 0.0   0 1
   40 0.0  40 0.0   1 1.0   0 1
   30 0.1  40 0.0   9 0.1   0 1
   40 0.0   6 0.0   6 0.0   0 1
   40 0.1   3 0.3  10 0.9   0 1
   20 0.0  30 0.0  25 0.0   0 1
   15 0.0  40 0.0   5 0.0   0 1
   14 0.0   5 0.0  20 0.0   0 1
   35 0.2  40 0.0  40 0.1   0 1
    8 0.0  40 0.0  40 0.0   0 1
    3 0.0  40 0.0  40 0.0   0 1
    2 0.0  35 0.0  40 0.0   0 1
    6 0.0  20 0.0  30 0.0   0 1
   10 0.0   1 1.0  40 0.0   1 1
   10 0.0   8 0.0  10 0.0   1 1
    2 0.0  40 0.0  40 0.0   1 1
    2 0.0   2 0.0   3 0.0   1 1
    1 0.0  12 0.0   8 0.1   1 1
    1 0.0  40 0.0   0 0.0   1 1
    3 0.0   0 0.0   0 0.0   1 1
    3 0.0  40 0.0   9 0.2   1 1
    6 0.0   8 0.0   0 0.0   1 1
    6 0.0  40 0.0   1 1.0   1 1
    4 0.0   1 1.0   2 1.0   1 1
   40 0.0  10 0.0   0 0.0   1 1
   40 0.0  10 0.0  12 0.1   1 1
   40 0.3   5 0.0  40 0.0   1 1
    3 0.4  20 0.0  30 0.0   1 1
   15 0.0   6 1.0   9 0.0   1 1
    5 1.0  40 0.0   5 1.0   1 1
    6 0.9   5 1.0   6 0.9   1 1
    1 1.0  20 0.0   1 1.0   1 1
    1 1.0   1 1.0   1 1.0  -1 0
    3 0.0   1 1.0   4 0.0  -1 0
   12 0.0   1 1.0  10 0.0  -1 0
   40 0.0   1 1.0  40 0.0  -1 0
   15 0.0  40 0.0   0 0.0  -1 0
   40 0.0  40 0.0  40 0.0  -1 0
   40 0.1  40 0.0  40 0.0  -1 0
    2 0.0  40 0.0  40 0.0  -1 0
   20 0.0  15 0.0  20 0.0  -1 0
    8 0.0  40 0.0   0 0.0  -1 0
   10 0.0  30 0.0  40 0.0  -1 0
   12 0.0  40 0.0  40 0.0  -1 0
   25 0.0   1 1.0  10 0.0  -1 0
   30 0.0  40 0.0  20 0.0  -1 0
   18 0.0  30 0.0  40 0.0  -1 0
    5 0.0  25 0.0  40 0.0  -1 0
   40 0.0   0 0.0  40 0.0  -1 0
   15 0.0   0 0.0   1 1.0  -1 0
   40 0.0  40 0.0   2 0.0  -1 0
"""


@lru_cache(maxsize=1)
def trained_tree():
    """The tree fitted to the labelled table."""
    table = np.array([line.split() for line in LABELLED.split("\n") if line.strip()], float)
    return grow(table[:, :-1], table[:, -1])


def grow(x: np.ndarray, y: np.ndarray):
    """A decision tree: a share of main text, or ``(feature, cut, below, above)``, split where
    the mixture of labels falls most."""
    best = None
    for feature in range(x.shape[1]) if 0 < y.mean() < 1 else ():
        values = np.unique(x[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] < cut
            mixed = sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[low], y[~low]))
            if best is None or mixed < best[0] - 1e-9:
                best = mixed, feature, cut, low
    if best is None:
        return float(y.mean())
    _, feature, cut, low = best
    return feature, cut, grow(x[low], y[low]), grow(x[~low], y[~low])


def classify(tree, x: np.ndarray) -> np.ndarray:
    """Which rows of ``x`` the tree takes for main text."""
    if isinstance(tree, float):
        return np.full(len(x), tree >= 0.5)
    feature, cut, below, above = tree
    low = x[:, feature] < cut
    out = np.empty(len(x), bool)
    out[low], out[~low] = classify(below, x[low]), classify(above, x[~low])
    return out


def _named_beside(tag: str, attributes: str) -> bool:
    """Whether one of an element's classes, its id or its role as a whole names something beside the main text.
    Elements for content never do, whatever topics their classes list."""
    if not attributes or tag == "body" or tag in CONTENT_TAGS:
        return False
    for values in NAMES.findall(attributes):
        for name in "".join(values).split():
            parts = {p.lower() for p in NAME_PARTS.findall(name)}
            if parts & BESIDE_NAMES and parts <= BESIDE_NAMES | PLACING_WORDS:
                return True
    return False


def _places(elements: list[tuple[str, bool, int]], words: list[int]) -> list[int]:
    """Where the text of each element stands, from its tag, whether it is named as beside the main
    text, and its parent, which comes before it; ``words`` are the unlinked words directly in it.

    Forms and named containers may also wrap the main text (``class="content has-sidebar"``).
    They do if they are around the page's article, or hold most of the words of the article or,
    without one, of the page; then they say nothing about their text.
    """

    def places(wrappers) -> list[int]:
        out = [0]
        for i, (tag, named, parent) in enumerate(elements[1:], 1):
            around = out[parent]
            beside = i not in wrappers and (named or tag in BESIDE_TAGS and not (tag == "header" and around > 0))
            out.append(-1 if around < 0 or beside else 1 if tag in CONTENT_TAGS else around)
        return out

    may_wrap = [i for i, (tag, named, _) in enumerate(elements) if tag == "form" or named and tag not in BESIDE_TAGS]
    found = places(())
    if not may_wrap:
        return found
    within = list(words)
    for i in range(len(elements) - 1, 0, -1):
        within[elements[i][2]] += within[i]
    free = sum(n for n, place in zip(words, found, strict=True) if place >= 0)
    # an article in a marked element is the page's own only if it outweighs the text outside of such elements
    articles = [i for i, (tag, named, _) in enumerate(elements) if tag in CONTENT_TAGS and not named and (found[i] > 0 or tag == "main" or within[i] > free)]
    article = max(articles, key=lambda i: (found[i] > 0, elements[i][0] == "article", within[i]), default=0)
    around, i = {0}, article
    while i:
        i = elements[i][2]
        around.add(i)
    inside = {article}
    for i in range(article + 1, len(elements)):
        if elements[i][2] in inside:
            inside.add(i)
    wrappers = {i for i in may_wrap if i in around or i in inside and 2 * within[i] > within[article]}
    return places(wrappers) if wrappers else found


def blocks(html: str) -> list[tuple[str, int, float, int]]:
    """Text blocks in page order: text, words, linked share of the words, place."""
    out, parts, linked, in_link = [], [], 0, False
    elements: list[tuple[str, bool, int]] = [("", False, 0)]
    unlinked, inside = [0], [0]

    def close():
        nonlocal parts, linked
        if parts:
            words = unescape("".join(parts)).split()
            if words:
                out.append((" ".join(words), len(words), min(linked / len(words), 1.0), inside[-1]))
                unlinked[inside[-1]] += max(len(words) - linked, 0)
        parts, linked = [], 0

    def add(text: str):
        nonlocal linked
        if text:
            parts.append(text)
            if in_link:
                linked += len(text.split())

    at = 0
    for m in TOKEN.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        ends = bool(m[2] or m[5])
        if tag == "a":
            in_link = not ends
        elif tag == "br":
            parts.append(" ")
        if tag in INLINE:
            continue
        close()
        in_link = False
        if tag in CONTAINERS:
            if not ends:
                elements.append((tag, _named_beside(tag, m[4] or m[7] or ""), inside[-1]))
                unlinked.append(0)
                inside.append(len(elements) - 1)
            elif any(elements[i][0] == tag for i in inside):
                while elements[inside.pop()][0] != tag:
                    pass
    add(html[at:])
    close()
    places = _places(elements, unlinked)
    return [(*block, places[i]) for *block, i in out]


def main_texts(pages: list[str | None]) -> list[str]:
    """The kept blocks of each page, joined by one space."""
    found = [blocks(p or "") for p in pages]
    rows = np.array([b[1:] for page in found for b in page], float).reshape(-1, 3)
    ends = np.cumsum([len(page) for page in found], dtype=np.int64)
    before, after = np.zeros((len(rows), 2)), np.zeros((len(rows), 2))
    before[1:], after[:-1] = rows[:-1, :2], rows[1:, :2]
    before[ends[ends < len(rows)]] = 0
    before[:1] = 0
    after[ends[ends > 0] - 1] = 0
    rows[:, 0], before[:, 0], after[:, 0] = (np.minimum(x[:, 0], LONG) for x in (rows, before, after))
    kept = iter(classify(trained_tree(), np.column_stack([rows[:, :2], before, after, rows[:, 2]])).tolist())
    texts = [" ".join(b[0] for b in page if next(kept)) for page in found]
    # A page of short blocks only says what it has to say in them.
    return [text or " ".join(b[0] for b in page if b[3] >= 0 and b[2] < MOSTLY_LINKED) for text, page in zip(texts, found)]


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole ``html`` in column ``name``, which replaces
    one of that name; ``html`` itself is dropped.  Null, empty and text-free pages give an
    empty string; character references are decoded and white space within a block becomes
    one space."""
    kept = [f for f in pages.schema.fields if f.name not in (html, name)]
    schema = T.StructType([*kept, T.StructField(name, T.StringType())])
    own = pages.select(*[F.col(f.name) for f in kept], F.col(html).alias("__html"))

    def run(batches):
        for part in slices(batches, "__html"):
            texts = main_texts(part.column("__html").to_pylist())
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(texts, pa.string())], schema.names)

    return own.mapInArrow(run, schema)
