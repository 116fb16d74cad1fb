"""The main text of web pages, by a decision tree over flat text blocks.

A page is cut into blocks at its block-level tags. A block is described by its number of
words, the share of them inside links, the same of the blocks before and after it, and
whether it stands in an article or in a part that its tags mark as a page's furniture. A
decision tree grown from a small table of labelled blocks says which are kept.
"""

from __future__ import annotations

import functools
import html
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.sources.tables import read_table

# Comments, declarations and tags. Attribute values may hold ">"; what isn't closed runs to the end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""",
    re.DOTALL,
)
HIDDEN = frozenset("script style noscript template svg iframe object textarea select head title button".split())
RAW = frozenset("script style textarea title iframe noscript annotation annotation-xml".split())  # hold text up to their end tag
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mn mo ms mtext mstyle mfrac msqrt mroot msup msub msubsup mover munder munderover".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
MAIN = frozenset("article main".split())
LOOSE = frozenset("p li dt dd tr td th option".split())  # their end tags are often left out
# Whole names in class, id and role attributes, such as "sidebar" and "footer-links" but not "with-sidebar".
ATTRIBUTE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.IGNORECASE)
NAMED = re.compile(
    r"(?:(?:site|page|main|post|article|entry|cookie|social|google|fa|icon|btn|wp)[-_]+)?"
    r"(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|comments?|disqus|sidebar|side-bar|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|"
    r"recommended|contentinfo|complementary)"
    r"(?:[-_]+(?:ads?|area|banner|bar|block|body|box|buttons?|container|form|holder|icons?|items?|links?|list|menu|nav|notice|posts?|articles?|"
    r"section|slot|stories|text|thread|unit|widget|wrap|wrapper|[0-9]+))*",
    re.IGNORECASE,
)

# Labelled blocks: furniture, in article, words, link share, words before, link share before,
# words after, link share after, and whether the block is main text.
LABELLED = """
1 0 1 1.0 0 0.0 1 1.0 0
1 0 1 1.0 1 1.0 1 1.0 0
1 0 2 1.0 1 1.0 12 0.0 0
1 0 12 0.0 1 1.0 9 0.0 0
1 0 25 0.1 40 0.0 3 1.0 0
1 0 8 0.0 120 0.0 0 0.0 0
1 0 40 0.0 90 0.0 10 0.0 0
1 0 90 0.0 60 0.0 60 0.0 0
1 1 6 1.0 80 0.0 5 1.0 0
1 1 14 0.0 70 0.0 55 0.0 0
1 1 30 0.2 45 0.0 30 0.1 0
1 1 60 0.0 60 0.0 1 0.0 0
0 1 9 0.0 12 0.0 60 0.0 1
0 1 1 0.0 80 0.0 1 0.0 1
0 1 1 0.0 1 0.0 1 0.0 1
0 1 2 0.0 9 0.0 70 0.1 1
0 1 60 0.0 9 0.0 80 0.0 1
0 1 150 0.1 60 0.0 8 0.0 1
0 1 35 0.3 60 0.0 40 0.0 1
0 1 12 0.9 70 0.0 60 0.0 1
0 1 3 1.0 60 0.0 60 0.0 1
0 1 4 1.0 0 0.0 0 0.0 1
0 0 1 1.0 0 0.0 1 1.0 0
0 0 2 1.0 2 1.0 2 1.0 0
0 0 5 0.8 3 1.0 4 1.0 0
0 0 12 0.9 8 1.0 60 0.0 0
0 0 20 0.7 4 1.0 6 1.0 0
0 0 3 0.0 2 1.0 2 1.0 0
0 0 4 0.0 3 1.0 5 0.9 0
0 0 8 0.0 2 1.0 90 0.0 1
0 0 7 0.0 60 0.0 75 0.0 1
0 0 4 0.0 45 0.0 50 0.0 1
0 0 60 0.0 8 0.0 70 0.0 1
0 0 45 0.1 60 0.0 3 1.0 1
0 0 120 0.2 5 1.0 4 1.0 1
0 0 30 0.0 0 0.0 0 0.0 1
0 0 22 0.0 40 0.0 50 0.1 1
0 0 16 0.0 1 1.0 18 0.0 1
0 0 18 0.0 2 1.0 0 0.0 1
0 0 18 0.0 20 0.0 0 0.0 1
0 0 2 0.0 0 0.0 0 0.0 1
0 0 16 0.0 0 0.0 0 0.0 1
0 0 3 1.0 0 0.0 0 0.0 0
0 1 4 0.0 0 0.0 0 0.0 1
0 0 12 0.0 0 0.0 2 1.0 0
0 0 16 0.3 0 0.0 6 1.0 1
0 0 9 1.0 0 0.0 6 1.0 0
0 1 6 0.0 0 0.0 1 1.0 1
0 0 6 0.3 0 0.0 2 0.0 1
0 0 16 0.1 0 0.0 2 0.0 1
0 0 5 1.0 0 0.0 1 0.0 0
0 1 30 0.0 0 0.0 3 0.0 1
0 0 4 0.0 0 0.0 60 0.0 1
0 0 16 0.1 0 0.0 22 0.0 1
0 0 3 1.0 0 0.0 60 0.0 0
0 1 6 1.0 0 0.0 90 0.0 1
0 0 2 0.0 3 1.0 0 0.0 0
0 0 25 0.0 1 1.0 0 0.0 1
0 0 9 1.0 1 1.0 0 0.0 0
0 1 1 0.0 6 1.0 0 0.0 1
0 0 2 0.0 4 1.0 2 1.0 0
0 0 25 0.3 4 1.0 2 1.0 1
0 0 3 1.0 3 1.0 2 1.0 0
0 1 2 0.0 1 1.0 6 1.0 1
0 0 6 0.0 1 1.0 2 0.0 1
0 0 40 0.3 4 1.0 7 0.0 1
0 0 3 1.0 3 1.0 3 0.0 0
0 1 1 0.0 6 1.0 2 0.0 1
0 0 9 0.0 4 1.0 40 0.0 1
0 0 16 0.3 3 1.0 22 0.0 1
0 0 2 1.0 2 1.0 90 0.0 0
0 1 1 0.0 1 1.0 60 0.0 1
0 0 9 0.0 3 0.0 0 0.0 1
0 0 40 0.0 7 0.0 0 0.0 1
0 0 12 1.0 5 0.0 0 0.0 1
0 1 12 0.0 5 0.0 0 0.0 1
0 0 12 0.0 5 0.0 6 1.0 1
0 0 25 0.0 3 0.0 3 1.0 1
0 1 30 0.0 9 0.0 1 1.0 1
0 0 6 0.3 5 0.0 2 0.0 1
0 0 40 0.1 2 0.0 7 0.0 1
0 0 20 1.0 7 0.0 5 0.0 1
0 1 6 0.0 7 0.0 2 0.0 1
0 0 1 0.3 9 0.0 40 0.0 1
0 0 40 0.3 1 0.0 40 0.0 1
0 0 6 1.0 3 0.0 22 0.0 1
0 1 12 0.0 1 0.0 90 0.0 1
0 0 12 0.3 40 0.0 0 0.0 1
0 0 40 0.3 40 0.0 0 0.0 1
0 0 6 1.0 60 0.0 0 0.0 1
0 1 6 1.0 60 0.0 0 0.0 1
0 0 4 0.0 60 0.0 4 1.0 1
0 0 25 0.3 60 0.0 6 1.0 1
0 1 4 0.0 90 0.0 6 1.0 1
0 0 2 0.0 22 0.0 5 0.0 1
0 0 16 0.3 22 0.0 1 0.0 1
0 0 2 1.0 22 0.0 7 0.0 1
0 1 30 0.0 22 0.0 3 0.0 1
0 0 12 0.3 90 0.0 60 0.0 1
0 0 70 0.3 40 0.0 90 0.0 1
0 0 20 1.0 60 0.0 22 0.0 1
0 1 6 0.0 22 0.0 22 0.0 1
0 1 5 1.0 9 1.0 40 0.0 1
0 1 8 1.0 6 1.0 6 1.0 1
0 1 20 1.0 7 1.0 0 0.0 1
0 1 2 0.0 7 1.0 4 1.0 1
0 0 2 0.0 5 0.0 0 0.0 1
0 0 3 0.0 2 0.0 0 0.0 1
0 0 1 0.0 3 0.0 0 0.0 1
0 0 4 0.0 2 0.0 3 1.0 1
0 0 9 0.0 3 0.0 2 1.0 1
0 0 2 0.0 1 0.0 6 1.0 1
0 0 3 0.0 9 1.0 3 1.0 0
0 0 5 0.0 7 1.0 0 0.0 0
0 0 7 0.0 12 1.0 5 1.0 0
0 0 1 0.0 2 1.0 40 0.0 1
0 0 3 0.0 1 1.0 60 0.0 1
0 0 5 0.0 9 1.0 30 0.0 1
0 0 4 0.0 6 1.0 6 0.0 1
0 0 2 0.0 3 1.0 8 0.0 1
0 0 2 0.0 12 1.0 5 0.0 1
0 0 60 0.0 12 1.0 40 0.0 1
0 0 30 0.0 10 1.0 3 1.0 1
0 0 18 0.0 14 1.0 0 0.0 1
"""


@functools.lru_cache(1 << 12)
def marked(attributes: str) -> bool:
    """Whether a tag's class, id or role names a part of the page's furniture."""
    return any(NAMED.fullmatch(name) for values in ATTRIBUTE.findall(attributes) for name in "".join(values).split())


@dataclass(eq=False)
class Element:
    """An element of a page. ``tagged`` and ``named`` say whether its tags or its own names make it furniture."""

    name: str = ""
    above: Element | None = None
    main: bool = False
    hidden: bool = False
    tagged: bool = False
    named: bool = False
    furniture: bool = False


@dataclass
class Block:
    """A run of text between block-level tags, as its parts with and without a link.

    It is furniture if all of its text is, so a sentence keeps its words in marked inline elements.
    """

    parts: list[str]
    inside: list[Element]
    main: bool
    furniture: bool = False
    linked: int = 0
    text: str = ""


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references and white space resolved.

    What holds the page's first article or main isn't furniture by its names, as these often
    tell of the layout.
    """
    found: list[Block] = []
    elements = [Element()]
    around = [elements[0]]  # open elements
    sought = set(MAIN)
    links, at = False, 0
    block = Block([], [], False)
    words_in_links: list[str] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(block.parts)).split())
        if text:
            block.text = text
            block.linked = len(html.unescape(" ".join(words_in_links)).split())
            found.append(block)

    def add(element: Element) -> None:
        elements.append(element)
        around.append(element)

    while True:
        tag = MARKUP.search(page, at)
        piece = page[at : tag.start() if tag else len(page)]
        if piece and not around[-1].hidden:
            block.parts.append(piece)
            if not piece.isspace():
                block.inside.append(around[-1])
            if links:
                words_in_links.append(piece)
        if not tag:
            break
        at = tag.end()
        ends, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        opens = not ends and name not in VOID and not tag[3].endswith("/")
        top = around[-1]
        if name in INLINE:
            if name == "a":
                links = not ends
            elif name == "br" and not top.hidden:
                block.parts.append(" ")
            if ends or name == "a":  # a link ends where the next one starts
                for k in range(len(around) - 1, 0, -1):
                    if around[k].name not in INLINE:
                        break
                    if around[k].name == name:
                        del around[k:]
                        break
            top = around[-1]
            if opens and ((named := marked(tag[3])) or top.name in INLINE):
                add(Element(name, top, top.main, top.hidden, top.tagged, named))
            continue
        if not ends and name in RAW:  # nothing in these is markup
            closed = re.compile(f"</{name}(?=[\\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
            at = closed.end() if closed else len(page)
            continue
        close()
        if ends:
            for k in range(len(around) - 1, 0, -1):
                if around[k].name == name:
                    del around[k:]
                    break
                if around[k].name not in LOOSE | INLINE and name in LOOSE:
                    break
        elif opens:
            if name in LOOSE:
                k = len(around) - 1
                while around[k].name in INLINE:
                    k -= 1
                if around[k].name == name:
                    del around[k:]
            top = around[-1]
            tagged = top.tagged or name in FURNITURE or name == "header" and not top.main
            named = name not in ("html", "body") and marked(tag[3])
            add(Element(name, top, top.main or name in MAIN, top.hidden or name in HIDDEN, tagged, named))
            if name in sought and not tagged:
                sought -= {name, "article"}  # after main, articles are comments or links to others
                for element in around:
                    element.named = False
        block, words_in_links, links = Block([], [], around[-1].main), [], False
    close()
    for element in elements[1:]:  # those above come first
        element.furniture = element.tagged or element.named or element.above.furniture
    for block in found:
        block.furniture = all(element.furniture for element in block.inside)
    return found


def grow(x: np.ndarray, y: np.ndarray) -> tuple | bool:
    """A decision tree: (feature, threshold, subtree up to it, subtree above it) or a leaf's answer.

    Splits are those with the least Gini impurity, the first feature's in a tie.
    """
    if len(set(y)) < 2:
        return bool(y[0])
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for low, high in zip(values, values[1:]):
            side = x[:, feature] <= (cut := (low + high) / 2)
            cost = sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[side], y[~side]))
            if best is None or cost < best[0] - 1e-9:
                best = cost, feature, float(cut)
    if best is None:
        return bool(y.mean() >= 0.5)
    _, feature, cut = best
    side = x[:, feature] <= cut
    return feature, cut, grow(x[side], y[side]), grow(x[~side], y[~side])


@functools.cache
def default_tree() -> tuple:
    """The tree of the labelled blocks above."""
    rows = np.array([line.split() for line in LABELLED.strip().splitlines()], dtype=float)
    return grow(rows[:, :-1], rows[:, -1])


def main_text(page: str, tree: tuple | None = None) -> str:
    """The text of the blocks that the tree keeps, one to a line."""
    found = blocks(page)
    sizes = [(0, 0.0), *((n := len(b.text.split()), min(1.0, b.linked / n)) for b in found), (0, 0.0)]
    kept = []
    for k, block in enumerate(found):
        row = (block.furniture, block.main, *sizes[k + 1], *sizes[k], *sizes[k + 2])
        node = tree or default_tree()
        while not isinstance(node, bool):
            feature, cut, low, high = node
            node = low if row[feature] <= cut else high
        if node:
            kept.append(block.text)
    return "\n".join(kept)


def extracted(page: Column) -> Column:
    """The main text of each page; empty for a null page and for one without any."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p or "") for p in pages], dtype=object)

    return extract(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main texts of all pages."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
