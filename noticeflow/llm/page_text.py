"""Main text of web pages.

A page is read as a flat list of text blocks. Each block is described by its
word count and link density, those of the blocks before and after it, and what the
elements around it are called. A decision tree, trained on the small labelled table
in `page_samples`, tells article text from menus, notices, adverts and the like.

Names mislead: a form or a `content-sidebar-wrap` may hold the whole page. So a side
part only counts as one if it doesn't hold a main heading and much of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.batches import map_texts
from noticeflow.llm.page_samples import MAIN_MARK, PAGES

# Elements that stay inside a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
# Elements that never hold text to read.
SILENT = frozenset("script style noscript template title head svg math iframe object select option textarea button".split())
# Elements that can stand in the head of a page; any other one ends it, as its end tag may be left out.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Parts of a page around the article, by element and by words in class, id or role.
ASIDE = frozenset("nav menu footer header aside form dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer header menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())
_HINTS = ("class", "id", "role")
# Names with these words tell what a part has or lacks, not what it is.
HAVING = frozenset("has no with without".split())
# A side part with a main heading and this share of the page's words outside links is none.
MUCH = 1 / 3


def named_parts(attrs: Sequence[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether class, id and role name a side part, and whether they name the article."""
    names = [{*re.split(r"[^a-z]+", name)} for k, v in attrs if k in _HINTS and v for name in v.lower().split()]
    names = [words for words in names if not words & HAVING]
    article = any(words & ARTICLE_WORDS for words in names)
    # The header of an entry is part of it.
    return any(words & (ASIDE_WORDS - {"header"} if words & ARTICLE_WORDS else ASIDE_WORDS) for words in names), article


@dataclass
class Block:
    text: str
    words: int
    link_share: float
    sides: tuple[int, ...]
    article: bool
    heading: int
    marked: bool


class _Blocks(HTMLParser):
    """Collects the text blocks of a page in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Name, silent, numbers of the side parts around it, article, marked
        self._open: list[tuple[str, bool, tuple[int, ...], bool, bool]] = []
        self._parts: list[str] = []
        self._linked = self._sides = self._heading = 0
        self._in_link = False

    def _around(self) -> tuple[str, bool, tuple[int, ...], bool, bool]:
        return self._open[-1] if self._open else ("", False, (), False, False)

    def _end_block(self) -> None:
        words = "".join(self._parts).split()
        if words:
            _, _, sides, article, marked = self._around()
            self.blocks.append(Block(" ".join(words), len(words), min(1.0, self._linked / len(words)), sides, article, self._heading, marked))
        self._parts, self._linked, self._heading = [], 0, 0

    def _in_head(self) -> bool:
        return bool(self._open) and self._open[-1][0] == "head"

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self._in_head() and tag not in HEAD_PARTS:
            self._close("head")
        if tag in INLINE and tag not in SILENT:
            if tag == "br":
                self._parts.append(" ")
            elif tag == "a":
                self._in_link = True
            return
        self._end_block()
        self._in_link = False
        self._heading = int(tag[1]) if re.fullmatch("h[1-6]", tag) else 0
        if tag in VOID:
            return
        if tag == "p":
            self._close("p")
        _, silent, sides, article, marked = self._around()
        side, within = named_parts(attrs)
        # A heading group inside an article belongs to it.
        if tag not in ("html", "body") and (side or tag in ASIDE and not (tag == "header" and (article or within))):
            self._sides += 1
            sides = *sides, self._sides
        self._open.append((tag, silent or tag in SILENT, sides, article or within or tag in ARTICLE,
                           marked or any(k == MAIN_MARK for k, _ in attrs)))

    def _close(self, tag: str) -> None:
        """Leave the innermost open element of that name; a stray end tag does nothing,
        and a `p` is only looked for next to where it stands."""
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return
            if tag == "p":
                return

    def handle_endtag(self, tag):
        if tag in INLINE:
            if tag == "a":
                self._in_link = False
            return
        self._end_block()
        self._in_link = False
        self._close(tag)

    def handle_data(self, data):
        if self._in_head() and data.strip():
            self._close("head")
        if self._open and self._open[-1][1]:
            return
        self._parts.append(data)
        if self._in_link:
            self._linked += len(data.split())

    def close(self):
        super().close()
        self._end_block()


def blocks(html: str) -> list[Block]:
    """The text blocks of a page; white space inside each is single spaces. Side parts that hold the article don't count."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    found = parser.blocks
    main = min((b.heading for b in found if b.heading), default=0)
    titled = {side for b in found if b.heading == main for side in b.sides} if main else set()
    if titled:
        held: Counter[int] = Counter()
        for b in found:
            for side in (0, *b.sides):  # 0: the page
                held[side] += round(b.words * (1 - b.link_share))
        wide = {side for side in titled if held[side] >= MUCH * held[0]}
        for b in found:
            b.sides = tuple(side for side in b.sides if side not in wide)
    return found


FEATURES = ("words", "link share", "words before", "link share before", "words after", "link share after",
            "in a side part", "in the article", "heading")


def features(found: Sequence[Block]) -> list[tuple[float, ...]]:
    """One row of FEATURES per block."""
    sizes = [(0, 0.0), *((b.words, b.link_share) for b in found), (0, 0.0)]
    return [(*sizes[i + 1], *sizes[i], *sizes[i + 2], bool(b.sides), b.article, b.heading > 0) for i, b in enumerate(found)]


Tree = bool | tuple[int, float, "Tree", "Tree"]  # a verdict, or: feature, bound, tree up to the bound, tree above


def grow(rows: Sequence[tuple[float, ...]], labels: Sequence[bool], depth: int = 6) -> Tree:
    """A decision tree that splits where the Gini impurity falls most."""
    def impurity(part: Sequence[bool]) -> float:
        share = sum(part) / len(part)
        return len(part) * share * (1 - share)

    if depth == 0 or len(set(labels)) == 1:
        return 2 * sum(labels) >= len(labels)
    best = None
    for k in range(len(rows[0])):
        values = sorted({r[k] for r in rows})
        for low, high in zip(values, values[1:]):
            bound = (low + high) / 2
            left = [y for r, y in zip(rows, labels) if r[k] <= bound]
            right = [y for r, y in zip(rows, labels) if r[k] > bound]
            score = impurity(left) + impurity(right)
            if best is None or score < best[0]:
                best = (score, k, bound)
    if best is None:
        return 2 * sum(labels) >= len(labels)
    _, k, bound = best
    sides = [[(r, y) for r, y in zip(rows, labels) if (r[k] > bound) == above] for above in (False, True)]
    return k, bound, *(grow([r for r, _ in side], [y for _, y in side], depth - 1) for side in sides)


def decide(tree: Tree, row: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        k, bound, low, high = tree
        tree = high if row[k] > bound else low
    return tree


def train(pages: Sequence[str] = PAGES) -> Tree:
    """Learn from pages whose article blocks stand in elements marked MAIN_MARK."""
    found = [blocks(p) for p in pages]
    return grow([r for b in found for r in features(b)], [x.marked for b in found for x in b])


def main_text(html: str | None, tree: Tree) -> str:
    """The article blocks of a page, one per line; empty for a null or empty page."""
    found = blocks(html) if html else []
    return "\n".join(b.text for b, row in zip(found, features(found), strict=True) if decide(tree, row))


def extract(pages: DataFrame, tree: Tree | None = None, *, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html") -> DataFrame:
    """pages -> id, url, text, n_chars.

    One row per row of pages, repeated rows included; other columns are left
    out. A page that is null, empty or has no article gives an empty text.
    """
    tree = train() if tree is None else tree
    keys = pages.select(F.struct(pages[id_col].alias("id"), pages[url_col].alias("url")).alias("page"),
                        pages[html_col].alias("html"))
    found = map_texts(keys, "page", "html", "text string",
                      lambda: lambda texts: [pa.array([main_text(t, tree) for t in texts], pa.string())])
    return found.select(F.col("page.id").alias(id_col), F.col("page.url").alias(url_col), "text",
                        F.length("text").cast("long").alias("n_chars"))
