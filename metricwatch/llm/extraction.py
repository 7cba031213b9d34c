"""The main text of web pages.

A page is read as a flat list of text blocks. A decision tree, grown from the blocks of a few labelled
pages, keeps or drops each by its own and its neighbours' word counts and link densities (after
Kohlschütter and others, 2010) and by what the markup around it says.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import product
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template title head select textarea button iframe object svg math".split())
CHROME = frozenset("nav aside footer form menu dialog".split())
ARTICLE = frozenset("article main".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption caption table".split())
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())

# Words in a class, id or role for what surrounds an article, and for what may also be a part of one.
SURE = re.compile(
    r"ads?|advert\w*|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav\w*|"
    r"newsletter|popup|related|replies|respond|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar"
)
MAYBE = re.compile(r"banner|notices?|promo\w*|search|share|widget")

# Words that say nothing about what a box holds, so that the word before them counts: "share-buttons", "ad-slot-2".
BOXES = re.compile(r"\d+|area|bar|block|box|buttons?|container|content|form|holder|inner|items?|links?|list|open|outer|posts?|row|"
                   r"section|site|slot|text|top|unit|widget|wrap|wrapper")

# Of the sure words, those for places whose articles are comments or teasers, not the page's own.
OTHERS = re.compile(r"(?:^|\s|(?<!has)(?<!with)[_-])(?:comments?|disqus|related|replies|respond)(?:$|[\s_-])", re.I)

# Labelled pages: +8 stands for eight words of main text, -8 for eight other words.
LABELLED = (
    "<nav><ul><li><a>-1</a><li><a>-1</a><li><a>-2</a></ul></nav><div class=ad>-8</div><article><h1>+8</h1><p>+60<p>+3<p>+25"
    "<p><a>+6</a><p>+90</article><aside><p>-40<a>-4</a></aside><footer>-7</footer>",
    "<header><a>-2</a><p>-5</header><main><h1>+3</h1><p>+1<p>+20<ul><li><a>+4</a><li><a>+9</a><li><a>+7</a></ul><div>+12</div>"
    "<div class=newsletter>-25</div><p>+45</main><div>-9</div><div><a>-3</a></div><footer><p>-50</footer>",
    "<div class=menu><a>-1</a></div><article><h2>+5</h2><div class=banner>-4</div><p>+30<div class=widget>+70</div><div class=promo>"
    "<a>-6</a></div><p>+2</article><div class=comments><p>-80<p>-12</div><p>-15<div>-45</div>",
    "<article><p>+250<div class=share>-1</div><div class=notice>+40</div><div class=search>-3</div><table><tr><td>+1<td>+2</table>"
    "</article><div class=cookies>-35</div><div><a>-1</a> <a>-1</a> <a>-1</a></div>",
    "<div><a>-1</a></div><div><a>-2</a></div><h1>+7</h1><p>+55<p>+4<p>+70<p>+1<p>+38<div>-3</div><div><a>-2</a></div>",
    "<h1>+3</h1><p>+9<footer>-5</footer>",
    "<table><tr><td><a>-1</a><td><a>-1</a><td><a>-2</a></table><div>+90</div><div>+35</div><div>+16</div><div>+120</div><div>-4</div>"
    "<ul><li><a>-3</a><li><a>-5</a></ul>",
    "<div><a>-2</a> -1</div><div>-2</div><h2>+6</h2><div>+45<a>+3</a></div><p>+12<a>+5</a><p>+8<div class=banner>-9</div>"
    "<div class=widget><p>+65</div><div>-5<a>-4</a></div><p><a>-4</a> <a>-3</a>",
    "<nav><p>-120<p>-1</nav><article><p><a>+1</a><p><a>+40</a><p>+9<p><a>+2</a><p><a>+12</a><ul><li><a>+1</a><li><a>+3</a></ul><div>+2</div>"
    "</article><div>-75</div><div>-1</div><p>-130<div class=ads>-68</div><div class=subscribe>-150</div>",
    "<header><p>-1<p>-28<p>-1<p>-16</header><article><p>+20</article><footer><p>-1<p>-26<p>-1<p>-33</footer><div>-1</div><div>-29</div>",
    "<div><a>-2</a></div><h1>+5</h1><p>+40<div><a>-2</a> <a>-1</a></div><p>+12<div><a>-3</a></div><div>+50</div><div><a>-6</a></div><p>+3"
    "<p>+70<ul><li><a>-2</a><li><a>-4</a></ul><p>+28<div><a>-1</a></div>",
    "<div class=widget>+50</div><div class=widget>-2</div><p>+30<div class=banner>+45</div><p>+60<div class=notice>-6</div><div class=promo>"
    "+80</div><ul><li><a>-2</a></ul><div class=search>-1</div><div class=widget><p>+55</div><div><a>-3</a></div>",
    "<article><div>+1</div><div>+3</div><div>+2</div><ul><li>+1<li>+2<li>+4<li>+1</ul><p>+3<div>+2</div><dl><dt>+1<dd>+5<dt>+2<dd>+3</dl>"
    "<div>+6</div></article><footer><p>-4</footer>",
    "<ul><li><a>-1</a><li><a>-1</a></ul><p>+14<p>+22<ul><li>+11<li>+6<li>+18</ul><p>+31<div class=sidebar><p>-60</div><p><a>-2</a>",
)


# The labelled pages are also learnt with shorter and longer texts, so that no single length decides.
LENGTHS = (0.6, 1, 1.7, 3)
LEAF = 12  # fewest rows that a leaf of the tree stands for


def _named(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, str]:
    """What the names of an element say: -2 for surroundings, -1 for what may be some, 0 for neither; and the names."""
    # The id of a paragraph or heading is a link's target.
    names = " ".join(v for k, v in attrs if v and (k in ("class", "role") or k == "id" and tag not in PROSE)).lower()
    found = 0
    for name in names.split():
        parts = re.split(r"[_-]+", name)
        while len(parts) > 1 and BOXES.fullmatch(parts[-1]):
            parts.pop()
        # A name's last word says what a thing is; "cookie-notice" and "share-price" differ in that.
        if SURE.fullmatch(parts[-1]) or MAYBE.fullmatch(parts[-1]) and any(map(SURE.fullmatch, parts)):
            found = -2
        elif MAYBE.fullmatch(parts[-1]) and tag not in PROSE:
            found = min(found, -1)
    return found, names


class Block(NamedTuple):
    """A text block: its words, those in links, what the markup says (as in _named; 1 inside an article), and if it is prose."""

    text: str
    words: int
    links: int
    mark: int
    prose: bool


class _Blocks(HTMLParser):
    """Collects the blocks of a page, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.text: list[str] = []
        self.link_words = 0
        self.open: list[tuple[str, int, bool, bool, bool]] = []  # tag, mark, hidden, link, whether an article undoes the mark
        self.count: Counter[str] = Counter()

    def _state(self) -> tuple[int, bool, bool, bool]:
        return self.open[-1][1:] if self.open else (0, False, False, False)

    def _end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            prose = any(self.count[tag] for tag in PROSE)
            self.found.append(Block(" ".join(words), len(words), self.link_words, self._state()[0], prose))
        self.text, self.link_words = [], 0

    def _close(self, tag: str) -> None:
        while self.open:
            last = self.open.pop()[0]
            self.count[last] -= 1
            if last == tag:
                return

    def handle_starttag(self, tag, attrs):
        if self.count["head"] and (tag == "body" or self.open[-1][0] == "head" and tag not in HEAD):
            self._close("head")  # its end tag may be left out
        if tag in BLOCKS:
            self._end_block()
            if self.count["p"]:  # a paragraph ends where the next block begins
                self._close("p")
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        mark, hidden, link, loose = self._state()
        said, names = _named(tag, attrs)
        if loose and tag in ARTICLE and (tag == "main" or not self.count["article"]):
            mark = 0  # a class like "has-sidebar" only names what stands beside the article
        if mark > -2 and tag not in ("html", "body"):
            loose = loose and mark < 0
            if tag in CHROME or tag == "header" and mark == 0:
                mark, loose = -2, False
            elif said and tag not in ARTICLE:
                mark, loose = said, not OTHERS.search(names)
            elif tag in ARTICLE:
                mark = -2 if re.search(r"comment|reply", names) else 1
        elif tag in ARTICLE and self.count["form"] and not names:
            mark = 1  # some sites put the whole page into one form
        elif tag in CHROME or OTHERS.search(names):
            loose = False
        self.open.append((tag, mark, hidden or tag in HIDDEN, link or tag == "a", loose))
        self.count[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_block()
        if self.count[tag]:
            self._close(tag)

    def handle_data(self, data):
        _, hidden, link, _ = self._state()
        if not hidden:
            self.text.append(data)
            self.link_words += len(data.split()) if link else 0


_ODD = re.compile(r"<!--|<!\[|<(script|style)\b", re.I)
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style")}


def mended(html: str) -> str:
    """A page without comments, scripts and styles, whose every tag ends, so that it parses in linear time.

    A comment without an end stops at the next ``>``, and an unfinished tag where the next one begins.
    """
    kept, place, endless = [], 0, set()
    while found := _ODD.search(html, place):
        kept.append(html[place:found.start()])
        kind = (found[1] or found[0]).lower()
        stop = -1
        if kind == "<!--" and kind not in endless:
            stop = html.find("-->", found.start() + 2) + 3
        elif kind in _ENDS and kind not in endless:
            end = _ENDS[kind].search(html, found.end())
            stop = end.end() if end else 2
        if stop in (-1, 2):  # a declaration, or nothing ends it
            if stop == 2:
                endless.add(kind)
            stop = html.find(">", found.end()) + 1 or len(html)
        place = stop
    page = "".join(kept) + html[place:]
    last = page.rfind(">") + 1
    return page[:last] + re.sub(r"<[a-zA-Z/!?][^<]*", lambda tag: tag[0] + ">", page[last:])


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page; broken markup is read as far as it goes."""
    parser = _Blocks()
    parser.feed(mended(html))
    parser.close()
    parser._end_block()
    return parser.found


def features(blocks: list[Block]) -> np.ndarray:
    """A row per block: what the markup says, whether it is prose, and words and link density of it and its neighbours."""
    words = np.array([0, *(b.words for b in blocks), 0], float)
    links = np.array([0, *(b.links for b in blocks), 0], float) / np.maximum(words, 1)
    mark = np.array([b.mark for b in blocks], float)
    if not (mark == 1).any():
        mark[mark == 0] = 0.5  # without an article, main text may stand anywhere
    prose = np.array([b.prose for b in blocks], float)
    return np.stack([mark, prose, words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:]], axis=1)


def learn(pages: Iterable[str] = LABELLED) -> tuple | bool:
    """The decision tree for the blocks of labelled pages."""
    rows, labels = [], []
    for page, length in product(pages, LENGTHS):
        blocks = page_blocks(re.sub(r"([+-])(\d+)", lambda m: " ".join(m[1] * ceil(int(m[2]) * length)), page))
        alone = features(blocks)
        alone[:, 4:] = 0  # once more without neighbours, so that these decide only where a block itself leaves doubt
        rows += [features(blocks), alone]
        labels += [b.text[0] == "+" for b in blocks] * 2
    return grow(np.concatenate(rows), np.array(labels))


def main_blocks(html: str, tree: tuple | bool) -> list[str]:
    """The texts of a page's main blocks."""
    blocks = page_blocks(html)
    return [b.text for b, main in zip(blocks, decide(tree, features(blocks))) if main] if blocks else []


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree: (column, threshold, at most, above), or the label of a leaf."""
    if labels.min() == labels.max():
        return bool(labels[0])
    splits = []
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for cut in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= cut
            if min(low.sum(), (~low).sum()) < LEAF:
                continue
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            splits.append((impurity, column, cut))
    if not splits:
        return bool(labels.mean() >= 0.5)
    _, column, cut = min(splits)
    low = rows[:, column] <= cut
    return column, cut, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


def decide(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's label for every row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    column, cut, low, high = tree
    return np.where(rows[:, column] <= cut, decide(low, rows), decide(high, rows))


def main_text(pages: DataFrame, html: str = "html", labelled: Iterable[str] = LABELLED) -> DataFrame:
    """Each row with all columns and ``main_text``: its main blocks in page order, one per line.

    White space inside a block is one space. Null and empty pages, and pages without main text, give an empty text.
    Repeated rows each get theirs, and an empty table gives an empty one.
    """
    tree = learn(labelled)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(main_blocks(page or "", tree)) for page in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "main_text"])

    place, names = pages.columns.index(html), [str(k) for k in range(len(pages.columns))]
    plain = pages.toDF(*names)
    schema = plain.withColumn("main_text", F.lit("")).schema
    return plain.mapInArrow(extract, schema).toDF(*pages.columns, "main_text")
