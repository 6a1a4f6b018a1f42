"""Extract the main text of web pages with a decision tree over flat text blocks.

A page becomes a flat list of blocks.  Each block is described by its words and the share of them
in links, by the same of its neighbours, and by where it lies: in an article, in a menu, footer,
sidebar, form, advert or comment section, or in neither.  A small decision tree, trained on the
labelled blocks below, tells main text from the rest.  Words and links decide in every place, as class
names often speak of a page's layout; but beside an article, long comments and notices go too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text never shows as text.
HIDDEN = {"head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg", "math", "select", "button", "textarea", "audio", "video", "canvas"}
#: Elements that can hold blocks and have an end tag.
HOLDERS = {"article", "aside", "div", "dl", "fieldset", "figure", "footer", "form", "header", "main", "menu", "nav", "ol", "section", "table", "ul", "dialog", "details", "blockquote"}
#: Elements that begin and end a block.
BREAKS = HOLDERS | {"address", "body", "caption", "center", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "legend", "li", "p", "pre", "summary", "tbody", "td", "tfoot", "th", "thead", "tr"}
ASIDES = {"aside", "dialog", "footer", "form", "menu", "nav"}
#: Elements whose marked parts hold no article of their own, only teasers and comments; a form can hold a whole page.
TEASERS = (ASIDES - {"form"}) | {"article"}
#: Words in class, id or role that name what is beside the article.
MARKS = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter"
    r"|notices?|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])"
)

#: A tag that the end of a page cuts off.
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "place"]
#: Neighbours: words and their share in links.  Those in another place count as none.
NONE, LINK, SHORT, LONG = (0, 0.0), (1, 1.0), (8, 0.0), (60, 0.0)
FEW, ANY = [NONE, LINK, SHORT], [NONE, LINK, SHORT, LONG]
#: Kinds of blocks, labelled by hand: words, share of links, neighbours before and after, place (1 in
#: an article, -1 in a menu, footer or the like, 0 elsewhere) and 1 for main text.
KINDS = [
    # Beside the article, only long texts and what stands among them.
    ([1, 4, 12, 40, 150], [0.7, 1.0], ANY, ANY, -1, 0),
    ([1, 5, 12, 20], [0.0, 0.3], FEW, ANY, -1, 0), ([1, 5, 12, 20], [0.0, 0.3], [LONG], FEW, -1, 0), ([1, 5, 12, 20], [0.0, 0.3], [LONG], [LONG], -1, 1),
    ([30, 60, 90], [0.0, 0.3], FEW, FEW, -1, 0), ([30, 60, 90], [0.0, 0.3], [LONG], ANY, -1, 1), ([30, 60, 90], [0.0, 0.3], FEW, [LONG], -1, 1),
    ([120, 300], [0.0, 0.3], ANY, ANY, -1, 1),
    # Where the markup says nothing, texts and their headings.
    ([1, 4, 12, 40, 150], [0.7, 1.0], [LINK, SHORT], ANY, 0, 0), ([1, 4, 12, 40, 150], [0.7, 1.0], [NONE, LONG], FEW, 0, 0), ([1, 4, 12, 40, 150], [0.7, 1.0], [NONE, LONG], [LONG], 0, 1),
    ([1, 5, 12, 18], [0.0, 0.3], ANY, FEW, 0, 0), ([1, 5, 12, 18], [0.0, 0.3], ANY, [LONG], 0, 1), ([24, 60, 150], [0.0, 0.3], ANY, ANY, 0, 1),
    # In an article, all but lists of links.
    ([1, 5, 12, 20, 60, 150], [0.0, 0.3, 0.6], ANY, ANY, 1, 1), ([60, 150], [0.8, 1.0], ANY, ANY, 1, 1),
    ([1, 4, 12, 20], [0.8, 1.0], [LINK], ANY, 1, 0), ([1, 4, 12, 20], [0.8, 1.0], [NONE, SHORT, LONG], [LINK], 1, 0),
    ([1, 4, 12, 20], [0.8, 1.0], [NONE, SHORT, LONG], [NONE, SHORT, LONG], 1, 1),
]
#: A row of features and the label for each block of these kinds.
LABELLED = [(words, links, *before, *after, place, main) for *kind, place, main in KINDS for words, links, before, after in product(*kind)]


class Blocks(HTMLParser):
    """Collects the text blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int]] = []
        self.hidden: str | None = None
        self.parts: list[str] = []
        self.link_words, self.in_link, self.own_place = 0, False, None

    def place(self) -> int:
        return self.open[-1][1] if self.open else 0

    def place_of(self, tag: str, named: str) -> int:
        """Where an element's text lies; ``named`` holds its class, id and role."""
        around = self.place()
        if tag in ("article", "main"):
            # Names such as has-sidebar speak of the layout, and comment-body of the element itself.
            beside = tag == "article" and any(MARKS.match(name) for name in named.split())
            return -1 if beside or (around == -1 and any(held in TEASERS for held, _ in self.open)) else 1
        return -1 if tag in ASIDES or (tag == "header" and around != 1) or MARKS.search(named) else around

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == "head" and tag in BREAKS:
            self.hidden = None  # a head without end tag ends where the body begins
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
            return
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        if tag not in BREAKS:
            return
        self.flush()
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        place = self.place_of(tag, named)
        if tag in HOLDERS:
            self.open.append((tag, place))
        else:
            self.own_place = place

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = None if tag == self.hidden else self.hidden
            return
        if tag == "a":
            self.in_link = False
        if tag in BREAKS:
            self.flush()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.in_link:
                self.link_words += len(data.split())

    def flush(self) -> None:
        """End the current block."""
        words = "".join(self.parts).split()
        if words:
            self.found.append((" ".join(words), len(words), self.link_words, self.place() if self.own_place is None else self.own_place))
        self.parts, self.link_words, self.own_place = [], 0, None


def blocks_of(page: str) -> list[tuple[str, int, int, int]]:
    """The text, words, words in links and place of every block."""
    parser = Blocks()
    parser.feed(CUT_TAG.sub("", page))
    parser.close()
    parser.flush()
    return parser.found


def describe(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """A row of ``FEATURES`` for each block."""
    own = np.array([(words, min(1.0, links / words)) for _, words, links, _ in blocks]).reshape(-1, 2)
    place = np.array([place for *_, place in blocks]).reshape(-1, 1)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    # A menu before an article says nothing about its heading.
    same = np.vstack([[[False]], place[1:] == place[:-1], [[False]]])[: len(own) + 1]
    return np.hstack([own, around[:-2] * same[:-1], around[2:] * same[1:], place])


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 10) -> float | tuple:
    """A decision tree by Gini impurity: a share of main text, or (feature, limit, up to it, above it)."""
    if depth == 0 or labels.min() == labels.max():
        return float(labels.mean())
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0]:
                best = impurity, feature, limit
    if best is None:
        return float(labels.mean())
    _, feature, limit = best
    low = rows[:, feature] <= limit
    return feature, float(limit), grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


def judge(tree: float | tuple, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree >= 0.5


def trained_tree(labelled: Iterable[tuple] = LABELLED) -> float | tuple:
    table = np.array(list(labelled), float)
    return grow(table[:, :-1], table[:, -1])


def main_text(page: str | None, tree: float | tuple) -> str:
    """The main blocks of a page, in order, with an empty line between them.

    Long texts in a part that is marked as a footer, comments or the like are the main text only if
    the page has no other, as then the mark names the layout.
    """
    blocks = blocks_of(page or "")
    main = [block for block, row in zip(blocks, describe(blocks), strict=True) if judge(tree, row)]
    others = [block for block in main if block[3] != -1]
    return "\n\n".join(block[0] for block in others or main)


def _extract(tree: float | tuple):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (main_text(page.as_py(), tree) for page in batch.column("html"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    return work


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", labelled: Iterable[tuple] = LABELLED) -> DataFrame:
    """The main text of every page: the id, the url, text and n_chars (its code points).

    White space inside a block is one space, and an empty line stands between blocks.  The text is
    empty for null or empty pages and those without main text.  Other columns are left out.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    kinds = {x.name: x.dataType.simpleString() for x in rows.schema}
    found = rows.mapInArrow(_extract(trained_tree(labelled)), f"id {kinds['id']}, url {kinds['url']}, text string")
    return found.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
