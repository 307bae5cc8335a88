"""Extract the main text of web pages: flat text blocks, told apart by a decision tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import slices, texts_of

#: Elements within a line; every other one ends a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content isn't text of the page.
HIDDEN = frozenset("script style title textarea noscript template iframe object svg math select button canvas audio video".split())
#: Elements without content, which are never closed.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in classes, ids and roles, that tell an article or what surrounds one.
ARTICLE_NAMES = frozenset(["article", "main"])
OTHER_NAMES = frozenset("nav aside footer form dialog menu".split())
ARTICLE_WORDS = frozenset("article content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright disqus "
    "footer form header menu modal nav navbar navigation newsletter notice popup promo promotion related reply respond search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget alert".split()
)

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>|<[!?][^>]*+>""", re.S)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A piece of text without a break, and what is known of its place."""

    text: str
    words: int
    linked: float  # share of characters inside links
    heading: bool
    article: bool  # inside an element told to be an article
    other: bool  # inside one told to be something else


def _place(name: str, attributes: str, article: bool, other: bool) -> tuple[bool, bool]:
    """Whether the content of an element lies in an article, and in something else."""
    if name in ("html", "body"):
        return article, other
    told = {w.lower() for m in _LABEL.finditer(attributes) for w in _LABEL_WORD.findall(m[1] or m[2] or m[3] or "")} if attributes else set()
    is_article, is_other = not told.isdisjoint(ARTICLE_WORDS), not told.isdisjoint(OTHER_WORDS)
    if name in ARTICLE_NAMES:
        is_article, is_other = True, is_other and not told.isdisjoint(("comment", "comments", "reply"))
    elif name in OTHER_NAMES or (name == "header" and not article):
        is_other, is_article = True, False
    elif is_article and is_other:  # such as "content-with-sidebar" or "post-comments"
        is_article, is_other = False, not told.isdisjoint(("comment", "comments", "ad", "ads", "advert"))
    return article or is_article, other or is_other


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order, with references decoded and white space made single."""
    found: list[Block] = []
    open_elements: list[tuple[str, bool, bool]] = [("", False, False)]
    pieces: list[str] = []
    links: list[str] = []
    in_link = heading = False
    at = 0

    def close() -> None:
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text:
            linked = min(1.0, len(" ".join(unescape("".join(links)).split())) / len(text)) if links else 0.0
            found.append(Block(text, max(text.count(" ") + 1, len(text) // 12), linked, heading, *open_elements[-1][1:]))
        pieces.clear(), links.clear()

    while tag := _TAG.search(html, at):
        if tag.start() > at:
            pieces.append(html[at : tag.start()])
            if in_link:
                links.append(pieces[-1])
        at = tag.end()
        ends, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in HIDDEN:
            if not ends:
                end = re.compile(f"</{name}\\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html) if name in ("script", "style") else at
        elif name in INLINE:
            if name == "br":
                pieces.append(" ")
            elif name == "a":
                in_link = not ends
        else:
            close()
            heading = not ends and len(name) == 2 and name[0] == "h" and name[1] in "123456"
            if ends:
                place = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), 0)
                if place:
                    del open_elements[place:]
            elif name not in EMPTY and name != "p" and not heading:  # these two are often left open and tell nothing
                open_elements.append((name, *_place(name, tag[3], *open_elements[-1][1:])))
    if at < len(html):
        pieces.append(html[at:])
    close()
    return found


def features_of(pages: list[list[Block]]) -> np.ndarray:
    """A row per block: words and share of links of it, the one before and the one after, its place, and what the page tells."""
    sizes = [len(page) for page in pages]
    rows = np.array([(b.words, b.linked, b.heading, b.other, b.article) for page in pages for b in page], float).reshape(-1, 5)
    first = np.zeros(len(rows) + 1, bool)
    first[np.cumsum([0, *sizes])] = True
    before, after = np.zeros((len(rows), 2)), np.zeros((len(rows), 2))
    before[1:], after[:-1] = rows[:-1, :2], rows[1:, :2]
    before[first[:-1]] = after[first[1:]] = 0
    told = np.repeat(np.array([(any(b.article for b in page), any(b.other for b in page)) for page in pages], float).reshape(-1, 2), sizes, 0)
    return np.column_stack([rows[:, :4], before, after, 2 * rows[:, 4] - told[:, 0], told[:, 1]])


class Tree(NamedTuple):
    """A decision tree as arrays: the feature and limit of each node, its two children, and what a leaf decides."""

    feature: np.ndarray
    limit: np.ndarray
    below: np.ndarray
    above: np.ndarray
    keep: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.int64)
        while (inner := self.feature[node] >= 0).any():
            at = node[inner]
            low = rows[inner, self.feature[at]] <= self.limit[at]
            node[inner] = np.where(low, self.below[at], self.above[at])
        return self.keep[node]


def train(spark: SparkSession, examples: list[tuple[str, list[str]]], depth: int = 12) -> Tree:
    """Learn from a small table of pages (html, texts of the blocks to keep)."""
    pages = [blocks_of(html) for html, _ in examples]
    labels = [float(b.text in kept) for page, kept in zip(pages, (set(k) for _, k in examples), strict=True) for b in page]
    table = spark.createDataFrame(list(zip(features_of(pages).tolist(), labels, strict=True)), "row array<double>, label double")
    learner = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=2, maxBins=128, seed=1)
    model = learner.fit(table.select(array_to_vector("row").alias("features"), "label"))
    nodes: list[list[float]] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append([-1, 0.0, 0, 0, node.prediction()])
        if node.subtreeDepth():
            nodes[at][:2] = node.split().featureIndex(), node.split().threshold()
            nodes[at][2:4] = add(node.leftChild()), add(node.rightChild())
        return at

    add(model._java_obj.rootNode())
    feature, limit, below, above, keep = map(np.array, zip(*nodes, strict=True))
    return Tree(feature.astype(int), limit, below.astype(int), above.astype(int), keep > 0.5)


def extract_text(pages: DataFrame, tree: Tree, key: str = "page_id", html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, to its ``key`` and the other columns but ``html``.

    A page is a flat list of text blocks.  The tree keeps or drops each by
    its words and links, those of its neighbours, and names of elements and
    classes around it.  Kept blocks are whole, joined by a space in order.
    Null and empty pages, and those without a kept block, have an empty text;
    repeated rows are pages of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                found = [blocks_of((t or b"").decode("utf-8", "replace")) for t in texts_of(piece.column(0))]
                kept = iter(tree(features_of(found)).tolist())
                texts = [" ".join(b.text for b in page if next(kept)) for page in found]
                yield pa.record_batch([*piece.columns[1:], pa.array(texts, pa.string())], [*piece.schema.names[1:], "text"])

    others = [c for c in pages.columns if c not in (html, "text")]
    rows = pages.select(F.col(html).cast("string").alias(html), *others)
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others)
    return rows.mapInArrow(run, f"{schema}, text string").select(key, *[c for c in others if c != key], "text")
