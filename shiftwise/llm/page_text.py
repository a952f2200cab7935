"""The main text of web pages.

A page is cut into flat blocks of text. Each block is described by its number
of words and the share of them inside links, by the same two figures of its
neighbours, by the kind of page part it stands in, and by its share of words
that notices are made of. A decision tree, learnt from a few labelled pages,
tells main text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm.common import send_package
from shiftwise.llm.labelled_pages import LABELLED_PAGES

#: Comments, declarations and tags. Quoted attribute values may hold any character.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+)>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "textarea", "select", "object"}
#: Elements that stand inside a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
#: Up to these, nothing inside a hidden element counts as markup: scripts may hold any signs.
HIDDEN_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.IGNORECASE) for name in HIDDEN}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements, and words in class, id and role attributes, that mark main text or other parts of a page.
MAIN_ELEMENTS = {"article", "main"}
OTHER_ELEMENTS = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
MAIN_NAMES = {"article", "content", "entry", "main", "post", "story"}
OTHER_NAMES = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "copyright", "disclaimer", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "promoted", "related", "reply", "replies", "respond", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "widget"}
#: Names of parts that are never the name of a whole page's layout.
NEVER_AROUND = {"comment", "comments", "disqus", "promoted", "related", "replies", "reply", "respond", "sponsored"}
#: Class names such as has-sidebar tell what stands inside an element, not what it is.
MODIFIERS = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
#: Words that fill notices, legal lines and calls to sign up, but are rare in articles.
NOTICE_WORDS = {
    "©", "accept", "advertisement", "browser", "consent", "cookies", "copyright", "disclaimer", "imprint", "javascript",
    "login", "maintenance", "newsletter", "offline", "password", "policy", "privacy", "register", "reserved", "rights",
    "site", "subscribe", "terms", "trademarks", "unavailable", "unsubscribe", "visitors", "website"}
FEATURES = ("words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after", "part", "notice_share")


@dataclass(slots=True)
class Element:
    """An element of a page and the range of blocks that it holds."""

    name: str
    mark: int  # what its name and attributes say: 1 for main parts, -1 for others, 0 for nothing
    may_wrap: bool  # marked as another part, but of a kind that can stand around a whole page
    outer: Element | None
    first: int
    end: int = 0
    holds_article: bool = False
    part: int = 0  # what its content belongs to: 1 in main parts, -1 in others, 0 where nothing tells


@dataclass
class Block:
    """A run of text between two block-level tags."""

    element: Element
    labelled: bool
    pieces: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    text: str = ""
    words: int = 0
    link_share: float = 0.0


def page_mark(name: str, attributes: str) -> tuple[int, bool]:
    """The ``mark`` and ``may_wrap`` of an element."""
    names = {w for m in NAMES.finditer(attributes)
             for w in re.split(r"[^a-z]+", MODIFIERS.sub("", "".join(filter(None, m.groups())).lower()))}
    if name in OTHER_ELEMENTS or (names & OTHER_NAMES and name not in {"body", "html", *MAIN_ELEMENTS}):
        return -1, (name == "form" or name not in OTHER_ELEMENTS) and not names & NEVER_AROUND
    return int(name in MAIN_ELEMENTS or bool(names & MAIN_NAMES)), False


def set_parts(elements: list[Element], words: list[int]) -> None:
    """Decide what each element's content belongs to; ``elements`` are in page order, ``words`` are those of the blocks.

    A form may stand around the whole page, and a layout may be named after its
    sidebar. An element marked as another part is such a wrapper if it holds an
    article and at least half of the page's words, and no main part ends before it.
    """
    for e in reversed(elements):
        if e.outer and (e.holds_article or e.name in MAIN_ELEMENTS):
            e.outer.holds_article = True
    before, main_end = [0, *accumulate(words)], len(words) + 1
    for e in elements:
        outer, own = e.outer.part if e.outer else 0, before[e.end] - before[e.first]
        wraps = e.may_wrap and e.holds_article and 2 * own >= before[-1] and main_end > e.first
        if e.mark == -1 and not wraps:
            # A header inside an article holds the article's own heading.
            e.part = outer if e.name == "header" and outer == 1 else -1
        else:
            e.part = 1 if e.mark == 1 and outer != -1 else outer
        if e.mark == e.part == 1 and own:
            main_end = min(main_end, e.end)


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page, in order, without empty ones."""
    elements, at = [Element("", 0, False, None, 0)], 0
    blocks, open_elements = [Block(elements[0], False)], [(elements[0], False)]

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            blocks[-1].pieces.append(text)
            if any(e.name == "a" for e, _ in open_elements[-4:]):
                blocks[-1].linked.append(text)

    while tag := MARKUP.search(html, at):
        name = (tag[2] or "").lower()
        add(html[at:tag.start()])
        at = tag.end()
        if not name:
            continue
        if tag[1]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0].name == name:
                    for element, _ in open_elements[depth:]:
                        element.end = len(blocks)
                    del open_elements[depth:]
                    break
        elif name in HIDDEN:
            end = HIDDEN_ENDS[name].search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID:
            outer, labelled = open_elements[-1]
            labelled = "data-main" in tag[3] or labelled and "data-rest" not in tag[3]
            elements.append(Element(name, *page_mark(name, tag[3]), outer, len(blocks)))
            open_elements.append((elements[-1], labelled))
        if name not in INLINE:
            blocks.append(Block(*open_elements[-1]))
    add(html[at:])
    for element, _ in open_elements:
        element.end = len(blocks)
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
        block.words = len(block.text.split())
        block.link_share = len(" ".join(block.linked).split()) / max(1, block.words)
    set_parts(elements, [b.words for b in blocks])
    return [b for b in blocks if b.text]


def notice_share(text: str) -> float:
    words = re.findall(r"\w+|©", text.lower())
    return sum(word in NOTICE_WORDS for word in words) / max(1, len(words))


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """One row of ``FEATURES`` for each block."""
    figures = [(0, 0.0), *((b.words, b.link_share) for b in blocks), (0, 0.0)]
    return [(*figures[i + 1], *figures[i], *figures[i + 2], b.element.part, notice_share(b.text)) for i, b in enumerate(blocks)]


def learnt_tree(spark: SparkSession, pages: tuple[str, ...] = LABELLED_PAGES) -> tuple:
    """A decision tree as nested tuples: (feature, threshold, tree up to it, tree above it) or (is main text,)."""
    rows = [(float(block.labelled), Vectors.dense(row)) for blocks in map(blocks_of, pages)
            for block, row in zip(blocks, features(blocks), strict=True)]
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(spark.createDataFrame(rows, ["label", "features"]).coalesce(1))

    def nested(node) -> tuple:
        if node.subtreeDepth() == 0:
            return (node.prediction() > 0.5,)
        return (node.split().featureIndex(), node.split().threshold(), nested(node.leftChild()), nested(node.rightChild()))

    return nested(model._call_java("rootNode"))


def is_main(tree: tuple, row: tuple[float, ...]) -> bool:
    while len(tree) > 1:
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree[0]


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               html_column: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    Character references are decoded, white space inside a block becomes one
    space, and the blocks are joined in page order by one space. Returns
    page_id, url and text; null, empty and textless pages have an empty text,
    repeated rows stay repeated. Unclosed elements last until an outer one ends.
    """
    spark = pages.sparkSession
    send_package(spark)
    tree = learnt_tree(spark)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column(2):
                blocks = blocks_of(html.as_py() or "")
                texts.append(" ".join(b.text for b, row in zip(blocks, features(blocks), strict=True) if is_main(tree, row)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        F.col(html_column).alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark, table_dir: str) -> DataFrame:
    """Main texts of all stored pages, with their lengths in code points."""
    texts = main_texts(spark.read.parquet(f"{table_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
