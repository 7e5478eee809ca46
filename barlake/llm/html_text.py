"""Main text of web pages from flat text blocks.

A page is read once into blocks: text between block-level tags, with its word
count, its share of words in links, and what encloses it. A decision tree
looks at a block and its two neighbours and keeps or drops it. The tree is
trained on the small labelled table in ``barlake.llm.labelled_blocks``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.labelled_blocks import LABELLED_PAGES

#: Elements whose content is never text of the page.
SILENT = "script|style|title|template|noscript|textarea|iframe|svg|select|button|object|math|canvas"
#: Quotes matter only at the start of a value: in ``title=don't`` there is just an apostrophe.
ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)|=|[^>=])*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{SILENT})\b{ATTRIBUTES}>.*?(?:</(?P=silent)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{ATTRIBUTES})>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: Tags that leave the surrounding text in one block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that enclose page furniture.
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header menu modal nav"
    " navbar navigation newsletter notice notification paywall popup promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar"
    " alert complementary contentinfo search".split()
)
MAIN_TAGS = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Furniture by their nature, however much text they hold.
NEVER_WRAPPERS = frozenset("nav footer aside menu dialog comment comments disqus".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


@dataclass
class Furniture:
    """An element that looks like page furniture, unless the page's main text lies in it."""

    can_wrap: bool
    holds_main: bool = False
    words: int = 0


@dataclass
class Block:
    """A run of text between block-level tags."""

    inside: tuple[Furniture, ...]
    main: bool
    marked: bool
    furniture: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _is_furniture(tag: str, attributes: str) -> bool:
    if tag in FURNITURE_TAGS:
        return True
    if tag in MAIN_TAGS or tag in ("html", "body"):
        names = ""
    else:
        names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower()
    if tag == "article":
        names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower()
        return "comment" in re.split(r"[^a-z]+", names)
    return not FURNITURE_WORDS.isdisjoint(re.split(r"[^a-z]+", names))


def _mark_furniture(blocks: list[tuple[Block, str]]) -> None:
    """Mark the blocks inside furniture, leaving out elements that wrap the main text.

    Layouts put whole pages in a form, or in an element named after the sidebar
    beside the text. Such an element holds the main element, or most of the
    page's words outside links.
    """
    total = 0
    for block, text in blocks:
        words = max(0, text.count(" ") + 1 - block.linked)
        total += words
        for element in block.inside:
            element.words += words
    for block, _ in blocks:
        block.furniture = not all(element.can_wrap and (element.holds_main or 2 * element.words > total) for element in block.inside)


def page_blocks(html: str) -> list[tuple[Block, str]]:
    """The non-empty text blocks of a page, in order, with their texts."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[Furniture, ...], bool]] = []  # tag, furniture around it, inside the main element
    links, marked, fresh, at = 0, False, True, 0

    def add(text: str) -> None:
        nonlocal fresh
        if fresh:
            if not text.strip():
                return
            _, around, main = open_tags[-1] if open_tags else ("", (), False)
            blocks.append(Block(around, main, marked))
            fresh = False
        decoded = unescape(text)
        blocks[-1].parts.append(decoded)
        if links:
            blocks[-1].linked += len(decoded.split())

    for found in MARKUP.finditer(html):
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag == "a":
            links = 0 if found["close"] else 1
        if tag == "br" and not fresh:
            blocks[-1].parts.append(" ")
        if tag in INLINE:
            continue
        fresh = True
        if found["close"]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag not in VOID:
            parent, around, main = open_tags[-1] if open_tags else ("", (), False)
            marked = "data-main" in found["attributes"]
            furniture = _is_furniture(tag, found["attributes"])
            if tag == "main" or tag == "h1" and main:
                outer = next(inside for name, inside, _ in [*open_tags, (tag, around, main)] if name in MAIN_TAGS)
                for element in outer:
                    element.holds_main = True
            if tag in HEADINGS and parent == "header" and main:
                around = around[:-1]  # the headline of an article stands in its own header
            if furniture:
                kinds = {tag, *re.split(r"[^a-z]+", found["attributes"].lower())}
                around = (*around, Furniture(can_wrap=tag != "header" and NEVER_WRAPPERS.isdisjoint(kinds)))
            # paragraphs and list items close by themselves, so they don't nest
            if tag not in ("p", "li", "dt", "dd", "tr", "td", "th", "option") or furniture:
                open_tags.append((tag, around, main or tag in MAIN_TAGS))
    if at < len(html):
        add(html[at:])
    found = [(block, text) for block in blocks if (text := block.text())]
    _mark_furniture(found)
    return found


def block_features(blocks: list[tuple[Block, str]]) -> np.ndarray:
    """Word count and link density of each block and its neighbours, and what encloses it."""
    words = np.array([text.count(" ") + 1 for _, text in blocks], dtype=np.float64)
    density = np.array([block.linked for block, _ in blocks]) / words
    has_main = any(block.main for block, _ in blocks)
    around = [np.concatenate([[0.0], x[:-1]]) for x in (words, density)] + [np.concatenate([x[1:], [0.0]]) for x in (words, density)]
    outside = [has_main and not block.main for block, _ in blocks]
    return np.column_stack([words, density, *around, [block.furniture for block, _ in blocks], outside, [block.main for block, _ in blocks]]).astype(np.float64)


#: (feature, limit, branch up to the limit, branch above it), or whether to keep the block.
Tree = tuple[int, float, "Tree", "Tree"] | bool


def grow_tree(features: np.ndarray, wanted: np.ndarray, depth: int = 5) -> Tree:
    """A decision tree that splits where the Gini impurity falls most."""
    share = wanted.mean()
    if depth == 0 or share in (0.0, 1.0):
        return bool(share >= 0.5)

    def impurity(x: np.ndarray) -> float:
        return len(x) * x.mean() * (1 - x.mean())

    splits = [
        (impurity(wanted[column <= limit]) + impurity(wanted[column > limit]), number, float(limit))
        for number, column in enumerate(features.T)
        for values in [np.unique(column)]
        for limit in (values[:-1] + values[1:]) / 2
    ]
    if not splits or min(splits)[0] >= impurity(wanted):
        return bool(share >= 0.5)
    _, number, limit = min(splits)
    low = features[:, number] <= limit
    return number, limit, grow_tree(features[low], wanted[low], depth - 1), grow_tree(features[~low], wanted[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree() -> Tree:
    pages = [page_blocks(page) for page in LABELLED_PAGES]
    return grow_tree(np.concatenate([block_features(page) for page in pages]), np.array([block.marked for page in pages for block, _ in page]))


def _keeps(tree: Tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        number, limit, low, high = tree
        tree = low if row[number] <= limit else high
    return tree


def main_text(html: str | None) -> str:
    """The main text of a page: its kept blocks, joined by empty lines."""
    blocks = page_blocks(html or "")
    if not blocks:
        return ""
    tree = block_tree()
    return "\n\n".join(text for (_, text), row in zip(blocks, block_features(blocks), strict=True) if _keeps(tree, row))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text, empty where a page has none.

    ``pages`` needs page_id, url and html; other columns are ignored. Null
    html counts as empty, and unclosed or stray tags are read as browsers
    would, or ignored.
    """
    columns = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(_extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the pages table, with their lengths."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))
