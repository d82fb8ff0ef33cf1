"""The main text of web pages: flat text blocks, kept or dropped by a decision tree.

A page is read as a row of text blocks, without its element tree. Each block is
described by its number of words and its share of linked words, those of the
blocks before and after it, and the kind of page part that encloses it. A decision
tree learned from a small labelled table tells the article from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import read

# Elements that start a text block of their own; all others flow within a line.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is no page text.
SILENT = "iframe math noscript object script style svg template textarea title".split()
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())

# Kinds of page parts, told by element names or by words in class and id.
ARTICLE, UNKNOWN, ASIDE = 1, 0, -1
ARTICLE_PARTS = {"article", "main"}
ASIDE_PARTS = {"aside", "button", "dialog", "footer", "form", "header", "menu", "nav", "search", "select"}
ASIDE_WORDS = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|header|login|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|recommended|related|repl(?:y|ies)|"
    r"responses|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])"
)
ARTICLE_WORDS = re.compile(r"(?<![a-z])(article|body|content|entry|main|post|story|text)(?![a-z])")

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)"
    r"(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.DOTALL,
)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_SILENT_END = {name: re.compile(rf"</{name}(?![\w-])", re.IGNORECASE) for name in SILENT}

# Blocks of typical pages, one page a line: kind of the enclosing part (a: article, o: other, ?: unknown), words,
# percentage of linked words, and + if the block belongs to the main text.
LABELLED = """
o1/100- o1/100- o1/100- o2/100- o8/0- a9/0+ a60/0+ a25/5+ a3/0+ a80/2+ o9/0-
o3/100- o2/100- o14/0- a6/0+ a2/0+ a45/0+ a1/0+ a12/30+ a7/100+ a33/0+ o30/0- o12/10-
o1/100- o25/0- a11/0+ a120/1+ a70/0+ a4/0+ o40/0- o55/3- o6/50- o10/20-
o2/50- o60/4- a5/0+ a18/0+ o9/100- o11/100- a90/0+ a40/0+ o7/100- o8/100- o22/0-
a2/0+ a1/0+ a5/0+ a3/0+ o4/0- o2/0-
o5/0- a300/0+ a500/2+ o150/0- o90/1-
?1/100- ?2/100- ?1/100- ?8/0- ?9/0+ ?55/0+ ?38/4+ ?6/0+ ?71/0+ ?28/0+ ?4/100- ?5/100- ?6/100-
?2/100- ?3/100- ?2/100- ?1/100- ?7/0+ ?64/3+ ?12/0+ ?95/0+ ?3/100- ?2/100- ?3/50- ?9/0-
?3/100- ?1/100- ?6/0- ?8/0+ ?44/0+ ?31/6+ ?6/0+ ?52/0+ o35/0- o48/0- o8/12-
?3/100- ?2/100- ?10/0+ ?85/0+ ?20/10+ ?41/0+ ?2/100- ?1/100- ?2/100- ?5/0-
?1/100- ?2/100- ?4/0- ?5/100- ?11/0+ ?130/2+ ?5/0+ ?47/0+ ?90/1+ ?7/100- ?6/0- ?3/100-
"""


@dataclass
class Block:
    """A text block: its text, number of words, how many of them are linked, and the kind of part around it."""

    text: str
    words: int
    linked: int
    part: int


def _part(name: str, rest: str, around: int) -> int:
    """The kind of page part that an element opens within one of kind ``around``."""
    if name in ("html", "body"):
        return around
    named = " ".join(next(filter(None, m), "") for m in _NAMED.findall(rest)).lower() if "=" in rest else ""
    if ASIDE_WORDS.search(named):
        return ASIDE
    if name in ARTICLE_PARTS:
        return ARTICLE
    if name in ASIDE_PARTS:  # an article may have a header of its own, with its title
        return around if name == "header" and around == ARTICLE else ASIDE
    return ARTICLE if around == UNKNOWN and name in BLOCKS and ARTICLE_WORDS.search(named) else around


def blocks(html: str) -> Iterator[Block]:
    """The text blocks of a page in order; elements that are never closed or never opened do no harm."""
    opened: list[tuple[str, int]] = []
    depth: dict[str, int] = {}
    pieces: list[str] = []
    linked: list[str] = []
    part, at = UNKNOWN, 0

    def finished() -> Iterator[Block]:
        words = "".join(pieces).split()
        if words:
            yield Block(" ".join(words), len(words), min(len("".join(linked).split()), len(words)), part)
        pieces.clear()
        linked.clear()

    def add(text: str) -> None:
        pieces.append(text)
        linked.append(text if depth.get("a") else " ")

    while at < len(html):
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            add(unescape(text))
        if not tag:
            break
        at, name = tag.end(), (tag["name"] or "").lower()
        if name in BLOCKS:
            yield from finished()
        if name == "br":
            add(" ")
        elif name in EMPTY or not name:
            continue
        elif tag["end"]:
            while depth.get(name):
                closed, part = opened.pop()
                depth[closed] -= 1
                if closed == name:
                    break
        elif name in _SILENT_END:
            end = _SILENT_END[name].search(html, at)
            at = end.start() if end else len(html)
        else:
            if name in ("a", "p") and depth.get(name) and opened[-1][0] == name:
                part = opened.pop()[1]
                depth[name] -= 1
            opened.append((name, part))
            depth[name] = depth.get(name, 0) + 1
            part = _part(name, tag["rest"], part)
    yield from finished()


def features(found: list[Block]) -> np.ndarray:
    """Words and link density of each block and its two neighbours, and the kind of its page part."""
    own = np.array([(b.words, b.linked / b.words) for b in found], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.hstack([own, around[:-2], around[2:], np.array([[b.part] for b in found], float).reshape(-1, 1)])


def labelled_blocks(table: str = LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a table written like ``LABELLED``."""
    rows, labels = [], []
    for page in table.split("\n"):
        found = re.findall(r"([ao?])(\d+)/(\d+)([+-])", page)
        parts = {"a": ARTICLE, "o": ASIDE, "?": UNKNOWN}
        rows.append(features([Block("", int(n), int(n) * int(share) / 100, parts[p]) for p, n, share, _ in found]))
        labels += [label == "+" for *_, label in found]
    return np.vstack(rows), np.array(labels)


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6, least: int = 2) -> tuple | float:
    """A decision tree: (feature, limit, tree up to the limit, tree above it), or the share of positive labels."""
    share, best = float(labels.mean()), None
    if depth and 0 < share < 1:
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for limit in (values[:-1] + values[1:]) / 2:
                low = rows[:, column] <= limit
                if least <= low.sum() <= len(low) - least:
                    impurity = sum(s.sum() * labels[s].mean() * (1 - labels[s].mean()) for s in (low, ~low))
                    if best is None or impurity < best[0] - 1e-9:
                        best = impurity, column, float(limit), low
    if best is None:
        return share
    _, column, limit, low = best
    return column, limit, grow(rows[low], labels[low], depth - 1, least), grow(rows[~low], labels[~low], depth - 1, least)


def decide(tree: tuple | float, row: np.ndarray) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def main_text(html: str | None, tree: tuple | float) -> str:
    """The blocks that ``tree`` takes for main text, one a line."""
    found = list(blocks(html or ""))
    return "\n".join(b.text for b, row in zip(found, features(found)) if decide(tree, row) >= 0.5)


def extracted(html: Column | str, tree: tuple | float | None = None) -> Column:
    """The main text of a column of web pages, with character references decoded.

    Blocks stand in page order, one a line, with single spaces between words. Null and
    empty pages, and pages without an article, give an empty text. ``tree`` is one
    from :func:`grow`; without it one is learned from ``LABELLED``.
    """
    learned = grow(*labelled_blocks()) if tree is None else tree

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: main_text(html, learned)).astype(object)

    return texts(html)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page, and its number of characters."""
    pages = read(spark, source_dir, "pages").select("page_id", "url", extracted("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
