"""The main text of web pages, as the best-scoring stretch of each page.

Words score by the elements they stand in, tags cost something, and a linear scan
finds the contiguous stretch with the highest sum. The weights come from pages that
mark their main text themselves, by a single ``article`` or ``main`` element; that
mark is never used to score a page."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .common import SPACES, corpus_table, whole_text

#: Elements that mark main text in labelled pages.
MARKS = ("article", "main")
#: Elements whose content is never text of the page.
HIDDEN = frozenset(("head", "script", "style", "template", "noscript", "svg", "math", "iframe", "object", "select", "button", "textarea"))
#: Elements, and words in class, id or role attributes, of what stands beside the main text.
ASIDE = frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog"))
ASIDE_NAMES = frozenset(("ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
                         "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
                         "share", "sidebar", "social", "sponsored", "subscribe", "widget"))
#: Elements within a line of text; all others begin a new block.
INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
                    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
NAMES = re.compile("[a-z]+")
SPACE = re.compile(SPACES)
#: Score of a word and cost of a tag when labelled pages say nothing about them.
WORD, TAG = 1.0, 0.5
#: Limit of a learned score, and occurrences that a feature must have beside those seen.
LIMIT, SMOOTHING = 5.0, 1.0
#: A tag costs at most this many times ``TAG``.
DEAREST = 8.0
#: Labelled pages that the weights are fitted on.
LABELLED = 5000


class Chunk(NamedTuple):
    """Text between two tags: the features of the elements it stands in, the tags
    before it, whether a new block begins with it, whether it stands beside the main
    text, and whether it is marked as main text."""

    text: str
    features: tuple[str, ...]
    tags: tuple[str, ...]
    block: bool
    beside: bool
    marked: bool


class PageReader(HTMLParser):
    """Splits a page into chunks. Closing tags without an open element are ignored;
    elements left open end with the one around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.chunks: list[Chunk] = []
        self.open: list[tuple[str, tuple[str, ...], bool, bool, bool]] = []  # tag, features so far, hidden, beside, marked
        self.depth: Counter[str] = Counter()
        self.tags: list[str] = []
        self.block, self.marks = True, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.block |= tag not in INLINE
        self.marks += tag in MARKS
        if tag == "body":
            self._close("head")
        if tag == "p":
            self._close("p", within=("article", "main", "div", "section", "li", "td", "blockquote", "body"))
        _, features, hidden, beside, marked = self._around()
        names = {n for key, value in attrs if key in ("class", "id", "role") and value for n in NAMES.findall(value.lower())}
        if not beside:  # what stands beside the text says nothing about the tags within
            beside = tag in ASIDE or bool(names & ASIDE_NAMES)
            own = [*([] if beside or tag in MARKS else [tag]), *("." + n for n in sorted(names))]
            features += tuple(f for f in own if f not in features)
            if not beside and tag not in MARKS:
                self.tags.append(tag)
        if tag not in VOID:
            self.open.append((tag, features, hidden or tag in HIDDEN, beside, marked or tag in MARKS))
            self.depth[tag] += 1

    def _around(self) -> tuple[str, tuple[str, ...], bool, bool, bool]:
        return self.open[-1] if self.open else ("", (), False, False, False)

    def handle_endtag(self, tag: str) -> None:
        self.block |= tag not in INLINE
        self._close(tag)

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        if not self.depth[tag]:
            return
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            if self.open[at][0] in within:
                return
            at -= 1
        for name, *_ in self.open[at:]:
            self.depth[name] -= 1
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        _, features, hidden, beside, marked = self._around()
        if not hidden:
            self.chunks.append(Chunk(data, features, tuple(self.tags), self.block, beside, marked))
            self.tags, self.block = [], False


def page_chunks(html: str) -> tuple[list[Chunk], bool]:
    """The chunks of a page, and whether one element marks its main text."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    return reader.chunks, reader.marks == 1


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: Counter[tuple[str, bool]] = Counter()
        for html in batch["html"]:
            chunks, labelled = page_chunks(html)
            if not labelled:
                continue
            for c in chunks:
                n = len(c.text.split())
                seen["", c.marked] += n
                for f in c.features:
                    seen[f, c.marked] += n
                for tag in c.tags:
                    seen[f"<{tag}>", c.marked] += 1
        yield pd.DataFrame([(f, inside, n) for (f, inside), n in seen.items()], columns=["feature", "inside", "n"])


def page_weights(pages: DataFrame, labelled: int = LABELLED) -> dict[str, float]:
    """Log odds of each feature between main text and the rest, learned from at most
    ``labelled`` pages that mark their main text, drawn by a hash of ``page_id``."""
    marked = pages.where(F.coalesce("html", F.lit("")).rlike(f"(?i)<(?:{'|'.join(MARKS)})[\\s>]"))
    chosen = marked.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(labelled)
    sample = pages.join(F.broadcast(chosen), "page_id").where("html is not null").select("html")  # at most ``labelled`` ids
    rows = sample.mapInPandas(_counts, "feature string, inside boolean, n long").groupBy("feature").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("main"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("rest")).collect()
    found = {r["feature"]: (r["main"], r["rest"]) for r in rows}
    main, rest = found.pop("", (0, 0))
    if not main or not rest:
        return {}
    odds = lambda a, b: math.log((a + SMOOTHING) / (main + SMOOTHING)) - math.log((b + SMOOTHING) / (rest + SMOOTHING))
    return {f: max(-LIMIT, min(LIMIT, odds(*n))) for f, n in found.items()}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """First and end index of the contiguous stretch with the greatest sum, the
    earliest of equals; empty when nothing scores above zero."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, span = total, (start, i + 1)
    return span


def main_text(html: str, weights: dict[str, float]) -> str:
    """The text of the best stretch, without what stands beside the text within it."""
    chunks, _ = page_chunks(html)
    scores, words = [], []
    for c in chunks:
        # what is known to stand beside the text neither joins nor parts what is around it
        word = 0.0 if c.beside else max(-LIMIT, min(LIMIT, WORD + sum(weights.get(f, 0.0) for f in c.features)))
        # a tag only ever costs: those typical of main text cost little
        scores.append(-sum(TAG * min(DEAREST, math.exp(-weights.get(f"<{t}>", 0.0))) for t in c.tags))
        scores.append(word * len(c.text.split()))
        words.append(word)
    first, end = best_stretch(scores)
    parts = []
    for c, word in list(zip(chunks, words))[first // 2:(end + 1) // 2]:
        if word > 0 or not c.text.strip():
            parts.append((" " if c.block else "") + c.text)
        else:
            parts.append(" ")
    return SPACE.sub(" ", "".join(parts)).strip(" ")


def with_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length for every row of ``pages``.

    Weights are learned from ``pages`` unless given. Null and empty pages, and those
    without words, have an empty text."""
    learned = page_weights(pages) if weights is None else weights

    @F.pandas_udf(StringType())
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(lambda page: main_text(page, learned))

    rows = pages.select("page_id", "url", extract(whole_text(F.col("html"))).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(corpus_table(spark, data_dir, "pages"))
