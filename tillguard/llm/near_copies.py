"""Near-duplicate documents: fingerprints that differ in few bits are linked by
a self-join of binary tries, and linked documents form groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table, stored, whole_groups
from .components import components
from .fingerprints import fingerprints

MAX_BITS = 3
#: Node pairs that are expanded at once.
FRONTIER = 1 << 20
#: Distinct fingerprints that one trie may hold before more of the bits are fixed.
TRIE_SIZE = 200_000


def trie_links(values: np.ndarray, fixed: int, budget: int) -> np.ndarray:
    """A label per value; values get the same label when a chain of steps of at
    most ``budget`` differing bits joins them within their trie.

    ``values`` are distinct, sorted and unsigned; those that agree in the top
    ``fixed`` bits form one binary trie, whose nodes are ranges of the array.
    Pairs of nodes are followed downwards together while the bits in which they
    differ stay within the budget. Small budgets go first, so that a pair whose
    leaves are all joined already is dropped whole."""
    n = len(values)
    label = np.arange(n)
    top = values >> np.uint64(64 - fixed)
    edge = np.concatenate(([0], np.flatnonzero(top[1:] != top[:-1]) + 1, [n]))
    ones = [None] * 64
    for allowed in range(1, budget + 1):
        changes = np.concatenate(([0], np.cumsum(label[1:] != label[:-1])))
        lo, hi = edge[:-1], edge[1:]
        more = hi - lo > 1
        lo, hi = lo[more], hi[more]
        stack = [(63 - fixed, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
        links = []
        while stack:
            bit, a, b, c, d, far = stack.pop()
            joined = (changes[b - 1] == changes[a]) & (changes[d - 1] == changes[c]) & (label[a] == label[c])
            single = (b - a == 1) & (d - c == 1)
            leaf = np.flatnonzero(single & ~joined)
            near = np.bitwise_count(values[a[leaf]] ^ values[c[leaf]]) <= allowed
            links.append(np.stack((a[leaf][near], c[leaf][near])))
            rest = np.flatnonzero(~single & ~joined)
            if not len(rest) or bit < 0:
                continue
            if len(rest) > FRONTIER:
                for part in np.array_split(rest, 2):
                    stack.append((bit, *(x[part] for x in (a, b, c, d, far))))
                continue
            a, b, c, d, far = (x[rest] for x in (a, b, c, d, far))
            if ones[bit] is None:
                ones[bit] = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1)))).astype(np.int64)
            k = ones[bit]
            m, q = b - (k[b] - k[a]), d - (k[d] - k[c])
            other = a != c  # below a node and itself, one of the mirrored pairs is enough
            step = [(a, m, c, q, far), (m, b, q, d, far), (a, m, q, d, far + 1),
                    tuple(x[other] for x in (m, b, c, q, far + 1))]
            a, b, c, d, far = (np.concatenate(x) for x in zip(*step))
            keep = (b > a) & (d > c) & (far <= allowed) & ((a != c) | (b - a > 1))
            stack.append((bit - 1, *(x[keep] for x in (a, b, c, d, far))))
        label = _merged(label, np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64))
    return label


def _merged(label: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The labels after joining the linked positions, smallest position first."""
    label = label.copy()
    while True:
        x, y = label[links[0]], label[links[1]]
        apart = x != y
        if not apart.any():
            return label
        links, x, y = links[:, apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def _arranged(value: Column, first: tuple[int, ...], blocks: int) -> Column:
    """The 64 bits with the chosen blocks moved to the top."""
    bounds = [round(i * 64 / blocks) for i in range(blocks + 1)]
    out, at = F.lit(0).cast("long"), 64
    for i in [*first, *(i for i in range(blocks) if i not in first)]:
        width = bounds[i + 1] - bounds[i]
        at -= width
        part = F.shiftrightunsigned(value, 64 - bounds[i + 1]).bitwiseAND(F.lit((1 << width) - 1))
        out = out.bitwiseOR(F.shiftleft(part, at))
    return out


def _tries(prints: DataFrame, blocks: int, budget: int) -> tuple[DataFrame, int]:
    """Each fingerprint once for every choice of ``blocks - budget`` blocks: two
    that differ in ``budget`` bits agree in at least one such choice."""
    choices = list(combinations(range(blocks), blocks - budget))
    fixed = min(sum(round((i + 1) * 64 / blocks) - round(i * 64 / blocks) for i in c) for c in choices)
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("choice"), _arranged(F.col("fp"), c, blocks).alias("value"))
                               for k, c in enumerate(choices)])).alias("x")
    return (prints.select("node", rows).select("node", "x.*")
            .withColumn("head", F.shiftrightunsigned("value", 64 - fixed)), fixed)


def fingerprint_links(prints: DataFrame, budget: int = MAX_BITS) -> DataFrame:
    """Edges (``a``, ``b``) that join all distinct fingerprints within ``budget``
    bits of each other, directly or through others; fewer than there are
    fingerprints times choices of blocks, however dense a group is.

    ``prints`` has distinct ``fp`` and its ``node``. The more fingerprints would
    share a trie, the more bits a trie fixes; links do not depend on that."""
    for blocks in (budget + 1, budget + 2, budget + 3, 2 * budget + 2):
        rows, fixed = _tries(prints, blocks, budget)
        largest = rows.groupBy("choice", "head").count().agg(F.max("count")).first()[0] or 0
        if largest <= TRIE_SIZE:
            break

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["choice", "head"]):
            for _, part in frame.groupby("choice", sort=False):
                value = part["value"].to_numpy().view(np.uint64)
                order = np.argsort(value)
                node = part["node"].to_numpy()[order]
                label = trie_links(value[order], fixed, budget)
                moved = label != np.arange(len(label))
                yield pd.DataFrame({"a": node[moved], "b": node[label[moved]]})

    dealt = rows.repartition("choice", "head").sortWithinPartitions("choice", "head")
    return dealt.mapInPandas(linked, "a long, b long")


def near_copies(docs: DataFrame, budget: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its fingerprint and its group, named by the
    smallest ``doc_id`` in it.

    Null and wordless texts have fingerprint zero and are linked like others.
    Rows that share a ``doc_id`` are one document, whatever their texts. Rows
    without an id link nothing; their group is that of rows with their fingerprint."""
    rows = stored(docs.select("doc_id", fingerprints("text").alias("fp")))
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("node"))
    prints = stored(prints)
    shared = (rows.join(prints, "fp").where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    repeated = rows.groupBy("doc_id").agg(F.min("fp").alias("x"), F.max("fp").alias("y")).where("x <> y")
    edges = fingerprint_links(prints.where("node is not null"), budget)
    if not repeated.isEmpty():
        edges = edges.union(shared)
    groups = components(edges).withColumnRenamed("node", "member")
    names = prints.join(groups, prints.node == groups.member, "left").select(
        "fp", F.coalesce("component", "node").alias("component_id"))
    return rows.join(names, "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, budget: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest ``doc_id``. Rows
    without an id stay, as nothing tells them apart."""
    copies = near_copies(docs, budget).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    rows = near_copies(corpus_table(spark, data_dir, "documents"))
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
