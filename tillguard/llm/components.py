"""Connected components of a graph whose edges are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (columns ``a`` and
    ``b``, whole numbers): the smallest node that can be reached.

    Each round maps a node to its smallest neighbour and contracts the edges,
    which at least halves what is left of a component; then the maps are
    chained. Sizes per round stay linear in the edges, and nothing but a test
    for emptiness reaches the driver."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = reliable_checkpoint(both.where("a <> b").distinct())
    maps = []
    while not left.isEmpty():
        near = reliable_checkpoint(left.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        maps.append(near)
        ends = (left.join(near, "a").select("b", F.col("to").alias("x"))
                .join(near.select(F.col("a").alias("b"), F.col("to").alias("y")), "b"))
        left = reliable_checkpoint(ends.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    if not maps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = maps[-1]
    for near in reversed(maps[:-1]):
        later = found.select(F.col("a").alias("to"), F.col("to").alias("end"))
        found = near.join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    return found.select(F.col("a").alias("node"), F.col("to").alias("component"))
