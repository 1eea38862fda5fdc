"""Connected components of a link table, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """``(a, low)``: the smallest ``b`` linked to each ``a``, ``a`` itself included."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _step(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Hang the neighbours of each node on its lowest neighbour: first the
    larger ones over links in both directions, then the smaller ones."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (
        both.join(_lowest_neighbour(both), "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .where("a != b")
        .distinct()
    )
    large = scratch.write(large, "links")
    low = _lowest_neighbour(large)
    moved = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    small = moved.unionByName(low.select("a", F.col("low").alias("b"))).where("a != b").distinct()
    return scratch.write(small, "links")


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; ``root`` is the
    smallest node reachable.

    Links are rewired towards the smallest neighbour until none changes, which
    takes a number of rounds logarithmic in the longest chain. The link table
    never grows, and a node with very many links is split over tasks, as its
    minimum is aggregated before the shuffle and its join is an ordinary one.
    Empty links give an empty result; a link to itself or to null is ignored.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, seen = scratch.write(ordered.distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, current = state, _step(current, scratch)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
