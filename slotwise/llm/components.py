"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the edges (``a``, ``b``); the component is
    its smallest node.

    Alternates two steps that replace edges until only stars around smallest nodes are
    left: every node links its larger neighbours, then its smaller ones, to the smallest
    node it knows.  Distances shrink geometrically, so few rounds are needed even for long
    chains.  Loops and repeated edges do no harm.
    """
    stars = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        stars = written(
            small.select("a", F.col("low").alias("b"))
            .union(small.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(), "edges")
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b")).distinct())


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free hash of the edges; equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
