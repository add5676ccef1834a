"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns ``a``, ``b``) with the smallest node of its component, ``root``.

    Each round hooks the larger neighbours of every node, and then the smaller ones, to
    the smallest; in the end each component is a star. Edges stay in tables and there are
    never more than at the start. Loops and repeated edges do no harm; a node that only
    has a loop is not returned, and an empty table gives no rows.
    """
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .filter("a <> b").distinct().checkpoint()
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = small.union(least.select("a", "low")).distinct().checkpoint()
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(stars.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """A digest of the set of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
