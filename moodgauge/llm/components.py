"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.sources.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that has a link (columns ``a`` and ``b``); a component is named by its least id.

    Every round links each node's larger neighbours to the least one, then each node and its
    smaller neighbours to their least, until only stars are left. A node's least neighbour is an
    aggregate that is joined back, so no neighbourhood is ever gathered in one place.
    """
    def relink(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        joined = both.join(least, "a")
        if larger:
            return joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        own = least.select("a", F.col("least").alias("b"))
        return joined.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).distinct()

    # From here on a > b in every edge.
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        edges = stored(relink(relink(edges, True), False), "links")
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % 1_000_003).alias("s")).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b"))).distinct()
