"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
each step replaces links by as many or fewer links to the least neighbour, so
the graph never grows, and a few steps turn every component into a star around
its least vertex. Links are cut loose from their history by ``checkpoint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each vertex's larger (or smaller) neighbours to the least of its neighbours and itself."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.unionByName(turned) if large else turned
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = near.join(least, "a")
    out = joined.where("b > a").select(F.col("least").alias("a"), "b") if large else (
        joined.select(F.col("least").alias("a"), "b").unionByName(least.select(F.col("least").alias("a"), F.col("a").alias("b"))))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the least vertex reachable from each linked one.

    ``links`` has comparable columns ``a`` and ``b`` without nulls; loops and
    repeated links do no harm. No links give no rows.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                links.select(F.col("a").alias("node"), F.col("a").alias("component"))).distinct()
        before = now
