"""Connected components of large graphs, by joins and minimums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.session import cut_lineage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node of its neighbourhood."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.unionByName(turned) if larger else edges
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.where(F.col("b") > F.col("a")) if larger else near
    hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        hung = hung.unionByName(least.select("a", F.col("least").alias("b")))
    return hung.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links`` (columns ``a`` and ``b``).

    Alternates large-star and small-star steps until every node hangs on its component's smallest node.
    Each step is a grouped minimum and a join, so that no neighbourhood is gathered in one place.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        edges = cut_lineage(_stars(_stars(edges, larger=True).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), larger=False))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
