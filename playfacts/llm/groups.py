"""Connected components of a large graph, by joins that never gather a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playfacts.plans.storage import materialize


def _pull(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the least node it knows: the larger ones, or the smaller."""
    around = edges.select(F.col("a").alias("v"), F.col("b").alias("u"))
    if larger:
        around = around.union(edges.select(F.col("b").alias("v"), F.col("a").alias("u")))
    least = around.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
    moved = around.where("u > v" if larger else "u < v").join(least, "v").select(F.col("u").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(least.select(F.col("v").alias("a"), F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of the links; a component is named by its least node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until nothing
    changes, about the logarithm of a component's size.  Each step ends in a checkpoint.
    Links of a node to itself, and null ends, are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"{a} <> {b}").distinct()
    edges, before = materialize(edges), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before, edges = now, materialize(_pull(_pull(edges, True), False))
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())
