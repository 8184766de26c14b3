"""Totals over every subtree of a large tree, by parallel tree contraction.

Walking a tree level by level takes as many steps as it is deep.  Contraction takes about the
logarithm of that, whatever the shape.  Each round rakes off all leaves, adding their
totals to their parents, and splices out every other node of chains without branches.  A
spliced node keeps what its total has more than its child's, and gets it back at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playfacts.plans.storage import fresh_location


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` as a written table.  A checkpoint would keep what the planner knows of the values, ever more in each round."""
    location = fresh_location(rows.sparkSession, "tree")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _expand(links: DataFrame) -> DataFrame:
    """Lead each spliced node to the first one below it that was raked, twice as far in each step."""
    amounts = links.columns[2:]
    links = _stored(links)
    while True:
        ahead = links.toDF("child", "further", *(f"{v}_ahead" for v in amounts))
        if links.join(ahead, "child", "left_semi").isEmpty():
            return links
        more = [(F.col(v) + F.coalesce(f"{v}_ahead", F.lit(0))).alias(v) for v in amounts]
        links = _stored(links.join(ahead, "child", "left").select("node", F.coalesce("further", "child").alias("child"), *more))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and each of ``values`` (long) summed over the node and all below it.

    ``tree`` has one row for each ``node`` (long), with its ``parent``, null for a root, and its
    ``depth`` (long), which is greater than its parent's.  Other columns are ignored.
    """
    gifts = [f"{v}_gift" for v in values]  # what a node passes on for those spliced out above it
    depth = tree.agg(F.max("depth")).first()[0]
    kids = tree.where("parent is not null").groupBy("parent").agg(F.count("*").alias("kids")).withColumnRenamed("parent", "node")
    alive = tree.select("node", "parent", "depth", *values, *(F.lit(0).cast("long").alias(g) for g in gifts))
    alive = alive.join(kids, "node", "left").withColumn("kids", F.coalesce("kids", F.lit(0)))
    leaf, raked, spliced, turn = F.col("kids") == 0, [], [], 0
    while depth is not None:
        bit = turn % max(1, int(depth).bit_length())
        below = alive.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(leaf).alias("leaves"), *(F.sum(F.when(leaf, F.col(v) + F.col(g))).alias(f"{v}_below") for v, g in zip(values, gifts, strict=True)),
            F.max(F.when(~leaf, F.struct("node", "depth", *gifts))).alias("child"))
        left = F.col("kids") - F.coalesce("leaves", F.lit(0))
        odd = lambda d: F.shiftright(d, bit).bitwiseAND(1) == 1
        goes = (left == 1) & F.col("parent").isNotNull() & odd("depth") & ~odd("child.depth")
        state = _stored(alive.join(below, "node", "left").select(
            "node", "parent", "depth", *((F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values), *gifts, left.alias("kids"), "child",
            F.when(leaf, "raked").when(goes, "spliced").otherwise("stays").alias("fate")))
        raked.append(state.where("fate = 'raked'").select("node", *values))
        out = state.where("fate = 'spliced'")
        spliced.append(out.select("node", F.col("child.node").alias("child"), *((F.col(v) + F.col(f"child.{g}")).alias(v) for v, g in zip(values, gifts, strict=True))))
        stays = state.where("fate = 'stays'")
        if stays.isEmpty():
            break
        moved = out.select(F.col("child.node").alias("node"), F.col("parent").alias("above"), *((F.col(v) + F.col(g)).alias(f"{v}_more") for v, g in zip(values, gifts, strict=True)))
        alive = stays.join(moved, "node", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "depth", *values, *((F.col(g) + F.coalesce(f"{v}_more", F.lit(0))).alias(g) for v, g in zip(values, gifts, strict=True)), "kids")
        turn += 1
    if not raked:
        return tree.select("node", *values)
    ends, links = reduce(DataFrame.union, raked), _expand(reduce(DataFrame.union, spliced))
    totals = links.join(ends.toDF("child", *(f"{v}_end" for v in values)), "child")
    return ends.union(totals.select("node", *((F.col(v) + F.col(f"{v}_end")).alias(v) for v in values)))
