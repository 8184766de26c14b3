"""Fixity audit of web archives by Merkle trees.

Records are hashed where they lie.  A tree over an archive has one node for each range of
offsets: the hash of what the range holds, in order.  Replicas with equal roots are equal;
otherwise only the branches that differ are followed, down to the damaged records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playfacts.plans.storage import materialize

#: Records of an archive file, bytes in the smallest range, and ranges under one node.
ARCHIVE_RECORDS = 1000
RANGE_BYTES, FANOUT = 1 << 18, 16


def archive_records(pages: DataFrame) -> DataFrame:
    """``archive, page_id, record``: the given pages as records of WARC files.

    ``pages`` has ``page_id`` (long), ``url`` and ``html``; nulls become empty fields.  Pages go
    into files by their id.
    """
    value = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), value("page_id"), F.lit(">\r\nWARC-Target-URI: "), value("url"),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(value("html")).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(head, value("html"), F.lit("\r\n\r\n")).cast("binary")
    archive = F.coalesce(F.floor(F.col("page_id") / ARCHIVE_RECORDS), F.lit(-1)).cast("long")
    return pages.select(archive.alias("archive"), "page_id", record.alias("record"))


def record_hash(record: Column) -> Column:
    """The hash of a record's bytes; one without bytes equals an empty one."""
    return F.sha2(F.coalesce(record, F.lit(b"")), 256)


def placed_hashes(records: DataFrame) -> DataFrame:
    """``archive, offset, hash`` of the records, to be compared with those of another copy."""
    length = F.coalesce(F.octet_length("record"), F.lit(0)).alias("length")
    return with_offsets(records.select("archive", "page_id", length, record_hash(F.col("record")).alias("hash"))).select("archive", "offset", "hash")


def with_offsets(hashed: DataFrame) -> DataFrame:
    """``hashed`` with the ``offset`` of each record in its file.

    Needs ``archive``, ``page_id``, ``length`` and ``hash``; records are moved by these alone.
    They lie in order of their id, and those that repeat an id follow each other.
    """
    before = Window.partitionBy("archive").orderBy("page_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def tree(records: DataFrame, levels: int) -> DataFrame:
    """``archive, level, node, hash`` from ``archive, offset, hash``; level 0 has the records by offset."""
    nodes = [records.select("archive", F.lit(0).alias("level"), F.col("offset").alias("node"), "hash")]
    nodes[0] = materialize(nodes[0])
    for level in range(1, levels + 1):
        width = RANGE_BYTES if level == 1 else FANOUT
        held = F.transform(F.sort_array(F.collect_list(F.struct("node", "hash"))), lambda x: F.concat_ws(":", x["node"].cast("string"), x["hash"]))
        up = nodes[-1].groupBy("archive", F.floor(F.col("node") / width).alias("parent")).agg(F.sha2(F.array_join(held, "|"), 256).alias("hash"))
        nodes.append(up.select("archive", F.lit(level).alias("level"), F.col("parent").alias("node"), "hash"))
    return materialize(reduce(DataFrame.union, nodes))


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two copies: ``archive, offset, status``.

    Both have ``archive, offset, hash``.  ``status`` is ``changed``, ``missing`` (from the
    replica) or ``extra`` (only there).  Equal copies, and two empty tables, give no rows.
    The nodes that differ are stored level by level, so the plan is as short for large archives.
    """
    end = records.select("offset").union(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels = 1
    while end >= RANGE_BYTES * FANOUT ** (levels - 1):
        levels += 1
    ours, theirs = tree(records, levels), tree(replica, levels)
    differing = None
    for level in range(levels, -1, -1):
        sides = [side.where(F.col("level") == level).drop("level") for side in (ours, theirs)]
        if differing is not None:
            width = RANGE_BYTES if level == 0 else FANOUT
            parent = differing.select("archive", F.col("node").alias("parent"))
            sides = [s.withColumn("parent", F.floor(F.col("node") / width)).join(parent, ["archive", "parent"], "left_semi").drop("parent") for s in sides]
        # Records that share an offset are told apart by their hashes.
        a, b = (s.groupBy("archive", "node").agg(F.sort_array(F.collect_list("hash")).alias(name)) for s, name in zip(sides, ("ours", "theirs"), strict=True))
        differing = materialize(a.join(b, ["archive", "node"], "full").where("not ours <=> theirs"))
    status = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return differing.select("archive", F.col("node").alias("offset"), status.alias("status"))
