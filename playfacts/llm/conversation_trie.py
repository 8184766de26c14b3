"""The prefix trie of conversations: which openings they share, and what sharing saves.

Every conversation continues one of a few openings.  Conversations that begin with the same
turns share a node for each of them, so a model's state for those turns can be kept and used
again.  A node is named by a hash of all turns up to it, a running sum over the conversation.
Long conversations are summed in stretches, so no task holds a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playfacts.llm.tree_totals import subtree_totals
from playfacts.plans.storage import materialize

#: Conversations are numbered in families; the first of a family holds its opening.
FAMILY = 100
#: A conversation takes 0 to 5 turns from the opening, by a checksum of its id.
OPENING_TURNS = 6
#: Turns summed as one stretch, and ids joined as one string.
_STRETCH, _IDS = 1024, 8192

_KEY = ["depth", "key_a", "key_b"]


def _earlier(value: Column) -> Column:
    """An aggregate over the earlier parts of the same conversation, 0 in the first."""
    parts = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(value.over(parts), F.lit(0))


def _placed(conversations: DataFrame) -> DataFrame:
    """Turns with an ascending ``at`` and the ``part`` of the sorted table that holds them, texts as hashes."""
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    whole = conversations.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    at = whole.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.monotonically_increasing_id().alias("at"), F.xxhash64("role", "text").alias("hash_a"), F.xxhash64("text", "role", F.lit(1)).alias("hash_b"), F.length("text").cast("long").alias("size"))
    return materialize(at.withColumn("part", F.shiftright("at", 33)))


def rebuilt(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turns ``conv_id, depth, hash_a, hash_b, size`` with their openings, and ``conv_id, length`` of each conversation.

    Conversation c begins with the first h turns of the family's first one, all if it has fewer, and goes on with
    its own turns after the first h, where h is the CRC-32 of c in figures modulo ``OPENING_TURNS``.
    """
    own = _placed(conversations)
    parts = own.groupBy("conv_id", "part").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    opening, taken = F.col("conv_id") - F.col("conv_id") % FAMILY, F.crc32(F.col("conv_id").cast("string")) % OPENING_TURNS
    convs = parts.groupBy("conv_id").agg(F.sum("n").alias("n"))
    convs = convs.select("conv_id", "n", opening.alias("opening"), taken.alias("taken"))
    there = convs.select(F.col("conv_id").alias("opening"), F.col("n").alias("there"))
    convs = convs.join(there, "opening", "left").withColumn("given", F.least("taken", F.coalesce("there", F.lit(0))))
    convs = materialize(convs.withColumn("length", F.col("given") + F.greatest(F.col("n") - F.col("taken"), F.lit(0))))
    parts = parts.withColumn("before", _earlier(F.sum("n")))
    place = F.col("at") - F.col("start") + F.col("before") + 1
    numbered = own.join(parts.join(convs.select("conv_id", "taken", "given"), "conv_id"), ["conv_id", "part"]).withColumn("place", place)
    turn = ["hash_a", "hash_b", "size"]
    tails = numbered.where("place > taken").select("conv_id", (F.col("place") - F.col("taken") + F.col("given")).alias("depth"), *turn)
    openings = numbered.where((opening == F.col("conv_id")) & (F.col("place") < OPENING_TURNS)).select(F.col("conv_id").alias("opening"), F.col("place").alias("depth"), *turn)
    heads = convs.select("conv_id", "opening", "taken").join(openings, "opening").where("depth <= taken").select("conv_id", "depth", *turn)
    return heads.union(tails), convs.select("conv_id", "length")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Turns with the key of all turns up to each, and of those before it."""
    keyed = turns.select("conv_id", "depth", "size", F.floor((F.col("depth") - 1) / _STRETCH).alias("part"), F.xxhash64("depth", "hash_a", "hash_b").alias("a"), F.xxhash64("hash_b", "depth", "hash_a").alias("b"))
    stretches = keyed.groupBy("conv_id", "part").agg(*(F.bit_xor(x).alias(x) for x in "ab"))
    before = stretches.select("conv_id", "part", *(_earlier(F.bit_xor(x)).alias(f"{x}_before") for x in "ab"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keys = [F.bit_xor(x).over(so_far).alias(f"{x}_here") for x in "ab"]
    summed = keyed.select("*", *keys).join(before, ["conv_id", "part"])
    key = lambda x: F.col(f"{x}_here").bitwiseXOR(F.col(f"{x}_before"))
    return summed.select("conv_id", "depth", "size", key("a").alias("key_a"), key("b").alias("key_b"), key("a").bitwiseXOR(F.col("a")).alias("up_a"), key("b").bitwiseXOR(F.col("b")).alias("up_b"))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; the pieces of a node follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(k).to_pylist() for k in (*_KEY, "ids")), strict=True):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield _hashed(done)
    if node:
        yield _hashed([(*node, digest.hexdigest())])


def _hashed(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], [*_KEY, "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening sequence of turns, the empty one included.

    ``conversations`` has ``conv_id`` and ``turn`` (long), ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, null first, and then by role and text; a null role or text is empty.
    Rows without a ``conv_id`` are left out, repeated rows are turns of their own, and an empty table has
    no nodes.  Texts and conversations may have any length.

    Returns ``conv_id``, the least conversation that begins with the sequence, and its ``depth`` in turns;
    ``parent_conv_id``; ``n_convs``, the conversations that begin with it; ``n_children``; ``n_leaves``, the
    nodes without children in its subtree; ``saved_tokens``, the characters that needn't be processed again
    in its subtree; and ``ends_sha256``, the hash of the ids of the conversations that end there.
    """
    turns, convs = rebuilt(conversations)
    prefixes = materialize(_prefixes(turns))
    root = [F.lit(0).cast("long").alias(k) for k in _KEY]
    nodes = prefixes.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    top = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = nodes.union(top.select(*root, "conv_id", "n_convs", F.lit(0), F.lit(None), F.lit(None)))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["depth", "up_a", "up_b"], "left")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    own = nodes.select("node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    last = convs.where("length > 0").withColumnRenamed("length", "depth").join(prefixes, ["conv_id", "depth"]).select("conv_id", *_KEY)
    last = last.union(convs.where("length = 0").select("conv_id", *root))
    pieces = last.groupBy(*_KEY, F.floor(F.col("conv_id") / _IDS).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "piece").mapInArrow(_hash_ids, "depth long, key_a long, key_b long, ends_sha256 string")
    found = nodes.join(subtree_totals(own, ["n_leaves", "saved_tokens"]), "node").join(ends, _KEY, "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def shared_openings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The openings that conversations share, with what each subtree saves."""
    return prefix_trie(spark.read.parquet(f"{source_dir}/conversations.parquet"))
