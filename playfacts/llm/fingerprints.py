"""Near-duplicate documents by SimHash fingerprints, linked through pivot distance tables.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's word
shingles.  Two texts link when their fingerprints differ in at most ``MAX_DISTANCE`` bits.

Such a pair agrees on at least two of six groups of bits, so fingerprints first meet in
buckets that share two groups.  A bucket with more than ``CROWDED`` members is cut again by
six groups of the bits that it doesn't share yet; as few free bits allow few members,
this ends, and no task ever holds a large bucket.

Inside a bucket the distances of all members to some reference fingerprints are tabled.
By the triangle inequality, a pair whose distances to any reference differ by more than
``MAX_DISTANCE`` can't link; only the pairs that remain are compared bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playfacts.llm import words
from playfacts.llm.groups import components
from playfacts.plans.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: A bucket with more members is cut again.
CROWDED = 2_000
#: Reference fingerprints, spread evenly over all values.
PIVOTS = words.mix(np.arange(1, 17, dtype=np.uint64))

_SEED = 42
_GROUPS = 6
#: Shingles hashed at once, so that a huge text needs little more memory than itself.
_SHINGLES_AT_ONCE = 1 << 18
_SPACES = re.compile(rb"[\t-\r ]+")


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text, ASCII letters in lower case; 0 without words."""
    text = _SPACES.sub(b" ", text).strip(b" ").lower()
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    start, end = np.append(0, gaps + 1), np.append(gaps, len(text))
    n = max(1, len(start) - SHINGLE_WORDS + 1)
    start, end, ones = start[:n], end[-n:], np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for lo in range(0, n, _SHINGLES_AT_ONCE):
        pairs = zip(start[lo : lo + _SHINGLES_AT_ONCE].tolist(), end[lo : lo + _SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([digest(text[a:b], _SEED) for a, b in pairs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = words.texts_of(batch.column("text"))
        found = np.array([fingerprint(t.as_buffer().to_pybytes()) for t in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])


@lru_cache(maxsize=4096)
def _wider_masks(shared: int) -> list[int]:
    """``shared`` with two of six groups of the other bits, for each two groups."""
    free = [b for b in range(64) if not shared >> b & 1]
    groups = [sum(1 << int(b) for b in part) for part in np.array_split(free, _GROUPS)]
    return [shared | a | b for a, b in combinations(groups, 2)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each member of a bucket into the buckets that share two more groups of bits."""
    for batch in batches:
        shared, bits = (batch.column(k).to_numpy() for k in ("shared", "bits"))
        for mask in np.unique(shared):
            members = bits[shared == mask]
            for wider in _wider_masks(int(mask) & (1 << 64) - 1):
                wide = np.full(len(members), np.uint64(wider)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (wide, members & wide, members)], ["shared", "bucket", "bits"])


def linked_pairs(bucket: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of one bucket within ``MAX_DISTANCE``; the rows of a bucket lie together."""
    table = np.bitwise_count(bits[:, None] ^ PIVOTS)
    order = np.lexsort((table[:, 0], bucket))
    table, bits, bucket = table[order], bits[order], bucket[order]
    left, right, at, gap = [], [], np.arange(len(bits)), 0
    while len(at):  # members of a bucket that lie 1, 2, ... places apart, while the first pivot allows a link
        gap += 1
        at = at[at < len(bits) - gap]
        at = at[(bucket[at] == bucket[at + gap]) & (table[at + gap, 0] - table[at, 0] <= MAX_DISTANCE)]
        near = at
        for pivot in range(1, len(PIVOTS)):
            a, b = table[near, pivot], table[near + gap, pivot]
            near = near[np.maximum(a, b) - np.minimum(a, b) <= MAX_DISTANCE]
        near = near[np.bitwise_count(bits[near] ^ bits[near + gap]) <= MAX_DISTANCE]
        left.append(order[near])
        right.append(order[near + gap])
    return np.concatenate([*left, []]).astype(np.int64), np.concatenate([*right, []]).astype(np.int64)


def _joined(bits: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints that the links join to another, and the least one that each is joined to."""
    known, at = np.unique(bits, return_inverse=True)
    left, right, least = at[left], at[right], np.arange(len(known))
    while True:
        before = least.copy()
        np.minimum.at(least, left, least[right])
        np.minimum.at(least, right, least[left])
        least = least[least]
        if (before == least).all():
            moved = np.flatnonzero(least != np.arange(len(known)))
            return known[moved], known[least[moved]]


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the same fingerprints as all pairs would; whole buckets are compared at once."""
    held = np.zeros((3, 0), np.int64)
    for batch in chain(batches, [None]):
        ends = batch is None
        if not ends:
            held = np.concatenate([held, [batch.column(k).to_numpy() for k in ("shared", "bucket", "bits")]], axis=1)
        new = np.flatnonzero((held[:, 1:] != held[:, :-1])[:2].any(axis=0)) + 1
        whole = held.shape[1] if ends else int(new[-1]) if len(new) else 0
        if whole:
            bucket = np.zeros(whole, np.int64)
            bucket[new[new < whole]] = 1
            bits = held[2, :whole].view(np.uint64)
            a, b = _joined(bits, *linked_pairs(np.cumsum(bucket), bits))
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            held = held[:, whole:]


def near_links(fingerprints: DataFrame, crowded_above: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that join the distinct values of ``bits`` just as all pairs within ``MAX_DISTANCE`` would."""
    crowded, links = fingerprints.select(F.lit(0).cast("long").alias("shared"), "bits"), None
    key = ["shared", "bucket"]
    while links is None or not crowded.isEmpty():
        members = crowded.mapInArrow(_cut, "shared long, bucket long, bits long")
        members = members if links is None else members.distinct()  # a fingerprint can be in several crowded buckets
        sizes = members.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1")
        members = materialize(members.join(sizes, key))
        found = members.where(F.col("size") <= crowded_above).repartition(*key).sortWithinPartitions(*key).mapInArrow(_link, "a long, b long")
        links = found if links is None else links.union(found)
        crowded = members.where(F.col("size") > crowded_above).select("shared", "bits")
    return links


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  ``fingerprint`` has
    16 hexadecimal digits.  ``component_id`` is the least id that a document reaches over links,
    itself included.  Texts that are null, empty or without words have the fingerprint zero, which
    links like any other.  Rows are documents of their own even if they repeat an id; a row
    without an id gets the least id that it reaches, or null.  Texts may have any length.
    """
    signed = materialize(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, bits long"))
    first = signed.groupBy("bits").agg(F.min("doc_id").alias("least"))
    groups = components(near_links(first.select("bits")), "a", "b").withColumnRenamed("node", "bits")
    placed = first.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    ids = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(ids, "component").select("bits", "component_id")
    return signed.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint, and the least id among the documents it is linked to."""
    return fingerprint_components(spark.read.parquet(f"{source_dir}/documents.parquet"))
