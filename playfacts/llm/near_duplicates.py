"""Near-duplicate documents by ProbMinHash signatures, banding and an exact check.

Each document is the weighted set of its five-word shingles; a shingle that recurs
weighs ``1 + ln(count)``.  Every shingle sends a Poisson process of arrivals, at a rate
equal to its weight, to random registers; a register keeps its earliest arrival.  Two
documents share a register with the probability Jaccard similarity of their weights
(Ertl, 2020).  A shingle stops as soon as it can't improve any register.

Documents that agree on a whole band of registers are compared by the Jaccard
similarity of their shingle sets, and the pairs that pass form groups.  A first round
compares each document with two others of its bucket, and a second one compares those still
apart with the best linked document there, such as the original of many edited copies.
That joins nearly all groups at little cost.  In the buckets that still hold several groups,
every document is then compared with all those of other groups, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playfacts.llm import words
from playfacts.llm.groups import components
from playfacts.plans.storage import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With these, a pair at a similarity of 0.8 shares some band with probability 0.9998.
BANDS, BAND_REGISTERS = 16, 4
#: A block of documents that one task compares with another: so many of them, and shingles in all.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 18
#: Shingles that are looked up in all texts of two blocks at once.
COLUMNS = 4096

_LOW = np.uint64((1 << 48) - 1)


def shingles(part: words.Words, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Shingles of each text: its index above 48 bits of hash, in order, repeats included.

    A text of fewer than ``n`` words has one shingle of them all; one without words, none.
    """
    hashes = part.hashes()
    grams, at = words.ngram_hashes(hashes, part.doc, n)
    counts = np.diff(part.first)
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = np.array([words.run_hashes(hashes, part.first[[d]], part.first[[d + 1]])[0] for d in short], np.uint64)
    doc = np.concatenate([part.doc[at], short]).astype(np.uint64)
    return np.sort(doc << np.uint64(48) | np.concatenate([grams, whole]) & _LOW)


def signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """The element that arrives first at each of ``size`` registers of each document."""
    earliest, winner = np.full(n_docs * size, np.inf), np.zeros(n_docs * size, np.uint64)
    time, turn = np.zeros(len(element)), 0
    while len(element):
        turn += 1
        random = words.mix(element + np.uint64(turn * 0xD1342543DE82EF95 % (1 << 64)))
        time = time - np.log1p(-(random >> np.uint64(11)).astype(float) / (1 << 53)) / weight
        register = doc * size + (words.mix(random) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        winner[register[won]] = element[won]
        on = time < earliest.reshape(n_docs, size).max(axis=1)[doc]
        doc, element, weight, time = doc[on], element[on], weight[on], time[on]
    return winner.reshape(n_docs, size)


def _bands(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    own = signatures(doc, element, weight, n_docs, BANDS * BAND_REGISTERS)
    bands = words.mix(own.reshape(n_docs, BANDS, BAND_REGISTERS) * np.array([1, 3, 5, 7], np.uint64) + np.uint64(1))
    return words.mix(bands.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with words: a hash of its text, its number of shingles and its bands.

    A text whose shingles recur is signed twice, with their weights and without.  It so meets
    texts that hold the same shingles in other numbers.
    """
    for batch in batches:
        ids, texts = batch.column(0), words.texts_of(batch.column(1))
        for part in words.slices(texts):
            keys, counts = np.unique(shingles(part), return_counts=True)
            doc = (keys >> np.uint64(48)).astype(np.int64)
            weighted = _bands(doc, keys & _LOW, 1 + np.log(counts), part.n_docs)
            rows = np.flatnonzero(np.diff(part.first) > 0)
            recurs = np.unique(doc[counts > 1])
            of = np.isin(doc, recurs)
            plain = _bands(np.searchsorted(recurs, doc[of]), keys[of] & _LOW, np.ones(of.sum()), len(recurs))
            at = np.concatenate([rows, recurs])
            order = np.argsort(at, kind="stable")
            length = np.bincount(at, minlength=part.n_docs)[rows] * BANDS
            yield pa.RecordBatch.from_arrays([
                ids.slice(part.lo, part.n_docs).take(pa.array(rows)),
                pa.array([xxhash.xxh3_128_digest(texts[part.lo + i].as_buffer()) for i in rows], pa.binary()),
                pa.array(np.bincount(doc, minlength=part.n_docs)[rows]),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), np.concatenate([weighted[rows], plain])[order].ravel()),
            ], ["id", "content", "size", "bands"])


def _similar(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (words.texts_of(batch.column(k)) for k in ("text_a", "text_b"))
        keep = np.zeros(batch.num_rows, bool)
        for lo in range(0, batch.num_rows, 500):
            count = min(500, batch.num_rows - lo)
            sets = []
            for texts in (left, right):
                found = [np.unique(shingles(p)) + (np.uint64(p.lo) << np.uint64(48)) for p in words.slices(texts.slice(lo, count))]
                sets.append(np.concatenate(found))
            size = [np.bincount((s >> np.uint64(48)).astype(np.int64), minlength=count) for s in (*sets, np.intersect1d(*sets, assume_unique=True))]
            keep[lo : lo + count] = size[2] >= similarity * np.maximum(size[0] + size[1] - size[2], 1)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _linked(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar."""
    known = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.join(known, "id", "left_semi")
    compared = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return compared.mapInArrow(lambda batches: _similar(batches, similarity), "a long, b long")


def _to_hubs(members: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of each document and the best linked one of its bucket, unless they are in one group.

    The groups come along as ``class_a`` and ``class_b``.
    """
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    known = groups.join(degree, "node", "left").toDF("id", "class", "links")
    placed = members.join(known, "id").select("no", "band", "id", "class", F.coalesce("links", F.lit(0)).alias("links"))
    best = F.struct("links", "id", "class")
    hubs = placed.groupBy("no", "band").agg(F.max(best).alias("hub")).where("hub.links > 0")
    apart = placed.join(hubs, ["no", "band"]).where("class <> hub.class")
    return apart.select(F.col("id").alias("a"), F.col("hub.id").alias("b"), F.col("class").alias("class_a"), F.col("hub.class").alias("class_b")).distinct()


def _merged(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """``groups`` after those that ``joined`` links, as ``class_a`` and ``class_b``, have become one."""
    names = components(joined, "class_a", "class_b").toDF("component", "name")
    return materialize(groups.join(names, "component", "left").select("node", F.coalesce("name", "component").alias("component")))


def _blocks(members: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """The documents of each two blocks that may hold similar texts of different groups, as ``pair, id, class``.

    Only buckets with several groups are cut into blocks.  Those of two documents have been
    compared, and of buckets with the same documents one is enough.
    """
    placed = members.join(groups.toDF("id", "class"), "id")
    mixed = placed.groupBy("no", "band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"), F.min("class").alias("a"), F.max("class").alias("b"))
    mixed = mixed.where("n > 2 and a <> b").groupBy("n", "ids").agg(F.min(F.struct("no", "band")).alias("bucket")).select("bucket.*")
    before = Window.partitionBy("no", "band").orderBy("class", "size", "id").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum(F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_DOCS))).over(before), F.lit(0))
    dealt = materialize(placed.join(mixed, ["no", "band"]).select("no", "band", "id", "class", "size", F.floor(filled / BLOCK_SHINGLES).alias("block")))
    block = dealt.groupBy("no", "band", "block").agg(*(f("size").alias(f"{k}_size") for k, f in (("min", F.min), ("max", F.max))),
                                                     F.min("class").alias("min_class"), F.max("class").alias("max_class"))
    a, b = (block.select("no", "band", *(F.col(c).alias(f"{c}_{side}") for c in block.columns[2:])) for side in "ab")
    pairs = a.join(b, ["no", "band"]).where("block_a <= block_b and least(min_class_a, min_class_b) < greatest(max_class_a, max_class_b)")
    pairs = pairs.where((F.col("min_size_a") * similarity <= F.col("max_size_b")) & (F.col("min_size_b") * similarity <= F.col("max_size_a")))
    sides = F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block")
    pairs = pairs.select("no", "band", F.struct("no", "band", "block_a", "block_b").alias("pair"), sides)
    return dealt.join(pairs, ["no", "band", "block"]).select("pair", "id", "class")


def _joined(docs: pa.Table, similarity: float) -> pa.Table:
    """Which classes of ``docs`` have similar texts: each with the first one that it is connected to."""
    texts, classes, n = words.texts_of(docs["text"]), docs["class"].to_numpy(), docs.num_rows
    sets = np.concatenate([np.unique(shingles(p)) + (np.uint64(p.lo) << np.uint64(48)) for p in words.slices(texts)])
    doc = (sets >> np.uint64(48)).astype(np.int64)
    size = np.bincount(doc, minlength=n)
    _, column, count = np.unique(sets & _LOW, return_inverse=True, return_counts=True)
    number, shared = np.cumsum(count > 1) - 1, count[column] > 1
    order = np.argsort(column[shared], kind="stable")
    doc, column = doc[shared][order], number[column[shared][order]]
    common = np.zeros((n, n))
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        i, j = np.searchsorted(column, [lo, lo + COLUMNS])
        has = np.zeros((n, COLUMNS), np.float32)
        has[doc[i:j], column[i:j] - lo] = 1
        common += has @ has.T
    linked = common >= similarity * np.maximum(size[:, None] + size - common, 1)
    linked |= classes[:, None] == classes
    first, before = np.arange(n), None
    while before is None or (first != before).any():
        first, before = np.where(linked, first, n).min(axis=1), first
    found = np.unique(np.stack([classes, classes[first]], axis=1)[classes != classes[first]], axis=0)
    return pa.table({"class_a": found[:, 0], "class_b": found[:, 1]})


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for each id of ``docs``: the least id of its group of near duplicates.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  Texts without
    words resemble nothing, and each stays alone.  Rows that repeat an id are one document.
    Rows without an id are left out.

    Equal texts meet first, on a hash of the text; one of them stands for all from there on.
    In each band every document is compared with the least id that shares the band and with
    its neighbour in the order of the bands, then with the document that these comparisons
    linked most often, and at last with all documents that are still in other groups.  So two
    similar texts that share a band always end in one group.  The last step takes quadratic
    time in a bucket full of texts that only just fail, but little memory, and many tasks share it.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text").where("id is not null")
    signed = materialize(docs.mapInArrow(_signed, "id long, content binary, size long, bands array<long>"))
    first = signed.groupBy("content").agg(F.min("id").alias("rep"))
    copies = signed.select("id", "content").join(first, "content").select("id", "rep")
    bucket = Window.partitionBy("no", "band").orderBy("order", "id")
    order = F.transform("bands", lambda band: F.shiftright(band, 48).cast("smallint"))  # enough to tell bands apart, and short
    members = signed.join(first.select("content", F.col("rep").alias("id")), ["content", "id"]).select("id", "size", order.alias("order"), F.posexplode("bands").alias("no", "band"))
    members = members.withColumn("no", F.col("no") % BANDS)
    least = members.groupBy("no", "band").agg(F.min("id").alias("other"), F.max("id").alias("last")).where("other < last").drop("last")
    beside = members.select("id", F.lag("id").over(bucket).alias("other"))
    pairs = members.join(least, ["no", "band"]).select("id", "other").union(beside).where("id <> other")
    pairs = materialize(pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    links = materialize(_linked(docs, pairs, similarity))
    groups = components(links.union(copies.where("id <> rep")), "a", "b")
    groups = docs.select(F.col("id").alias("node")).distinct().join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    groups, shared = materialize(groups), materialize(members.join(least, ["no", "band"], "left_semi").select("no", "band", "id", "size").distinct())
    apart = materialize(_to_hubs(shared, links, groups))
    groups = _merged(groups, _linked(docs, apart.select("a", "b"), similarity).join(apart, ["a", "b"]))
    blocks = _blocks(shared, groups, similarity).join(docs.dropDuplicates(["id"]), "id")
    late = blocks.groupBy("pair").applyInArrow(lambda part: _joined(part, similarity), "class_a long, class_b long")
    return _merged(groups, late).toDF("doc_id", "class_id")


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document with the least id of its group of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
