"""Benchmark items quoted in training texts, word for word or edited.

Runs of two and three words seed the search.  All runs of three that a text holds lead to
places in documents, and of each item's pairs the rarest, by their count in all training
texts.  A replaced or dropped word breaks two pairs and costs three points, so a quote that
scores enough can't have lost as many pairs as are searched for: one is always left, however
the edits lie.  Where a place shares enough words with the item, they are aligned by
Smith-Waterman over words, and the best local alignment counts.

Case and punctuation are ignored.  The benchmark is searched for in blocks of bounded
size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playfacts.llm import words
from playfacts.plans.storage import fresh_location

#: Items of fewer words match nothing.
MIN_WORDS = 3
#: Items held at once by the driver and each task, a few hundred bytes each.
BLOCK_ITEMS = 20_000
#: Least alignment score, as a share of the score of a verbatim quote of the whole item.
SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Places looked at together, and words in the windows of those that are aligned together.
PLACES, WINDOW_WORDS = 1 << 18, 1 << 18


def seeds_of(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of two and three words, where they begin, and whether they are pairs."""
    (two, at_two), (three, at_three) = (words.ngram_hashes(hashes, doc, n) for n in (2, 3))
    return np.concatenate([two, three]), np.concatenate([at_two, at_three]), np.arange(len(two) + len(three)) < len(two)


class Items:
    """A block of benchmark items as word hashes, with their seeds."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        part = [(p.hashes(words.LOWER), p.first, p.doc + p.lo) for p in words.slices(words.texts_of(pa.array(texts, pa.string())), words.PUNCTUATION)]
        self.ids, self.hashes = np.array(ids, np.int64), np.concatenate([h for h, _, _ in part])
        item = np.concatenate([d for _, _, d in part])
        self.length = np.bincount(item, minlength=len(ids))
        self.first = np.concatenate([[0], np.cumsum(self.length)])
        seeds, at, pair = seeds_of(self.hashes, item)
        long = self.length[item[at]] >= MIN_WORDS
        seeds, at, self.pair = seeds[long], at[long], pair[long]
        self.lookup = words.Lookup(seeds)
        self.seed, self.item, self.at = np.searchsorted(self.lookup.keys, seeds), item[at], at - self.first[item[at]]

    def choose_seeds(self, counts: np.ndarray, least: float) -> None:
        """Search by each item's runs of three, and by one pair more than a quote scoring ``least`` can have lost."""
        pairs = np.flatnonzero(self.pair)
        order = pairs[np.lexsort((counts[self.seed[pairs]], self.item[pairs]))]
        rank = np.arange(len(order)) - np.searchsorted(self.item[order], self.item[order])
        use = ~self.pair
        use[order] = rank * (MATCH - MISMATCH) <= 2 * MATCH * (1 - least) * self.length[self.item[order]]
        use = np.flatnonzero(use & (counts[self.seed] > 0))
        keys = self.lookup.keys[self.seed[use]]
        self.lookup = words.Lookup(keys)
        seed = np.searchsorted(self.lookup.keys, keys)
        order = np.argsort(seed, kind="stable")
        self.seed, self.item, self.at = seed[order], self.item[use[order]], self.at[use[order]]


def align(item: np.ndarray, lengths: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of each padded item in its window, and the window's word where it ends."""
    column = np.arange(window.shape[1] + 1)
    row, best, end = np.zeros((len(item), len(column))), np.zeros(len(item)), np.zeros(len(item), np.int64)
    for i in range(item.shape[1]):
        equal = np.where(item[:, i, None] == window, MATCH, MISMATCH)
        now = np.maximum(row + GAP, 0)
        now[:, 1:] = np.maximum(now[:, 1:], row[:, :-1] + equal)
        # A gap in the item costs the same for each word, so the best left neighbour is a running maximum.
        row = np.where((i < lengths)[:, None], np.maximum.accumulate(now - GAP * column, axis=1) + GAP * column, 0)
        top = row.argmax(axis=1)
        score = row[np.arange(len(row)), top]
        end, best = np.where(score > best, top - 1, end), np.maximum(best, score)
    return best, end


def _count(batches: Iterator[pa.RecordBatch], lookup: words.Lookup) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = np.zeros(len(lookup.keys), np.int64)
        for part in words.slices(words.texts_of(batch.column("text")), words.PUNCTUATION):
            total += np.bincount(lookup.find(seeds_of(part.hashes(words.LOWER), part.doc)[0])[1], minlength=len(total))
        seed = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seed.astype(np.int32)), pa.array(total[seed])], ["seed", "n"])


def quotes_in(part: words.Words, items: Items, least: float) -> Iterator[tuple[np.ndarray, ...]]:
    """``doc, item, score, end`` of the items that the texts of ``part`` quote, some at a time."""
    hashes = part.hashes(words.LOWER)
    grams, at, _ = seeds_of(hashes, part.doc)
    hit, seed = items.lookup.find(grams)
    low, high = np.searchsorted(items.seed, seed), np.searchsorted(items.seed, seed, "right")
    before = np.concatenate([[0], np.cumsum(high - low)])
    lo = 0
    while lo < len(hit):
        hi = max(lo + 1, int(np.searchsorted(before, before[lo] + PLACES, "right")) - 1)
        many = (high - low)[lo:hi]
        use = np.repeat(low[lo:hi] - before[lo:hi], many) + np.arange(before[lo], before[hi])
        place = np.repeat(at[hit[lo:hi]], many)
        yield from _aligned(part, hashes, items, least, items.item[use], part.doc[place], place - items.at[use])
        lo = hi


def _aligned(part: words.Words, hashes: np.ndarray, items: Items, least: float, item: np.ndarray, doc: np.ndarray, begin: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Quotes of each ``item`` in ``doc``, where a seed puts the item's first word at ``begin``."""
    # Seeds of one quote lie on nearly one diagonal.
    step = np.maximum(items.length[item] // 4, 1)
    _, one = np.unique(np.stack([item, doc, begin // step]), axis=1, return_index=True)
    one = one[np.argsort(items.length[item[one]], kind="stable")]
    item, doc, begin, size = item[one], doc[one], begin[one], items.length[item[one]]
    # A window reaches as far on both sides as a quote can be drawn out by added words.
    reach = np.ceil(MATCH * (1 - least) * size).astype(np.int64) + step[one]
    lo = 0
    while lo < len(item):
        hi = lo + max(1, WINDOW_WORDS // int(size[lo] + 2 * reach[lo]))
        hi = min(hi, int(np.searchsorted(size, 2 * size[lo] + 8, "right")))
        i, d, n, far = item[lo:hi], doc[lo:hi], size[lo:hi], reach[lo:hi]
        from_word, lo = begin[lo:hi] - far, hi
        spot = items.first[i][:, None] + np.arange(n.max())
        text = items.hashes[np.minimum(spot, len(items.hashes) - 1)]
        span = from_word[:, None] + np.arange((n + 2 * far).max())
        inside = (span >= part.first[d][:, None]) & (span < part.first[d + 1][:, None])
        window = np.where(inside, hashes[np.clip(span, 0, len(hashes) - 1)], 0)
        # Each point of a score needs a shared word, and those are counted faster than aligned.
        shared = sum((k < n) & (text[:, k, None] == window).any(axis=1) for k in range(text.shape[1]))
        may = np.flatnonzero(shared >= least * n)
        score, end = align(text[may], n[may], window[may])
        good = score >= least * MATCH * n[may]
        at, score, end = may[good], score[good], end[good]
        yield d[at], i[at], score / (MATCH * n[at]), from_word[at] + end - part.first[d[at]]


def _search(batches: Iterator[pa.RecordBatch], items: Items, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for part in words.slices(words.texts_of(batch.column("text")), words.PUNCTUATION):
            for doc, item, score, end in quotes_in(part, items, least):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[part.lo + doc], items.ids[item], score, end)], ["doc_id", "item_id", "score", "end_word"])


def benchmark_quotes(docs: DataFrame, benchmark: DataFrame, least: float = SCORE) -> DataFrame:
    """Pairs of a document and a benchmark item that it quotes: ``doc_id, item_id, score, end_word``.

    ``docs`` has ``doc_id`` (long) and ``text``, ``benchmark`` has ``item_id`` (long) and
    ``text``; other columns are ignored.  ``score`` is 1 for a verbatim quote and the best of
    several; ``end_word`` is the last quoted word of that one.  Null texts, and items of fewer
    than three words, match nothing.  Rows without an id are left out.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text").where("doc_id is not null")
    found = "doc_id long, item_id long, score double, end_word long"
    out = fresh_location(spark, "benchmark-quotes")
    spark.createDataFrame([], found).write.parquet(out)
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null").toLocalIterator()
    for block in batched(rows, BLOCK_ITEMS):
        items = Items([r.item_id for r in block], [r.text for r in block])
        lookup, counts = items.lookup, np.zeros(len(items.lookup.keys), np.int64)
        for seed, n in docs.mapInArrow(lambda b, k=lookup: _count(b, k), "seed int, n long").groupBy("seed").agg(F.sum("n")).collect():
            counts[seed] = n  # no more rows than the block has seeds
        items.choose_seeds(counts, least)
        quotes = docs.mapInArrow(lambda b, i=items: _search(b, i, least), found)
        best = F.max_by(F.struct("score", "end_word"), F.struct("score", "end_word"))
        quotes.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*").write.mode("append").parquet(out)
    return spark.read.schema(found).parquet(out)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that quote benchmark items, with the items and alignment scores."""
    return benchmark_quotes(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
