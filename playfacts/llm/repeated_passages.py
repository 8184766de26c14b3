"""Passages that recur within or across documents, by a sparse suffix array.

Only suffixes that begin at content-selected positions are kept: a word is selected
when the hash of the words from it on is the least of some window of positions.  Equal
passages select equal positions, so any common passage of ``MIN_WORDS`` words holds a
selected suffix that shares at least ``PREFIX_WORDS`` words.  Suffixes are brought together
by that prefix.  Many documents can share it with different words around, so a suffix
carries a short hash of each passage of ``MIN_WORDS`` words that holds its prefix, and those
are matched among all suffixes of the prefix.  The later copies are marked; the first copy
of a passage, by document id and position, never is.

These hashes have 40 bits and are only compared among suffixes of one prefix.  Where a phrase just
too short is common to n documents, about n in 40 billion of them are taken to share a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from playfacts.llm import words

MIN_WORDS = 50
WINDOW = 25
PREFIX_WORDS = MIN_WORDS - WINDOW + 1
_SEED_WORDS = 8
_HASH_BYTES = 5

#: ``around`` has the hash of the passage that begins 0, 1, ... words before the suffix, 0 if it leaves the text.
SUFFIX = np.dtype([("key", np.int64), ("id", np.int64), ("at", np.int32), ("around", np.uint8, (WINDOW, _HASH_BYTES))])
_ROWS = "key long, id long, at int, around binary, end int, other long, copy boolean"


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` of each ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def suffixes(part: words.Words, ids: np.ndarray) -> np.ndarray:
    """The kept suffixes of the texts in ``part``."""
    hashes, n = part.hashes(), len(part.start)
    if n < MIN_WORDS:
        return np.zeros(0, SUFFIX)
    seeds, at = words.ngram_hashes(hashes, part.doc, _SEED_WORDS)
    rank = np.zeros(n, np.uint64)
    rank[at] = seeds | np.uint64(1)
    least = _slide(rank, WINDOW, np.minimum)  # 0 where a window leaves its text
    pad = np.zeros(WINDOW - 1, np.uint64)
    chosen = (_slide(np.concatenate([pad, least, pad]), WINDOW, np.maximum) == rank) & (rank > 0)
    start = np.flatnonzero(chosen)
    start = start[start + PREFIX_WORDS <= part.first[part.doc[start] + 1]]
    out = np.zeros(len(start), SUFFIX)
    out["key"] = words.run_hashes(hashes, start, start + PREFIX_WORDS).view(np.int64)
    out["id"], out["at"] = ids[part.doc[start]], start - part.first[part.doc[start]]
    passages = np.zeros(n + WINDOW, np.uint64)  # the zeros at the end stand for positions before the first word
    begin = np.arange(n - MIN_WORDS + 1)
    begin = begin[part.doc[begin] == part.doc[begin + MIN_WORDS - 1]]
    passages[begin] = _short_hashes(hashes, begin)
    before = start[:, None] - np.arange(WINDOW)
    inside = before >= part.first[part.doc[start]][:, None]
    around = np.where(inside, passages[before], 0).astype("<u8")
    out["around"] = around.view(np.uint8).reshape(-1, WINDOW, 8)[:, :, :_HASH_BYTES]
    return out[around.any(axis=1)]


def _short_hashes(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A hash from 1 on in ``_HASH_BYTES`` bytes for the ``MIN_WORDS`` words from each position."""
    return words.run_hashes(hashes, begin, begin + MIN_WORDS) % np.uint64((1 << 8 * _HASH_BYTES) - 1) + np.uint64(1)


def matches(kept: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Passages that suffixes, sorted by key, id and position, share with others.

    Returns the spans as ``id, at, end, other, copy``, and which suffixes hold a passage that
    none before them has: only those are needed to find further copies elsewhere.
    """
    change = np.ones(len(kept), bool)
    change[1:] = kept["key"][1:] != kept["key"][:-1]
    group, first = np.cumsum(change), np.ones(len(kept), bool)
    some = np.flatnonzero(np.bincount(group)[group] > 1)
    again = np.zeros(len(some), bool)  # the same row of a document once more
    again[1:] = np.logical_and.reduce([kept[k][some[1:]] == kept[k][some[:-1]] for k in ("key", "id", "at")])
    again[1:] &= (kept["around"][some[1:]] == kept["around"][some[:-1]]).all(axis=(1, 2))
    first[some[again]], some = False, some[~again]
    around = kept["around"][some].astype(np.int64) @ (1 << 8 * np.arange(_HASH_BYTES))
    # For passages shared with a later suffix, and with an earlier one: how far they reach, and whose that is.
    least, most, other = np.zeros((2, len(some)), np.int64), np.full((2, len(some)), -1), np.zeros((2, len(some)), np.int64)
    new = np.zeros(len(some), bool)
    for before in range(WINDOW):
        at = np.flatnonzero(around[:, before])
        passage = group[some[at]] << 8 * _HASH_BYTES | around[at, before]
        order = np.argsort(passage, kind="stable")
        same = passage[order[1:]] == passage[order[:-1]]
        x, y = at[order[:-1][same]], at[order[1:][same]]
        new[at[order[:1]]] = new[at[order[1:][~same]]] = True
        for copy, (own, theirs) in enumerate(((x, y), (y, x))):
            fresh = most[copy, own] < 0
            least[copy, own[fresh]], other[copy, own[fresh]] = before, kept["id"][some[theirs[fresh]]]
            most[copy, own] = before
    first[some] = new
    copy, at = np.nonzero(most >= 0)
    begin = kept["at"][some[at]].astype(np.int64)
    return (kept["id"][some[at]], begin - most[copy, at], begin - least[copy, at] + MIN_WORDS, other[copy, at], copy > 0), first


def _batch(kept: np.ndarray, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """Suffixes and spans as rows of one table; a span's key is its document's."""
    n, m = len(kept), len(found[0])
    offsets = np.concatenate([np.arange(n + 1), np.full(m, n)]).astype(np.int32) * (WINDOW * _HASH_BYTES)
    around = pa.Array.from_buffers(pa.binary(), n + m, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(kept["around"]))])
    none, join = np.arange(n + m) < n, lambda x, y, kind: np.concatenate([x, y]).astype(kind)
    return pa.RecordBatch.from_arrays([
        pa.array(join(kept["key"], words.mix(found[0].astype(np.uint64)).view(np.int64), np.int64)),
        pa.array(join(kept["id"], found[0], np.int64)),
        pa.array(join(kept["at"], found[1], np.int32)),
        around,
        pa.array(join(np.zeros(n), found[2], np.int32), mask=none),
        pa.array(join(np.zeros(n), found[3], np.int64), mask=none),
        pa.array(join(np.zeros(n), found[4], bool), mask=none),
    ], ["key", "id", "at", "around", "end", "other", "copy"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of a batch of texts.  Copies within the batch are matched here, and only the first of each passage goes on."""
    for batch in batches:
        texts, ids = words.texts_of(batch.column(1)), batch.column(0).to_numpy()
        kept = np.concatenate([np.zeros(0, SUFFIX), *(suffixes(p, ids[p.lo : p.hi]) for p in words.slices(texts))])
        kept = kept[np.lexsort((kept["at"], kept["id"], kept["key"]))]
        found, first = matches(kept)
        yield _batch(kept[first], found)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [np.zeros(0, SUFFIX)]  # suffixes of the last key, which can go on in the next batch
    for batch in batches:
        spans = np.asarray(batch.column("end").is_valid())
        rows = batch.filter(pa.array(~spans))
        kept = np.zeros(rows.num_rows, SUFFIX)
        for name in ("key", "id", "at"):
            kept[name] = rows.column(name).to_numpy()
        if len(kept):
            _, offsets, data = rows.column("around").buffers()
            begin = np.frombuffer(offsets, np.int32)[rows.column("around").offset]
            kept["around"] = np.frombuffer(data, np.uint8)[begin : begin + len(kept) * WINDOW * _HASH_BYTES].reshape(-1, WINDOW, _HASH_BYTES)
        yield batch.filter(pa.array(spans))
        if len(kept):
            cut = int(np.searchsorted(kept["key"], kept["key"][-1]))
            if cut or (len(held[-1]) and held[-1]["key"][0] != kept["key"][0]):
                yield _batch(kept[:0], matches(np.concatenate([*held, kept[:cut]]))[0])
                held = []
            held.append(kept[cut:])
    yield _batch(held[0][:0], matches(np.concatenate(held))[0])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping spans of a document as one."""
    for batch in batches:
        columns = []
        for name in ("spans", "copies"):
            lists = batch.column(name)
            doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            at, end = (lists.flatten().field(k).to_numpy() for k in (0, 1))
            order = np.lexsort((at, doc))
            doc, at, end = doc[order], at[order].astype(np.int64), end[order].astype(np.int64)
            far = np.int64(1 << 33)
            reach = np.maximum.accumulate(end + doc * far) if len(doc) else end
            new = np.ones(len(doc), bool)
            new[1:] = at[1:] + doc[1:] * far > reach[:-1]
            last = np.append(new[1:], True) if len(new) else new
            counts = np.bincount(doc[new], minlength=len(lists))
            values = pa.StructArray.from_arrays([pa.array(at[new].astype(np.int32)), pa.array((reach[last] - doc[last] * far).astype(np.int32))], ["start", "end"])
            columns.append(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, batch.column("others")], ["doc_id", "spans", "copies", "others"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents that hold a passage of ``MIN_WORDS`` words or more that occurs more than once.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``spans`` (every repeated passage), ``copies`` (those with an earlier
    occurrence) and ``others`` (ids of documents next to it among those with the same passage).
    Spans count words from 0 and exclude ``end``.  Null and short texts have no row, nor
    have rows without an id.  Rows that repeat an id count as one document, so a repeated
    row alone is not a repeated passage; an id whose texts differ has no row, since its spans
    could belong to either.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    content = F.xxhash64(F.coalesce("text", F.lit("")))
    unclear = docs.groupBy("doc_id").agg(F.min(content).alias("a"), F.max(content).alias("b")).where("a <> b").select("doc_id")
    kept = docs.mapInArrow(_gather, _ROWS).repartition("key").sortWithinPartitions("key", "id", "at")
    span = F.struct(F.col("at").alias("start"), "end")
    found = (kept.mapInArrow(_compare, _ROWS).groupBy(F.col("id").alias("doc_id"))
             .agg(F.collect_set(span).alias("spans"), F.collect_set(F.when(F.col("copy"), span)).alias("copies"), F.collect_set("other").alias("others")))
    list_of = "array<struct<start: int, end: int>>"
    return found.join(unclear, "doc_id", "left_anti").mapInArrow(_merge, f"doc_id long, spans {list_of}, copies {list_of}, others array<long>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans of the last column out of the texts, and say in its place whether there were any."""
    for batch in batches:
        at, copies = batch.schema.get_field_index("text"), batch.column(batch.num_columns - 1)
        texts, out = batch.column(at).to_pylist(), []
        marked = np.flatnonzero(np.asarray(copies.is_valid()))
        for i in marked:
            part = next(words.slices(words.texts_of(pa.array([texts[i]]))))
            data, keep = part.data, np.ones(len(part.data), bool)
            for span in copies[i].as_py():
                end = part.start[span["end"]] if span["end"] < len(part.start) else len(data)
                keep[part.start[span["start"]] : end] = False
            texts[i] = data[keep].tobytes().decode()
        cut = batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))
        yield cut.set_column(cut.num_columns - 1, cut.schema.names[-1], copies.is_valid())


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, longer if the table has such a column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left only where it occurs first.

    Documents of which no word is left are dropped; empty and null texts stay as they
    were.  All columns of ``docs`` are kept, and ``n_chars``, if there is one, is counted anew.
    """
    mark = unused_name(docs, "was_cut")
    copies = repeated_passages(docs).where("size(copies) > 0").select("doc_id", F.col("copies").alias(mark))
    joined = docs.join(copies, "doc_id", "left").select(*docs.columns, mark)
    schema = StructType([*docs.schema.fields, StructField(mark, BooleanType())])
    out = joined.mapInArrow(_cut, schema).where(~F.col(mark) | F.col("text").rlike(r"[^ \t-\r]"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(mark), F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.drop(mark)


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with passages of 50 words or more that occur more than once, and how many words those hold."""
    found = repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    length = lambda spans: F.aggregate(spans, F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", length("spans").alias("repeated_words"), length("copies").alias("copied_words"), "spans", "copies", "others")
