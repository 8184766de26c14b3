"""A word model of word pairs, whose context is the one word before, trained and applied without holding it in one place.

Documents are dealt into blocks and n-grams into shards.  Each block sends every shard the
distinct n-grams that it holds, with their counts in training texts; the shard adds the
counts up, keeps them as a compact trie level, looks up what each block asked for, and
answers.  So the model grows with the corpus, yet each task holds one shard or one block,
and a frequent n-gram reaches its shard once from each block.

Sorted n-grams travel and rest in Elias-Fano form.  A trie level lists its contexts, where
each one's successors begin, and the successors in order; counts are kept as 8-bit logarithms.

A word has a discounted share of all tokens, and all unknown words together have what the
discounts leave.  After a given word, its count there is smoothed towards that share.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playfacts.llm import words

#: Text in a block, and with as many shards as blocks about the n-grams of as much text in a shard.
BLOCK_BYTES = 16 << 20
#: Taken off each known word's count for unknown words.
DISCOUNT = 0.7
#: Tokens after a context from which its own counts outweigh the general share.
CONTEXT_WEIGHT = 300.0
#: The token that ends each text, and before which each text begins.
END = np.uint64(0x5DEECE66D1CE4E5B)

_REQUEST = "shard long, block long, level long, n long, keys binary, counts binary"
_ANSWER = "block long, shard long, level long, counts binary, tokens long, types long"


def elias_fano(values: np.ndarray) -> bytes:
    """Sorted 64-bit values in about two bits each beyond the bits that tell neighbours apart."""
    if not len(values):
        return b""
    low = 64 - len(values).bit_length()
    high = (values >> np.uint64(low)).astype(np.int64) + np.arange(len(values))
    unary = np.zeros((1 << (64 - low)) + len(values), np.uint8)
    unary[high] = 1
    bits = np.unpackbits((values << np.uint64(64 - low)).astype(">u8").view(np.uint8).reshape(-1, 8), axis=1, count=low)
    return np.packbits(unary).tobytes() + np.packbits(bits).tobytes()


def from_elias_fano(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint64)
    low, raw = 64 - n.bit_length(), np.frombuffer(data, np.uint8)
    split = ((1 << (64 - low)) + n + 7) // 8
    high = np.flatnonzero(np.unpackbits(raw[:split]))[:n] - np.arange(n)
    bits = np.zeros((n, 64), np.uint8)
    bits[:, 64 - low :] = np.unpackbits(raw[split:], count=n * low).reshape(n, low)
    return (high.astype(np.uint64) << np.uint64(low)) | np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)


class TrieLevel:
    """Successors of contexts with quantised counts; keys have the context in their upper half."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        contexts, first = np.unique(keys >> np.uint64(32), return_index=True)
        place = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(np.append(first, len(keys))))
        self.sizes = len(contexts), len(keys)
        self.contexts = elias_fano(contexts)
        self.successors = elias_fano(place << np.uint64(32) | keys & np.uint64(0xFFFFFFFF))
        self.counts = np.minimum(np.floor(np.log2(counts) * 8), 254).astype(np.uint8) + np.uint8(1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The quantised count of each key, 0 for those never seen: find the context, then the successor within it."""
        contexts, successors = from_elias_fano(self.contexts, self.sizes[0]), from_elias_fano(self.successors, self.sizes[1])
        if not len(contexts):
            return np.zeros(len(keys), np.uint8)
        context = np.minimum(np.searchsorted(contexts, keys >> np.uint64(32)), len(contexts) - 1)
        wanted = context.astype(np.uint64) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)
        at = np.minimum(np.searchsorted(successors, wanted), len(successors) - 1)
        return np.where((contexts[context] == keys >> np.uint64(32)) & (successors[at] == wanted), self.counts[at], 0).astype(np.uint8)


def _dequantise(counts: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, np.exp2((counts.astype(float) - 1) / 8), 0)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text and its end, and the text of each."""
    hashes, doc = [], []
    for part in words.slices(texts):
        hashes.append(np.insert(part.hashes(words.LOWER), part.first[1:], END))
        doc.append(np.insert(part.doc, part.first[1:], np.arange(part.n_docs)) + part.lo)
    return np.concatenate(hashes), np.concatenate(doc)


class Block:
    """Distinct words and word pairs of a block, ordered by shard, and which one each token is."""

    def __init__(self, table: pa.Table, shards: int):
        self.word, self.doc = tokens(words.texts_of(table.column("text")))
        before = np.concatenate([[END], self.word[:-1]])
        pairs = (before & np.uint64(0xFFFFFFFF)) << np.uint64(32) | self.word & np.uint64(0xFFFFFFFF)
        self.keys, self.index, self.cuts = [], [], []
        for keys in (self.word, pairs):
            distinct, index = np.unique(keys, return_inverse=True)
            shard = (words.mix(distinct) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            self.keys.append(distinct[order])
            self.index.append(place[index])
            self.cuts.append(np.searchsorted(shard[order], np.arange(shards + 1)))


def _ask(table: pa.Table, shards: int) -> pa.Table:
    """What a block asks of the shards that hold its n-grams."""
    block, rows = Block(table, shards), []
    training = np.asarray(table.column("training").combine_chunks().to_numpy(zero_copy_only=False), bool)[block.doc]
    for level, (keys, index, cuts) in enumerate(zip(block.keys, block.index, block.cuts, strict=True)):
        counts = np.bincount(index[training], minlength=len(keys)).astype(np.uint32)
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[shard], cuts[shard + 1])
            rows.append((shard, table.column("block")[0].as_py(), level, len(keys[part]), elias_fano(keys[part]), zlib.compress(counts[part].tobytes(), 1)))
    return pa.Table.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["shard", "block", "level", "n", "keys", "counts"])


def _answer(table: pa.Table) -> pa.Table:
    """A shard's counts for all blocks, with its number of training tokens and distinct ones."""
    out = []
    for level in np.unique(table.column("level")).tolist():
        rows = [r for r in table.to_pylist() if r["level"] == level]
        asked = [from_elias_fano(r["keys"], r["n"]) for r in rows]
        counts = [np.frombuffer(zlib.decompress(r["counts"]), np.uint32) for r in rows]
        keys, index = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(index, np.concatenate(counts), minlength=len(keys)).astype(np.int64)
        if level:
            trie = TrieLevel(keys[total > 0], total[total > 0])
            found = trie.find(keys)
        else:
            found = total
        begin = 0
        for row, part in zip(rows, asked, strict=True):
            out.append((row["block"], row["shard"], level, found[index[begin : begin + len(part)]].tobytes(), int(total.sum()), int((total > 0).sum())))
            begin += len(part)
    return pa.Table.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["block", "shard", "level", "counts", "tokens", "types"])


def _score(docs: pa.Table, answers: pa.Table, shards: int) -> pa.Table:
    block, rows = Block(docs, shards), sorted(answers.to_pylist(), key=lambda r: (r["level"], r["shard"]))
    count, pair = (np.frombuffer(b"".join(r["counts"] for r in rows if r["level"] == level), kind) for level, kind in ((0, np.int64), (1, np.uint8)))
    total, types = rows[0]["tokens"], rows[0]["types"]
    count = count[block.index[0]]
    before = np.concatenate([[count[block.word == END][0]], count[:-1]])
    share = np.where(count > 0, count - DISCOUNT, max(DISCOUNT * types, 1)) / max(total, 1)
    model = (_dequantise(pair[block.index[1]]) + CONTEXT_WEIGHT * share) / (before + CONTEXT_WEIGHT)
    base = np.log10((count + 0.5) / (total + 0.5 * (types + 1)))
    each = lambda values=None: np.bincount(block.doc, values, minlength=docs.num_rows)
    return pa.Table.from_arrays([
        docs.column("doc_id"), pa.array(each()), pa.array(each(count > 0).astype(np.int64)), pa.array(np.full(docs.num_rows, total)),
        pa.array(each(base)), pa.array(np.minimum(each(np.log10(model)), 0.0)),
    ], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs``, by a model of those marked ``training``.

    ``docs`` has ``doc_id``, ``text`` and ``training`` (boolean).  Returns ``doc_id``, ``n_tokens``
    (words and one end), ``n_known`` (those that occur in training texts), ``train_tokens``,
    ``base_score`` (single words with 0.5 added to each count) and ``score``.  A null text counts
    as empty.  Rows that repeat an id are scored each.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(shards)).cast("long")
    docs = docs.select("doc_id", "text", "training", block.alias("block"))
    asked = docs.groupBy("block").applyInArrow(lambda table: _ask(table, shards), _REQUEST)
    answers = asked.groupBy("shard").applyInArrow(_answer, _ANSWER)
    # Each shard repeats its totals in every answer.  The subquery reads the same shuffle as the answers.
    each = answers.where("level = 0").groupBy("shard").agg(F.max("tokens").alias("tokens"), F.max("types").alias("types"))
    totals = each.agg(F.struct(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).alias("totals")).scalar()
    answers = answers.drop("tokens", "types").withColumn("totals", totals).select("*", "totals.*").drop("totals")
    scored = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda ours, given: _score(ours, given, shards), scored)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of each document, from a model of four fifths of the ids; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("training"))
    return score_texts(docs).withColumn("held_out", held_out)
