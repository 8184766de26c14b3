"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut a text into tokens that cover its bytes.  Byte offsets where a token of
each ends are shared cuts.  They split the text into groups, the smallest stretches that
both tokenizers spell in whole tokens, and link each token of a group to each of the other side.

Shared cuts are found by divide and conquer: the end nearest to the middle of a stretch that
the other side has too is looked up by bisection, and both halves go on in the same way; a
stretch without a shared cut is a group.

Both tokenizers also cut before each space that follows a word.  So every distinct word with the
space before it is tokenized and aligned once for some megabytes of text.  How often two tokens
are linked is counted over all documents; each block of text then asks for the counts of its own
distinct links only.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playfacts.llm import words
from playfacts.plans.storage import fresh_location

#: Text whose links are counted together; a longer document is a block of its own.
BLOCK_BYTES = 8 << 20
#: Distinct words tokenized as one string.
_JOINED_BYTES = 1 << 16
#: Distinct links of a block that one stored row holds.
_ROW_LINKS = 50_000
#: Groups with more links first count equal tokens on each side.
_WIDE = 64

#: The usual split of byte-level tokenizers: endings, words, numbers, other signs, white space.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes that end no white space character; after those, a space begins a new piece for both tokenizers.
_WORD_END = np.array([33 <= b <= 126 or b >= 0xB0 for b in range(256)])
#: First bytes of characters of two bytes, none of them white space.
_TWO_BYTES = np.array([0xC3 <= b <= 0xDF for b in range(256)])

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
_STORED = f"block long, {_ALIGNED}, groups_sha256 string, links binary, pairs array<long>, holders array<int>"
_RESULT = f"{_ALIGNED}, n_best long, count_sum long, groups_sha256 string"


def byte_of_sign() -> dict[str, int]:
    """The byte that each character stands for in the vocabulary of a byte-level tokenizer."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Spelling:
    """A tokenizer's ids for a string, and the bytes of each id."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.size = np.array([len(t) for t in tokens], np.int64)

    def spell(self, text: bytes) -> np.ndarray | None:
        """Ids whose bytes are ``text``, or nothing if they differ from it."""
        ids = self.encode(text.decode())
        return np.array(ids, np.int64) if b"".join([self.tokens[i] for i in ids]) == text else None


def byte_level(definition: str) -> Spelling:
    """A byte-level BPE tokenizer from its JSON definition; special strings are ordinary text."""
    parts, signs = json.loads(definition), byte_of_sign()
    cut = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or cut.get("type") != "ByteLevel" or not cut.get("use_regex", True):
        raise ValueError("only byte-level tokenizers without a normalizer are supported")
    special = {t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(signs[c] for c in token): i for token, i in parts["model"]["vocab"].items() if i not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return Spelling(tiktoken.Encoding("a", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, tokens)


def word_pieces(model: bytes) -> Spelling:
    """A sentencepiece tokenizer, which adds the space that each string begins with."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(len(pieces))]
    if any(re.search("[^▁]▁", name) for name in names):
        raise ValueError("only tokenizers that cut before each space are supported")
    tokens = [bytes([int(n[3:-1], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Spelling(lambda text: pieces.encode(text[1:], num_threads=1) if len(text) > 1 else [], tokens)


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each of the ascending ``ends_a``, whether ``ends_b`` has it too.

    ``last`` has the index of the last end of each stretch; those are known to be shared.
    """
    shared = np.zeros(len(ends_a), bool)
    shared[last] = True
    lo, hi = np.append(0, last[:-1] + 1), last  # ends lo to hi - 1 of a stretch are open
    step = np.zeros(len(lo), np.int64)
    while len(lo):
        middle = (lo + hi) // 2 + np.where(step % 2, (step + 1) // 2, -(step // 2))  # nearest to the middle first
        inside = (middle >= lo) & (middle < hi)
        value = ends_a[np.where(inside, middle, 0)]
        found = inside & (ends_b[np.minimum(np.searchsorted(ends_b, value), len(ends_b) - 1)] == value)
        shared[middle[found]] = True
        wait = ~found & (step <= hi - lo)
        at = middle[found]
        lo, hi, step = (np.concatenate(x) for x in ((lo[wait], lo[found], at + 1), (hi[wait], at, hi[found]), (step[wait] + 1, 0 * at, 0 * at)))
        some = lo < hi
        lo, hi, step = lo[some], hi[some], step[some]
    return shared


def ragged(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...``, ``count`` of them, for each pair."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


@dataclass
class Alignment:
    """Groups and links of many short texts, one entry each."""

    spelled: np.ndarray  # whether both tokenizers spell the text
    counts: np.ndarray  # tokens of either side, groups, links
    groups: list[bytes]  # ids of each group, as a,a|b;a|b,b
    pair: np.ndarray  # links between distinct ids, text by text
    times: np.ndarray
    first: np.ndarray  # where the links of each text begin, and their number


def _links(group: np.ndarray, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Linked ids as ``a * width + b``, how often, and their group, for the given groups."""
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    wide = n_a[group] * n_b[group] > _WIDE
    plain, out = group[~wide], []
    owner = np.repeat(plain, n_a[plain])
    left, each = a[ragged(first_a[plain], n_a[plain])], n_b[owner]
    out.append((np.repeat(left, each) * width + b[ragged(first_b[owner], each)], np.ones(each.sum(), np.int64), np.repeat(owner, each)))
    for g in group[wide]:
        x, many_x = np.unique(a[first_a[g] : first_a[g] + n_a[g]], return_counts=True)
        y, many_y = np.unique(b[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
        out.append(((x[:, None] * width + y).ravel(), np.outer(many_x, many_y).ravel(), np.full(len(x) * len(y), g)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


class Aligner:
    def __init__(self, a: Spelling, b: Spelling):
        self.a, self.b, self.width = a, b, len(b.tokens)
        names = [f"{i}{end}" for end in ",|;" for i in range(max(len(a.tokens), self.width))]
        self.names = np.array(names, "S").view(np.uint8).reshape(len(names), -1)

    @staticmethod
    def _ends_word(text: bytes) -> bool:
        return bool(_WORD_END[text[-1]] or text[-1] >= 128 and _TWO_BYTES[text[-2]])

    def _spell(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Which texts both spell, and the ids of those.  Neighbours are tokenized as one string where that is the same."""
        spelled, ids, lo = np.zeros(len(texts), bool), ([], []), 0
        while lo < len(texts):
            hi, size = lo + 1, len(texts[lo])
            while hi < len(texts) and size < _JOINED_BYTES and self._ends_word(texts[hi - 1]):
                size += len(texts[hi])
                hi += 1
            tries = [(lo, hi)]
            while tries:
                x, y = tries.pop()
                text = b"".join(texts[x:y])
                found = [side.spell(text) for side in (self.a, self.b)]
                if found[0] is not None and found[1] is not None:
                    spelled[x:y] = True
                    for all_ids, own in zip(ids, found, strict=True):
                        all_ids.append((x, own))
                elif y - x > 1:
                    tries += [(x, (x + y) // 2), ((x + y) // 2, y)]
            lo = hi
        return spelled, *([own for _, own in sorted(all_ids, key=lambda z: z[0])] for all_ids in ids)

    def align(self, texts: list[bytes]) -> Alignment:
        """Align texts that begin with a space and go on to the next cut that both tokenizers always make."""
        spelled, a, b = self._spell(texts)
        counts, groups, none = np.zeros((4, len(texts)), np.int64), [b""] * len(texts), np.zeros(0, np.int64)
        if not spelled.any():
            return Alignment(spelled, counts, groups, none, none, np.zeros(len(texts) + 1, np.int64))
        known, a, b = np.flatnonzero(spelled), np.concatenate(a), np.concatenate(b)
        ends_a, ends_b = np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b])
        text_ends = np.cumsum([len(texts[i]) for i in known])
        cut_a = shared_cuts(ends_a, ends_b, np.searchsorted(ends_a, text_ends))
        at_a = np.flatnonzero(cut_a)
        at_b = np.searchsorted(ends_b, ends_a[at_a])
        n_a, n_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        text = np.searchsorted(text_ends, ends_a[at_a])  # of each group
        pair, times, group = _links(np.arange(len(n_a)), a, b, n_a, n_b, self.width)
        order = np.lexsort((pair, text[group]))
        pair, times, owner = pair[order], times[order], text[group][order]
        new = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1])]))
        pair, times, owner = pair[new], np.add.reduceat(times, new), owner[new]
        for row, weights in zip(counts, (n_a, n_b, np.ones(len(n_a)), n_a * n_b), strict=True):
            row[known] = np.bincount(text, weights, len(known)).astype(np.int64)
        sizes = np.zeros(len(texts), np.int64)
        sizes[known] = np.bincount(owner, minlength=len(known))
        for i, written in zip(known, self._written(a, b, at_a, at_b, n_a, n_b, text, len(known)), strict=True):
            groups[i] = written
        return Alignment(spelled, counts, groups, pair, times, np.append(0, np.cumsum(sizes)))

    def _written(self, a, b, at_a, at_b, n_a, n_b, text, n_texts) -> list[bytes]:
        """The groups of each text in figures."""
        half = len(self.names) // 3
        row, place = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
        place_a = np.arange(len(a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)
        place_b = np.arange(len(b)) + np.repeat(np.cumsum(n_a), n_b)
        row[place_a], row[place_b] = a, b
        row[place_a[at_a]] += half
        row[place_b[at_b]] += 2 * half
        signs = self.names[row]
        filled = signs != 0
        place = np.cumsum(filled.sum(axis=1))[place_b[at_b]]
        end = place[np.flatnonzero(np.diff(text, append=n_texts))]
        flat = signs[filled].tobytes()
        return [flat[x : y - 1] for x, y in zip([0, *end[:-1].tolist()], end.tolist(), strict=True)]


def _pieces(texts: pa.Array) -> words.Words:
    """All texts with a space before each, cut before every space that follows a word; empty texts have no piece."""
    data, offsets = words.text_bytes(texts)
    size = np.diff(offsets)
    some = size > 0
    bounds = np.append(0, np.cumsum(size + some))
    spaced = np.full(bounds[-1], 32, np.uint8)
    for lo in range(0, len(texts), 10_000):
        hi = min(lo + 10_000, len(texts))
        inside = np.ones(bounds[hi] - bounds[lo], bool)
        inside[bounds[lo:hi][some[lo:hi]] - bounds[lo]] = False
        spaced[bounds[lo] : bounds[hi]][inside] = data[offsets[lo] : offsets[hi]]
    begins = np.zeros(len(spaced), bool)
    begins[1:] = (spaced[1:] == 32) & _WORD_END[spaced[:-1]]
    begins[2:] |= (spaced[2:] == 32) & _TWO_BYTES[spaced[:-2]] & (spaced[1:-1] >= 128)
    begins[bounds[:-1][some]] = True
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, bounds)
    return words.Words(0, len(texts), spaced, start, np.append(start[1:], len(spaced)), np.repeat(np.arange(len(texts)), np.diff(first)), first)


def _names(pieces: words.Words) -> np.ndarray:
    """A hash for each piece."""
    long = np.flatnonzero(pieces.end - pieces.start > words.SLICE_BYTES)
    if not len(long):
        return pieces.hashes()
    short = np.setdiff1d(np.arange(len(pieces.start)), long)
    out = np.zeros(len(pieces.start), np.uint64)
    out[short] = words.Words(0, 0, pieces.data, pieces.start[short], pieces.end[short], short, short).hashes()
    out[long] = [xxhash.xxh64_intdigest(pieces.data[pieces.start[i] : pieces.end[i]]) for i in long]
    return out


def _packed(place: np.ndarray, times: np.ndarray) -> bytes:
    return zstandard.compress(np.concatenate([np.diff(place, prepend=0), times]).astype("<u4").tobytes(), 1)


def _unpacked(links: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(zstandard.decompress(links), "<u4").astype(np.int64).reshape(2, -1)
    return np.cumsum(both[0]), both[1]


def align_block(aligner: Aligner, ids: pa.Array, texts: pa.Array, block: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, whose links point into the block's distinct pairs, and rows of these pairs."""
    pieces = _pieces(texts)
    _, example, piece = np.unique(_names(pieces), return_index=True, return_inverse=True)
    found = aligner.align([pieces.data[pieces.start[i] : pieces.end[i]].tobytes() for i in example])
    pairs, place = np.unique(found.pair, return_inverse=True)
    place = place.astype(np.int32)
    size, holders, links, digests = np.diff(found.first), np.zeros(len(pairs), np.int64), [], []
    whole = np.diff(np.append(0, np.cumsum(~found.spelled[piece]))[pieces.first]) == 0
    total = np.array([np.diff(np.append(0, np.cumsum(row[piece]))[pieces.first]) for row in found.counts]) * whole
    for doc, (lo, hi) in enumerate(zip(pieces.first[:-1].tolist(), pieces.first[1:].tolist(), strict=True)):
        own = piece[lo:hi]
        if lo == hi or not whole[doc]:
            links.append(None)
            digests.append("")
            continue
        digests.append(hashlib.sha256(b";".join([found.groups[i] for i in own.tolist()])).hexdigest())
        at = ragged(found.first[own], size[own])
        held = place[at]
        order = np.argsort(held)
        held = held[order]
        new = np.flatnonzero(np.diff(held, prepend=-1))
        holders[held[new]] += 1
        links.append(_packed(held[new], np.add.reduceat(found.times[at][order], new)))
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups_sha256", pa.string()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int32()))])
    for lo in range(0, len(texts), 1000):
        n = min(1000, len(texts) - lo)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(n, block)), ids.slice(lo, n), *(pa.array(row[lo : lo + n]) for row in total),
            pa.array(digests[lo : lo + n], pa.string()), pa.array([x or b"" for x in links[lo : lo + n]], pa.binary()), pa.nulls(n, schema.types[-2]), pa.nulls(n, schema.types[-1]),
        ], schema=schema)
    for lo in range(0, len(pairs), _ROW_LINKS):
        some = slice(lo, lo + _ROW_LINKS)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(pairs[some])], pa.int32()), pa.array(x[some], kind)) for x, kind in ((pairs, pa.int64()), (holders, pa.int32()))]
        yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.nulls(1, t) for t in schema.types[1:-2]), *lists], schema=schema)


def _align(batches: Iterator[pa.RecordBatch], definition: str, model: bytes, block_bytes: int) -> Iterator[pa.RecordBatch]:
    aligner, block, ids, texts, size = Aligner(byte_level(definition), word_pieces(model)), TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        column = words.texts_of(batch.column("text"))
        offsets, lo = words.text_bytes(column)[1], 0
        while lo < len(column):
            hi = int(np.searchsorted(offsets, offsets[lo] + block_bytes - size, "right")) - 1
            hi = min(max(hi, lo + (size == 0)), len(column))
            ids.append(batch.column("doc_id").slice(lo, hi - lo))
            texts.append(column.slice(lo, hi - lo))
            size += int(offsets[hi] - offsets[lo])
            if hi < len(column):
                yield from align_block(aligner, pa.concat_arrays(ids), pa.concat_arrays(texts), block)
                block, ids, texts, size = block + 1, [], [], 0
            lo = hi
    if ids:
        yield from align_block(aligner, pa.concat_arrays(ids), pa.concat_arrays(texts), block)


def _weigh(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The links of a block's documents, weighed by the counts of its distinct pairs."""
    order = np.argsort(counts.column("pair").to_numpy())
    weights = np.array([counts.column(k).to_numpy()[order] for k in ("best", "held")], np.int64)
    sums = np.zeros((2, docs.num_rows), np.int64)
    for i, links in enumerate(docs.column("links").to_pylist()):
        if links:
            place, times = _unpacked(links)
            sums[:, i] = weights[:, place] @ times
    return pa.table([*(docs.column(k) for k in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), *map(pa.array, sums), docs.column("groups_sha256")],
                    names=[x.split()[0] for x in _RESULT.split(", ")])


def align_tokens(docs: DataFrame, byte_level_path: str, word_pieces_path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokens, groups and links of two tokenizers for every row of ``docs``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  The result has the
    numbers of tokens ``n_a`` and ``n_b``, of groups and of links; ``n_best``, how many links no other
    link of their first token exceeds in the number of documents that hold it; ``count_sum``, these
    numbers summed over all links; and ``groups_sha256``, the hash of the groups in figures.

    Texts that are null or empty, or that a tokenizer doesn't spell byte by byte, have no tokens:
    their numbers are 0 and their hash is empty.  Rows are documents of their own even if they
    repeat an id, or have none.  Texts may have any length.
    """
    spark = docs.sparkSession
    with open(byte_level_path, encoding="utf-8") as file:
        definition = file.read()
    with open(word_pieces_path, "rb") as file:
        model = file.read()
    width = len(word_pieces(model).tokens)
    stored = fresh_location(spark, "token-links")
    docs.select("doc_id", "text").mapInArrow(lambda b: _align(b, definition, model, block_bytes), _STORED).write.option("compression", "zstd").parquet(stored)
    aligned, listed = (spark.read.schema(_STORED).parquet(stored) for _ in range(2))
    asked = listed.where("pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("x")).select("block", F.col("x.pairs").alias("pair"), F.col("x.holders").alias("n"))
    held = asked.groupBy("pair").agg(F.sum("n").alias("held")).withColumn("a", F.floor(F.col("pair") / width))
    most = held.groupBy("a").agg(F.max("held").alias("most"))
    known = held.join(most, "a").select("pair", "held", (F.col("held") == F.col("most")).alias("best"))
    answers = asked.join(known, "pair").select("block", "pair", "held", "best")
    return aligned.where("pairs is null").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_weigh, _RESULT)


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's tokens by a byte-level and a word-piece tokenizer, and how well they correspond."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
