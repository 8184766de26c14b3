"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

A word is a maximal run of bytes outside a set of separators, so UTF-8 texts need
no decoding.  Words are named by 64-bit hashes that depend on their bytes alone,
and runs of words by hashes of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is handled by itself.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 50_000

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything but ASCII letters, digits and the bytes of other characters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SAME = np.arange(256, dtype=np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair; equal runs hash alike wherever they lie."""
    if not len(start):
        return np.zeros(0, np.uint64)
    lo, span = int(start[0]), 1 << max(16, int(end.max() - start[0]).bit_length())
    part = values[lo : int(end.max())].astype(np.uint64)
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum((part + np.uint64(1)) * _powers(_BASE, span)[: len(part)], out=sums[1:])
    return mix((sums[end - lo] - sums[start - lo]) * _powers(_INVERSE, span)[start - lo] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of the texts ``lo`` to ``hi`` of a column; ``doc`` counts from ``lo``."""

    lo: int
    hi: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def n_docs(self) -> int:
        return self.hi - self.lo

    def hashes(self, fold: np.ndarray = SAME, length: int | None = None) -> np.ndarray:
        """A hash for each word, over its bytes as ``fold`` maps them, or its first ``length`` bytes."""
        out, data, i = np.zeros(len(self.start), np.uint64), fold[self.data] if fold is not SAME else self.data, 0
        stop = self.end if length is None else np.minimum(self.end, self.start + length)
        while i < len(out):  # in pieces, so that one huge document needs little memory
            j = max(i + 1, int(np.searchsorted(self.end, self.start[i] + SLICE_BYTES, "right")))
            out[i:j] = run_hashes(data, self.start[i:j], stop[i:j])
            i = j
        return out


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as one array, null as the empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.cast(pa.large_string()).fill_null("")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and ends in them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and len(data) else np.zeros(0, np.uint8), offsets


def slices(texts: pa.Array, separators: np.ndarray = SPACE) -> Iterator[Words]:
    """The words of a column made by ``texts_of``, some megabytes of text at a time."""
    data, offsets = text_bytes(texts)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, "right")) - 1
        hi = min(max(hi, lo + 1), lo + SLICE_ROWS, len(texts))
        part, bounds = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = ~separators[part]
        cuts = bounds[:-1][bounds[:-1] < len(part)]
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        begins[cuts] = inside[cuts]
        ends = inside[:-1] & ~inside[1:]
        ends[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        first = np.searchsorted(start, bounds)
        yield Words(lo, hi, part, start, end, np.repeat(np.arange(hi - lo), np.diff(first)), first)
        lo = hi


def ngram_hashes(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n`` words from each position on, and the positions where one text has them all."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i : i + count]
    at = np.flatnonzero(doc[:count] == doc[n - 1 :])
    return mix(out[at]), at


class Lookup:
    """Finds the few members of a small sorted set of hashes among many hashes."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.shift = np.uint64(64 - max(12, 6 + len(self.keys).bit_length()))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self.keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of members in ``hashes``, and their indices in ``keys``."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.seen[hashes >> self.shift])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        hit = self.keys[key] == hashes[at]
        return at[hit], key[hit]
