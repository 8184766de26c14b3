"""Exact token counts of a byte-level BPE tokenizer, without tokenizing every word again.

Such a tokenizer first cuts a text into pieces by fixed rules on character classes, and
merges bytes only inside pieces.  Where a piece begins depends on a few neighbouring
characters, so all cuts of many texts are found at once.  Each distinct piece gets its
token count from the tokenizer, and a running sum over pieces gives the count of any text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playfacts.llm import words

#: Distinct pieces that a task remembers before it starts afresh.
REMEMBERED = 1_000_000
CONTEXT_TOKENS = 1024

LETTER, NUMBER, OTHER, BLANK = range(4)
#: Characters with the Unicode property White_Space.
_BLANKS = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[_BLANKS] = BLANK
    return out


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters of UTF-8 bytes, and the byte at which each begins."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    code = data[at].astype(np.int32)
    for lead, mask, size in ((0xC0, 0x1F, 2), (0xE0, 0x0F, 3), (0xF0, 0x07, 4)):
        some = np.flatnonzero((data[at] >= lead) & (data[at] < (lead | mask) + 1 if lead < 0xF0 else data[at] >= lead))
        value = code[some] & mask
        for k in range(1, size):
            value = value << 6 | data[at[some] + k] & 0x3F
        code[some] = value
    return code, at


def piece_starts(code: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character.

    A piece is a run of letters, of numbers or of other characters, with one plain space
    before it; or a run of white space without the last one before a word; or one of the
    endings 's 't 're 've 'm 'll 'd after a word.  ``text_start`` marks the first character of
    each text.
    """
    kind = character_classes()[code]
    before = np.concatenate([[BLANK], kind[:-1]])
    last = np.append(text_start[1:], True)
    after = np.append(kind[1:], BLANK)
    spaced = np.concatenate([[False], code[:-1] == 32]) & ~text_start
    word = (kind != BLANK) & ~spaced & (before != kind)
    blank = (kind == BLANK) & ((before != BLANK) | (after != BLANK) & ~last)
    start = word | blank | text_start
    quote = np.flatnonzero(start & (code == 39) & ~last)
    ahead = lambda k: np.where(quote + k < len(code), code[np.minimum(quote + k, len(code) - 1)], 0)
    inside = lambda k: (quote + k < len(code)) & ~text_start[np.minimum(quote + k, len(code) - 1)]
    one, two = ahead(1), ahead(2)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = inside(2) & ((np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | (one == ord("l")) & (two == ord("l")))
    start[quote[short | long] + 1] = False
    follow = np.concatenate([quote[short] + 2, quote[long] + 3])
    start[follow[follow < len(code)]] = True
    return start


class Counter:
    """Counts tokens of texts as the tokenizer does, remembering pieces."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def pieces(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Token count of each piece."""
        keys, first, index = np.unique(words.run_hashes(data, start, end), return_index=True, return_inverse=True)
        counts = [self.known.get(k) for k in keys.tolist()]
        new = [i for i, n in enumerate(counts) if n is None]
        if new:
            texts = [data[start[i] : end[i]].tobytes().decode() for i in first[new]]
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
            for i, found in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                counts[i] = self.known[int(keys[i])] = len(found.ids)
        return np.array(counts, np.int64)[index]

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Token count of each text of an array made by ``words.texts_of``."""
        total = np.zeros(len(texts), np.int64)
        for part in words.slices(texts):
            if not len(part.data):
                continue
            _, offsets = words.text_bytes(texts.slice(part.lo, part.n_docs))
            offsets = offsets - offsets[0]
            code, at = code_points(part.data)
            text_start = np.zeros(len(code), bool)
            text_start[np.searchsorted(at, offsets[:-1][np.diff(offsets) > 0])] = True
            begin = at[piece_starts(code, text_start)]
            sums = np.concatenate([[0], np.cumsum(self.pieces(part.data, begin, np.append(begin[1:], len(part.data))))])
            total[part.lo : part.hi] = np.diff(sums[np.searchsorted(begin, offsets)])
        return total

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """As ``texts``, where the tokenizer's special strings count as one token each."""
        total = self.texts(texts)
        for special in self.special:
            for i in np.flatnonzero(np.asarray(pa.compute.match_substring(texts, special))):
                parts = texts[int(i)].as_py().split(special)
                total[i] = self(words.texts_of(pa.array(parts))).sum() + len(parts) - 1
        return total


def _count(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    count = Counter(definition)
    for batch in batches:
        texts = words.texts_of(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.text_bytes(texts)[1])), pa.array(count(texts))], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``; a null text counts as empty.

    ``tokenizer`` is the path of a byte-level BPE definition in JSON, read here and sent to the
    tasks.  No tokens are added at the begin or end of a text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    kind = json.loads(definition)
    cut = kind["pre_tokenizer"] or {}
    if kind["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True):
        raise ValueError("only byte-level tokenizers without a normalizer and an added space are supported")
    return docs.select("doc_id", "text").mapInArrow(lambda b: _count(b, definition), "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of ``CONTEXT_TOKENS``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
