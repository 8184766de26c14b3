"""Language of each part of a text.

A word's letters name its script, and only languages written in that script are
candidates.  Each candidate scores the word by the frequencies of its three-byte pieces.
The best path over all words, by Viterbi's algorithm with a penalty for each change of
language, then labels spans: one odd word changes nothing, a quoted sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playfacts.llm import words

#: Log odds that a change of language must gain.
SWITCH = 12.0
#: What one word can say for or against a language at most.
WORD_LIMIT = 6.0
UNDETERMINED = "und"
#: First bytes of the UTF-8 characters of each script; Latin is what remains.
SCRIPTS = {
    "Greek": (0xCD, 0xCF), "Cyrillic": (0xD0, 0xD4), "Hebrew": (0xD6, 0xD7), "Arabic": (0xD8, 0xDD),
    "Indic": (0xE0, 0xE0), "Kana": (0xE3, 0xE3), "Han": (0xE4, 0xE9), "Hangul": (0xEA, 0xED),
}
#: A script that holds less than this share of a language's words is not one of its own.
SCRIPT_SHARE = 0.01

_PIECES = 1 << 16
_SCRIPT = np.zeros(256, np.int64)
for _n, (_a, _b) in enumerate(SCRIPTS.values(), 1):
    _SCRIPT[_a : _b + 1] = _n
_LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])


def pieces(part: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three-byte pieces of the texts with blanks between words, and where each word's begin and end."""
    bounds = np.searchsorted(part.start, part.start[part.first[:-1][np.diff(part.first) > 0]])
    text = np.where(words.PUNCTUATION[part.data], np.uint8(32), words.LOWER[part.data])
    # A blank before each text keeps neighbouring texts apart.
    text = np.concatenate([np.insert(text, part.start[bounds], 32), [32, 32]]).astype(np.uint64)
    shift = np.searchsorted(bounds, np.arange(len(part.start)), "right")
    codes = words.mix(text[:-2] << np.uint64(16) | text[1:-1] << np.uint64(8) | text[2:]) & np.uint64(_PIECES - 1)
    return codes.astype(np.int64), part.start + shift - 1, part.end + shift - 1


def scripts(part: words.Words) -> np.ndarray:
    """Script of each word: 0 for Latin, else the place in ``SCRIPTS``."""
    return np.maximum.reduceat(_SCRIPT[part.data], part.start) if len(part.start) else np.zeros(0, np.int64)


@dataclass
class Languages:
    names: list[str]
    scores: np.ndarray  # log frequency of each piece in each language
    written: np.ndarray  # whether a language uses a script

    def words(self, part: words.Words) -> np.ndarray:
        """Log probability of each language for each word by itself; all 0 for words without letters."""
        codes, start, end = pieces(part)
        out = np.empty((len(start), len(self.names)), np.float32)
        for i, table in enumerate(self.scores):
            total = np.concatenate([[0], np.cumsum(table[codes], dtype=np.float64)])
            out[:, i] = total[end] - total[start]
        known = self.written[:, scripts(part)].T
        out[~known & known.any(axis=1)[:, None]] = -np.inf
        out -= out.max(axis=1, keepdims=True)
        np.maximum(out, -WORD_LIMIT, out=out)
        letters = np.concatenate([[0], np.cumsum(_LETTER[part.data])])
        out[letters[part.end] == letters[part.start]] = 0
        return out


def best_path(score: np.ndarray, first: np.ndarray, penalty: float = SWITCH) -> np.ndarray:
    """Language index of each word on the best path through each text, all texts at once.

    ``score`` has a row for each word; text ``d`` has the rows ``first[d]`` to ``first[d + 1]``.
    """
    size = np.diff(first)
    texts = np.argsort(-size, kind="stable")
    begin, size = first[:-1][texts], size[texts]
    active = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")  # texts longer than each step
    stays, source, path = np.ones(score.shape, bool), np.zeros(len(score), np.int16), np.zeros(len(score), np.int16)
    best = np.zeros((len(texts), score.shape[1]))
    for step, n in enumerate(active):
        row, now = begin[:n] + step, best[:n]
        if step:
            top = now.argmax(axis=1)
            other = now[np.arange(n), top][:, None] - penalty
            stays[row], source[row] = now >= other, top
            np.maximum(now, other, out=now)
        now += score[row]
    at = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        row = begin[:n] + step
        path[row] = at[:n]
        at[:n] = np.where(stays[row, at[:n]], at[:n], source[row])
    return path


def _tally(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index = {name: i for i, name in enumerate(names)}
        lang = np.array([index[x] for x in batch.column("lang").to_pylist()], np.int64)
        total, used = np.zeros(len(names) * _PIECES, np.int64), np.zeros(len(names) * (len(SCRIPTS) + 1), np.int64)
        for part in words.slices(words.texts_of(batch.column("text")), words.PUNCTUATION):
            codes, start, end = pieces(part)
            own = np.zeros(len(codes) + 1, np.int64)
            np.add.at(own, start, lang[part.lo + part.doc] + 1)
            np.add.at(own, end, -lang[part.lo + part.doc] - 1)
            own = np.cumsum(own)[:-1]
            total += np.bincount((own[own > 0] - 1) * _PIECES + codes[own > 0], minlength=len(total))
            used += np.bincount(lang[part.lo + part.doc] * (len(SCRIPTS) + 1) + scripts(part), minlength=len(used))
        for kind, counts in (("piece", total), ("script", used)):
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(at)), pa.array(at), pa.array(counts[at])], ["kind", "at", "n"])


def fit(docs: DataFrame) -> Languages:
    """Learn from ``text`` and ``lang`` of all rows that have both.

    The result has a fixed size for each language, whatever the size of ``docs``.
    """
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    names = sorted(r.lang for r in docs.select("lang").distinct().collect())
    tallies = docs.mapInArrow(lambda b: _tally(b, names), "kind string, at long, n long").groupBy("kind", "at").agg(F.sum("n").alias("n")).toArrow()
    counts = {"piece": np.zeros((len(names), _PIECES)), "script": np.zeros((len(names), len(SCRIPTS) + 1))}
    kind, at, n = (tallies[c].to_numpy() for c in ("kind", "at", "n"))
    for name, table in counts.items():
        table.reshape(-1)[at[kind == name]] = n[kind == name]
    smooth = counts["piece"] + 0.1
    written = counts["script"] >= SCRIPT_SHARE * np.maximum(counts["script"].sum(axis=1, keepdims=True), 1)
    return Languages(names, np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32), written)


def _spans(batches: Iterator[pa.RecordBatch], model: Languages) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.names, UNDETERMINED], object)
    for batch in batches:
        texts, ids = words.texts_of(batch.column("text")), batch.column("doc_id")
        for part in words.slices(texts, words.PUNCTUATION):
            letters = np.concatenate([[0], np.cumsum(_LETTER[part.data])])
            length = letters[part.end] - letters[part.start]
            path = best_path(model.words(part), part.first) if model.names else np.zeros(len(part.start), np.int16)
            held = np.bincount(part.doc * (len(model.names) + 1) + path, length, minlength=part.n_docs * (len(model.names) + 1)).reshape(part.n_docs, -1)
            pick, total = held.argmax(axis=1), held.sum(axis=1)
            # Bytes beyond ASCII may be no letters.
            total *= pc.match_substring_regex(texts.slice(part.lo, part.n_docs), r"\p{L}").to_numpy(zero_copy_only=False)
            pick[total == 0] = len(model.names)
            new = np.ones(len(path), bool)
            new[1:] = (np.diff(path) != 0) | (np.diff(part.doc) != 0)
            begin = np.flatnonzero(new)
            spans = pa.StructArray.from_arrays([pa.array((begin - part.first[part.doc[begin]]).astype(np.int32)), pa.array(names[path[begin]], pa.string())], ["start", "lang"])
            count = np.bincount(part.doc[begin], minlength=part.n_docs)
            yield pa.RecordBatch.from_arrays([
                ids.slice(part.lo, part.n_docs), pa.array(names[pick], pa.string()),
                pa.array(np.where(total > 0, held.max(axis=1) / np.maximum(held.sum(axis=1), 1), 0.0)),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(count)]).astype(np.int32), spans),
            ], ["doc_id", "lang", "share", "spans"])


def label_spans(docs: DataFrame, model: Languages) -> DataFrame:
    """``doc_id, lang, share, spans`` for every row of ``docs``.

    ``lang`` holds most of the text's letters, and ``share`` says how many of them; a null text,
    or one without letters, has ``und`` and 0.  A span starts at a word, counted from 0, and
    reaches to the next one.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda b: _spans(b, model), "doc_id long, lang string, share double, spans array<struct<start: int, lang: string>>")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the ids; the rest is held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labelled = label_spans(docs, fit(docs.where(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), F.col("share").alias("score"), "spans")
