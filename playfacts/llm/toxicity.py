"""Toxicity scores from weak supervision.

Many voters look at a text: one for each word or stem that labelled toxic texts favour, a general
word list for each kind of abuse, patterns of address and typography, and the labels
themselves, which are one more fallible voter.  A generative model estimates, without
trusting any of them, how often each voter fires on toxic and on other texts, and how far
voters repeat each other; repeated evidence counts less.  Its posterior labels train a
linear classifier over words, stems and patterns, which scores every text.

Case and punctuation don't matter to words.  All voters read whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playfacts.llm import words
from playfacts.plans.storage import materialize

#: Labelled texts to learn from, at most; the driver holds a few hundred bytes of each.
#: Which ones are used depends on their ids alone.
MAX_LABELLED = 20_000
#: Words and stems that vote, and those that the classifier weighs.
VOTING_WORDS, MODEL_WORDS = 96, 384
#: Inflected words are known by their first bytes.
STEM_BYTES = (4, 5, 6, 7, 8)
#: Voting words in a text, and their share of it, that the classifier tells apart.
COUNTS, SHARES = np.array([1, 2, 3, 5]), np.array([0.005, 0.01, 0.015, 0.02, 0.03])
#: Share of the labels that the generative model takes to be wrong.
LABEL_ERRORS = 0.02
#: A text is called toxic from this score on.
THRESHOLD = 0.3

#: General word lists, each a voter.
LEXICONS = {
    "insults": "idiot idiots moron morons stupid dumb fool loser losers clown imbecile dimwit pathetic worthless scum trash garbage filth",
    "disgust": "disgusting vile repulsive nauseating revolting sickening gross",
    "threats": "kill die hurt destroy beat strangle stab shoot punish",
    "profanity": "damn hell crap bastard bitch shit fuck fucking asshole",
    "foreign insults": "idiota imbécil estúpido basura dummkopf trottel abschaum dreck crétin imbécile ordure débile",
}
SECOND_PERSON = "you your yours u ur du dein tu tes vous eres"

_hash = lambda text: next(words.slices(words.texts_of(pa.array([text])), words.PUNCTUATION)).hashes(words.LOWER)
_PATTERNS = ("shouting", "exclaiming", "second person")


def patterns(part: words.Words) -> np.ndarray:
    """Whether each text shouts in capitals, exclaims in runs, or addresses the reader."""
    capital = (part.data >= 65) & (part.data <= 90)
    total = np.concatenate([[0], np.cumsum(capital)])
    shout = (total[part.end] - total[part.start] == part.end - part.start) & (part.end - part.start > 2)
    size = np.maximum(np.diff(part.first), 1)
    marks = np.flatnonzero((part.data[:-1] == 33) & (part.data[1:] == 33))
    mark_doc = part.doc[np.clip(np.searchsorted(part.start, marks, "right") - 1, 0, None)] if len(part.doc) else marks[:0]
    address = np.isin(part.hashes(words.LOWER), _hash(SECOND_PERSON))
    count = lambda doc: np.bincount(doc, minlength=part.n_docs)
    return np.stack([count(part.doc[shout]) * 10 > size, count(mark_doc) > 0, count(part.doc[address]) * 50 > size], axis=1)


def elements(part: words.Words) -> Iterator[np.ndarray]:
    """Hashes of each word, then of the word beginnings that stand for its stem."""
    yield part.hashes(words.LOWER)
    for length in STEM_BYTES:
        yield part.hashes(words.LOWER, length) + np.uint64(length)


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a batch have each word or stem."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for part in words.slices(words.texts_of(batch.column("text")), words.PUNCTUATION):
            for hashes in elements(part):
                order = np.lexsort((part.doc, hashes))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(part.doc[order]) != 0)
                at = order[new]
                keys, index, count = np.unique(hashes[at], return_inverse=True, return_counts=True)
                bad = np.bincount(index, toxic[part.lo + part.doc[at]], minlength=len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(bad), pa.array(count - bad)], ["element", "a", "b"])


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row is positive, from voters in columns that fire or abstain.

    Expectation-maximisation over a two-class model in which each voter has its own rate of
    firing in either class.  After each round the voters' remaining correlation within the
    classes is measured, and a voter's evidence is divided among those that repeat it.
    ``labels`` start as the truth and then count as a voter that errs in ``LABEL_ERRORS``.
    """
    votes, truth = votes.astype(np.float32), np.where(labels > 0, 1 - LABEL_ERRORS, LABEL_ERRORS).astype(np.float32)
    given = np.log(truth / (1 - truth))
    for _ in range(rounds):
        weight = np.stack([truth, 1 - truth])
        fires = (weight @ votes + 0.1) / (weight.sum(axis=1, keepdims=True) + 1)
        rest = votes - (truth[:, None] * fires[0] + (1 - truth)[:, None] * fires[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        repeats = np.abs(rest.T @ rest / len(rest) / spread / spread[:, None])
        share = 1 / np.where(repeats > 0.1, repeats, 0).sum(axis=1).clip(1)
        odds = given + np.log(truth.mean() / (1 - truth.mean())) + votes @ (np.log(fires[0] / fires[1]) * share)
        now = 1 / (1 + np.exp(-np.clip(odds, -12, 12)))
        done = np.abs(now - truth).max() < 1e-4
        truth = now
        if done:
            break
    return truth


def linear_classifier(features: np.ndarray, target: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the intercept last (accelerated gradient descent)."""
    x = np.hstack([features, np.ones((len(features), 1), bool)]).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    rate = np.float32(4 / max(np.linalg.norm(x[:2000], 2) ** 2 / min(len(x), 2000), 1e-9))
    for step in range(steps):
        miss = (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - target).astype(np.float32)
        slope = miss @ x / np.float32(len(x)) + np.float32(penalty) * np.append(ahead[:-1], np.float32(0))
        now = ahead - rate * slope
        weights, ahead = now, now + np.float32(step / (step + 3)) * (now - weights)
    return weights


@dataclass
class Toxicity:
    """A fitted model over words and stems, how often those that vote occur, and patterns."""

    known: words.Lookup
    votes: np.ndarray  # the members of ``known`` that vote
    weights: np.ndarray  # the intercept last

    def features(self, part: words.Words) -> np.ndarray:
        out, hit = np.zeros((part.n_docs, len(self.known.keys)), bool), np.zeros(len(part.start), bool)
        voting = np.isin(np.arange(len(self.known.keys)), self.votes)
        for hashes in elements(part):
            at, element = self.known.find(hashes)
            out[part.doc[at], element] = True
            hit[at[voting[element]]] = True
        count, size = np.bincount(part.doc[hit], minlength=part.n_docs)[:, None], np.diff(part.first)[:, None]
        return np.hstack([out, count >= COUNTS, (count > 1) & (count >= SHARES * size), patterns(part)])

    def score(self, part: words.Words) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(part) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _found(batches: Iterator[pa.RecordBatch], model: Toxicity) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(words.texts_of(batch.column("text")), words.PUNCTUATION):
            rows = pa.array([x.tobytes() for x in model.features(part)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(part.lo, part.n_docs), rows], ["toxic", "features"])


def fit(docs: DataFrame, labels: DataFrame) -> Toxicity:
    """Learn from ``doc_id, text`` of ``docs`` and ``doc_id, toxic`` of ``labels``.

    Labels that are null or neither 0 nor 1 are ignored; if a document has both, 1 counts.
    Toxic texts can't be told from others unless ``docs`` has labelled ones of both kinds;
    otherwise every text later scores nearly 0, so that none is taken to be toxic.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    # The labels may belong to a larger corpus, so only those of these documents count towards the limit.
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    some = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    n, m = some.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    lexicons = {k: _hash(v) for k, v in LEXICONS.items()}
    model = Toxicity(words.Lookup(np.concatenate([*lexicons.values()])), np.zeros(0, np.int64), np.zeros(0))
    if not n or not m:
        model.weights = np.zeros(len(model.known.keys) + len(COUNTS) + len(SHARES) + len(_PATTERNS) + 1)
        model.weights[-1] = -np.inf
        return model
    # How surely an element is commoner in toxic texts than in others, in standard errors of the log odds.
    ratio = F.expr(f"(a + 0.5) / {n + 1} / ((b + 0.5) / {m + 1})")
    surely = F.log("ratio") / F.sqrt(F.expr("1 / (a + 0.5) + 1 / (b + 0.5)"))
    tallies = some.select("text", "toxic").mapInArrow(_tallies, "element long, a long, b long").groupBy("element").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    tallies = materialize(tallies.where("a + b > 2").withColumn("ratio", ratio).withColumn("surely", surely))
    take = lambda rows: np.array([r.element for r in rows.collect()], np.int64).view(np.uint64)
    voting = take(tallies.where("ratio > 5 and surely > 3").orderBy(F.desc("surely"), "element").limit(VOTING_WORDS))
    used = take(tallies.orderBy(F.desc(F.abs("surely")), "element").limit(MODEL_WORDS))
    model.known = words.Lookup(np.concatenate([voting, used, *lexicons.values()]))
    model.votes = np.searchsorted(model.known.keys, voting)
    rows = some.select("toxic", "text").mapInArrow(lambda b: _found(b, model), "toxic int, features binary").toArrow()
    x = np.stack([np.frombuffer(f, bool) for f in rows["features"].to_pylist()])
    listed = [x[:, np.searchsorted(model.known.keys, hashes)].any(axis=1) for hashes in lexicons.values()]
    votes = np.column_stack([x[:, model.votes], *listed, x[:, len(model.known.keys) :]])
    model.weights = linear_classifier(x, label_model(votes, rows["toxic"].to_numpy()))
    return model


def _score(batches: Iterator[pa.RecordBatch], model: Toxicity) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.score(part) for part in words.slices(words.texts_of(batch.column("text")), words.PUNCTUATION)]
        yield batch.drop_columns(["text"]).append_column("score", pa.array(np.concatenate([np.zeros(0), *scores])))


def score_documents(docs: DataFrame, model: Toxicity) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, also with an empty or null text."""
    return docs.select("doc_id", "text").mapInArrow(lambda b: _score(b, model), "doc_id long, score double")


def _drop_toxic(batches: Iterator[pa.RecordBatch], model: Toxicity) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.score(part) for part in words.slices(words.texts_of(batch.column("text")), words.PUNCTUATION)]
        yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < THRESHOLD))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below ``THRESHOLD``, with all their columns."""
    model = fit(docs, labels)
    return docs.mapInArrow(lambda b: _drop_toxic(b, model), docs.schema)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document, from labels of three quarters of the ids; the rest is held out."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs, labels.where(~held_out))
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
