"""Every corpus operator on empty tables, and on rows with nulls and repeated ids."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playfacts.llm import (
    curriculum,
    decontamination,
    languages,
    near_duplicates,
    ngram_model,
    quality_rules,
    repeated_passages,
    token_counts,
    toxicity,
    warc_fixity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, component long, row string, size long, taken int"
LONG = " ".join(f"w{i}" for i in range(90))
#: (id, text, lang, source): no id, one id twice with equal and with other texts, no text, no source.
ROWS = [(None, LONG, "en", "a"), (None, None, None, None), (1, LONG, "en", "a"), (1, LONG, "en", "a"), (2, LONG, None, None),
        (3, "", "de", "b"), (3, LONG + " more", "de", "b"), (4, None, "en", None), (5, "   …", "en", "a")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), 0.5, 1, "x", 2, 3) for i, t, lang, source in ROWS], SCHEMA)


def _labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))


def _benchmark(docs):
    return docs.select(F.col("doc_id").alias("item_id"), "text", "score")


def _pages(docs):
    return docs.select(F.col("doc_id").alias("page_id"), "source", F.col("source").alias("url"), F.col("text").alias("html"))


def _audit(docs):
    records = warc_fixity.placed_hashes(warc_fixity.archive_records(_pages(docs)))
    return warc_fixity.audit(records, records)


#: What each operator returns, and how many rows it has for ``ROWS``.
OPERATORS = {
    "near duplicates": (near_duplicates.near_duplicates, 5),
    "repeated passages": (repeated_passages.repeated_passages, 2),
    "cut repeats": (repeated_passages.cut_repeats, None),
    "benchmark quotes": (lambda d: decontamination.benchmark_quotes(d, _benchmark(d)), 9),
    "toxicity": (lambda d: toxicity.score_documents(d, toxicity.fit(d, _labels(d))), len(ROWS)),
    "languages": (lambda d: languages.label_spans(d, languages.fit(d)), len(ROWS)),
    "quality rules": (quality_rules.ledger, len(ROWS)),
    "source mix": (lambda d: curriculum.mix(d, curriculum.word_count("text")), len(ROWS)),
    "training order": (curriculum.training_order, None),
    "language model": (lambda d: ngram_model.score_texts(d.withColumn("training", F.lit(True))), len(ROWS)),
    "token counts": (lambda d: token_counts.count_tokens(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), len(ROWS)),
    "fixity audit": (_audit, 0),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_on_odd_and_empty_tables(odd_docs, name):
    operator, rows = OPERATORS[name]
    found = len(operator(odd_docs).collect())
    assert rows is None or found == rows
    assert operator(odd_docs.where("false")).collect() == []


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_filtering_stages_keep_columns_and_unnamed_rows(spark, sf001, odd_docs, name, stage):
    kept = stage(spark, odd_docs, sf001)
    assert kept.columns == odd_docs.columns
    assert kept.where("doc_id is null").count() == 2


def test_stages_keep_input_columns_with_names_that_they_use(spark, sf001):
    rows = [(i, LONG if i < 3 else f"other text {i}", "a", i, i * 2, i % 2 == 0) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, document_key long, copies long, was_cut boolean")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for row in stage(spark, docs, sf001).collect():
            assert tuple(row)[2:] == rows[row.doc_id][2:]


def test_a_source_without_words_is_mixed(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y"), (3, " ", "y")], "doc_id long, text string, source string")
    mixed = {r.row.doc_id: r.taken for r in curriculum.mix(docs, curriculum.word_count("text")).collect()}
    assert mixed[2] == mixed[3] == 0 < mixed[1]
    assert {r.doc_id for r in curriculum.training_order(docs).collect()} == {1}


def test_pipeline_returns_the_order_of_training(spark, sf001):
    times = [r.training_time for r in corpus_pipeline.run(spark, sf001).select("training_time").collect()]
    assert len(times) > 100 and times == sorted(times)
