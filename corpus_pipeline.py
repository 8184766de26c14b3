"""A corpus pipeline from raw documents to an ordered training set.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is stored
as Parquet before the next stage reads it.  All but the last keep the columns of ``docs``:

1. documents that score as toxic go;
2. one document of each group of near duplicates stays, the one with the least id
   (different texts under one id are documents of their own, and come after the others);
3. passages that recur across documents stay where they occur first;
4. documents that quote benchmark items go;
5. the sources are mixed to target weights, in the order of training.

Rows without an id can't be told apart, so the stages that compare documents keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playfacts.llm import curriculum, decontamination, near_duplicates, repeated_passages, toxicity
from playfacts.plans.storage import fresh_location, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def _with_document_key(named: DataFrame, name: str) -> DataFrame:
    """``named`` with a key called ``name``: the id, or a number above usual ids for each text of an id that has several."""
    content = F.xxhash64("text")
    several = named.groupBy("doc_id").agg(F.min(content).alias("a"), F.max(content).alias("b")).where("a <> b")
    if several.isEmpty():
        return named.withColumn(name, F.col("doc_id"))
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    unclear = several.select("doc_id", F.lit(True).alias(name))
    key = F.when(F.col(name), own).otherwise(F.col("doc_id"))
    return materialize(named.join(unclear, "doc_id", "left").select(*named.columns, key.alias(name)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    key = repeated_passages.unused_name(docs, "document_key")
    named, unnamed = _with_document_key(docs.where("doc_id is not null"), key), docs.where("doc_id is null")
    classes = near_duplicates.near_duplicates(named.select(F.col(key).alias("doc_id"), "text"))
    copies = classes.where("doc_id <> class_id").select(F.col("doc_id").alias(key))
    return named.join(copies, key, "left_anti").dropDuplicates([key]).select(*docs.columns).union(unnamed)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return repeated_passages.cut_repeats(docs)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    quotes = decontamination.benchmark_quotes(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(quotes.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return curriculum.training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark quotes", drop_benchmark_quotes),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the ordered training set."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        out = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, source_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs.orderBy("training_time", "doc_id")  # files are read back in any order
