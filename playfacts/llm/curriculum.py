"""Mixing sources to target weights, with shares that change during training.

Each source gives a target number of words.  Its documents are taken in a fixed random
order, again from the start when the target exceeds what the source has, until the target
is met to the word.  A source's weight changes linearly over training; the integral of that
schedule says how much of the target is due by any time, and its inverse says when each
document is due.  Documents are then sorted by that time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playfacts.plans.storage import materialize

#: Weights of the sources in order of name, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Relative weight of a source at the start and the end of training, repeating likewise.
SCHEDULES = ((1.0, 3.0), (3.0, 1.0), (1.0, 1.0))
#: Words to take, as a multiple of all words, and of one source's words at most.
EPOCHS, REPEATS = 1.5, 2

#: Documents of one source are summed up in this many ranges first, so that no task sorts a whole source.
_RANGES = 4096


def word_count(text: str) -> Column:
    """Words of a text column: runs without ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source from ``source, source_size``.

    Sources share ``EPOCHS`` times all words by weight.  One that would exceed ``REPEATS``
    times its own words stops there, and the others share the rest.  The sources that stop are
    those with the least room for their weight, so one pass in that order finds them.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("nth") % len(values) + 1)
    everything = Window.partitionBy()
    rows = (sizes.withColumn("nth", nth).withColumn("weight", pick(WEIGHTS))
            .withColumns({"start": pick([a for a, _ in SCHEDULES]), "stop": pick([b for _, b in SCHEDULES])})
            .withColumn("room", REPEATS * F.col("source_size")).withColumn("total", EPOCHS * F.sum("source_size").over(everything)))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "nth")
    level = (F.col("total") - F.sum("room").over(by_room) + F.col("room")) / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("room") / F.col("weight") <= F.col("level")
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).over(everything)
    share = rest * F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return (rows.withColumn("level", level).withColumn("full", full)
            .withColumn("target", F.when(F.col("full"), F.col("room")).otherwise(share).cast("double"))
            .select("source", "source_size", "target", "start", "stop"))


def mix(docs: DataFrame, size: Column) -> DataFrame:
    """``docs`` as the struct ``row``, with what the mix takes of each.

    Adds ``size`` (the given word count), ``source_size``, ``target`` (words to take from the
    source), ``taken`` (words taken, repeats counted) and ``times``: for each pass over the
    source that takes the document, the words it takes and the training time from 0 to 1.
    ``docs`` needs ``doc_id`` and ``source``; a null source is a source.  Every row of
    ``docs`` comes back, also with a null or repeated id, and with ``taken`` 0 if it is empty.
    """
    order = F.xxhash64("row.doc_id", F.lit("mix"))
    rows = docs.select(F.struct("*").alias("row"), size.alias("size")).withColumn("order", order)
    rows = rows.withColumns({"source": F.col("row.source"), "range": F.shiftright("order", 64 - _RANGES.bit_length() + 1)})
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    ranges = (ranges.withColumn("before", before).alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
              .select("r.source", "range", "before", "source_size", "target", "start", "stop"))
    within = Window.partitionBy("source", "range").orderBy("order", "row.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("ahead", F.sum("size").over(within) - F.col("size")).alias("d")
    rows = rows.join(ranges.alias("r"), F.expr("d.source <=> r.source and d.range = r.range")).select("row", "size", "source_size", "target", "start", "stop", (F.col("before") + F.col("ahead")).alias("begin"))
    wanted = F.round("target").cast("long")
    times = []
    for turn in range(REPEATS):
        begin = F.col("begin") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least("size", wanted - begin))
        due = F.least(F.lit(1.0), F.try_divide(begin + words / 2, wanted))  # null where the source has no words
        first, last = F.col("start"), F.col("stop")
        time = F.when(first == last, due).otherwise((F.sqrt(first * first + (last * last - first * first) * due) - first) / (last - first))
        times.append(F.struct(words.cast("long").alias("words"), time.alias("time")))
    return (rows.withColumn("times", F.filter(F.array(*times), lambda t: t["words"] > 0))
            .withColumn("taken", F.aggregate("times", F.lit(0).cast("long"), lambda n, t: n + t["words"]))
            .select("row", "size", "source_size", "target", "taken", "times"))


def training_order(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, sorted by the time when training is to read them.

    A document taken twice comes twice.  ``used_words`` and ``training_time`` are added; at the
    end of a source's target a document may be used in part.
    """
    taken = mix(docs, word_count("text")).select("row", F.explode("times").alias("t"))
    keep = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("used_words", "training_time")]
    return taken.select(*keep, F.col("t.words").alias("used_words"), F.col("t.time").alias("training_time")).orderBy("training_time", "doc_id")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, and when it is first read."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    sized = materialize(docs.select("doc_id", "source", word_count("text").alias("words")))
    mixed = mix(sized, F.col("words")).select("row.doc_id", "size", "source_size", "target", "taken", F.array_min("times.time").alias("training_time"))
    return materialize(mixed).orderBy("training_time", "doc_id")
