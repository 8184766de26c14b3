"""Quality rules kept as a ledger of bits.

Every rule is evaluated once for each document.  The ledger stores the measurements and a
mask with one bit for each failed rule.  A policy is a named set of rules: applying one, or
asking what a rule alone would drop, is bit arithmetic on the ledger and reads no text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A rule's bit is its place in this list; add new rules at the end.  Conditions say when a document fails.
RULES = {
    "too few words": "n_words < 50",
    "repeated phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": "n_dup_lines * 2 > n_lines",
    "capitals": "10 * n_capitals > 3 * word_chars",
    "exclamations": "5 * n_exclamations > n_words",
    "word length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
BASE = ("too few words", "repeated phrases")
#: Policies by version; a document is kept if it passes all rules of the policy.
POLICIES = {
    "base": BASE,
    "2026-1": (*BASE, "symbols", "repeated lines", "capitals", "exclamations", "word length"),
}

_BLANKS = " \t\n\x0b\f\r"
_INDEX_BITS = 20


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(w: Column) -> Column:
    """Words inside phrases of three words that occur twice or more in the array ``w``.

    Phrases are sorted by hash, each with its position in the low bits, so that equal ones meet.
    Arrays too long for these bits are sorted as pairs.
    """
    phrases = F.when(F.size(w) > 2, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
    hashed = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    low = (1 << _INDEX_BITS) - 1

    def covered(order: Column, phrase, place) -> Column:
        same = lambda x, k: F.coalesce(phrase(x) == phrase(F.get(order, k)), F.lit(False))
        again = F.transform(order, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), place(x)))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
        add = lambda seen, at: F.struct((seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last"))
        return F.aggregate(F.array_sort(F.array_compact(again)), start, add, lambda seen: seen["n"])

    packed = F.sort_array(F.transform(phrases, lambda i: hashed(i).bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    pairs = F.sort_array(F.transform(phrases, lambda i: F.struct(hashed(i).alias("h"), i.cast("long").alias("i"))))
    short = _once(packed, lambda s: covered(s, lambda x: F.shiftright(x, _INDEX_BITS), lambda x: x.bitwiseAND(F.lit(low))))
    long = _once(pairs, lambda s: covered(s, lambda x: x["h"], lambda x: x["i"]))
    return F.when(F.size(w) <= low, short).otherwise(long)


def measurements(text: Column) -> Column:
    """The counts that the rules use, as a struct of longs; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    count = lambda pattern: F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))
    of_lines = _once(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    of_words = _once(words, lambda w: F.struct(F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"), _repeat_words(w).alias("repeat")))
    parts = {"w": of_words, "l": of_lines}
    return _once(F.struct(*(v.alias(k) for k, v in parts.items())), lambda m: F.struct(*(v.cast("long").alias(k) for k, v in {
        "n_words": m["w"]["n"], "word_chars": m["w"]["chars"], "n_repeat_words": m["w"]["repeat"],
        "n_lines": m["l"]["n"], "n_dup_lines": m["l"]["dup"], "n_symbols": count("[#*$%&|<>]+"),
        "n_capitals": count(r"\p{Lu}+"), "n_exclamations": count("!+"),
    }.items())))


def mask(rules) -> int:
    """The bits of the named rules."""
    return reduce(int.__or__, (1 << list(RULES).index(r) for r in rules), 0)


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, a bit for each failed rule, for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  An empty or null text
    fails as having too few words, and no rule that compares with its words.
    """
    measured = docs.select("doc_id", measurements(F.col("text")).alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes every rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would be kept without it.

    The ledger is first counted by mask, so what follows has a row for each combination of failures.
    """
    masks = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("failed")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]))
    each = masks.select("failed", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.expr("failed & bit <> 0"), F.col("count"))), F.lit(0)).alias("fail"),
        F.coalesce(F.sum(F.when(F.expr("failed = bit"), F.col("count"))), F.lit(0)).alias("fail_only_this"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measurements of each document, whether it fails the base rules, and whether the latest policy keeps it."""
    rows = ledger(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~passes("base")).alias("base_failed"), passes("2026-1").alias("kept"), "failed")
