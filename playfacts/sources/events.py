"""The raw event log: explicit schema, validated reading, de-duplication and
quarantine of rows that break the log's rules."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playfacts.functions.kinds import KNOWN_NAMES, TOURNAMENT_NAMES, canonical_name

# The event log's columns, in order, with their types.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("timestamp_utc", T.TimestampNTZType()),
        T.StructField("date_utc", T.DateType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("balance_before", T.LongType()),
        T.StructField("tournament_id", T.LongType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("entry_fee", T.LongType()),
        T.StructField("coins_spent", T.LongType()),
        T.StructField("players_capacity", T.LongType()),
        T.StructField("play_duration", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("reward", T.LongType()),
        T.StructField("coins_claimed", T.LongType()),
        T.StructField("price_usd", T.DecimalType(12, 2)),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# The game columns that an uploaded CSV export carries (no loader columns).
GAME_COLUMNS = [c for c in EVENT_COLUMNS if c not in ("event_id", "ingested_at")]


#: Files whose footers are read at the same time.
FILES_AT_ONCE = 32

#: Rows that one task compares with each other to find copies.
DEDUP_ROWS = 250_000


class SchemaMismatch(ValueError):
    """The source lacks an expected column or stores it with another type."""


def check_schema(actual: T.StructType, expected: T.StructType = EVENT_SCHEMA) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def check_files(spark: SparkSession, files: list[str]) -> None:
    """Check the schema of each file by itself; one small task a file reads its footer.

    Columns that the folders name, as in ``date_utc=2026-04-01``, aren't looked for in the file.
    """
    def check(file: str) -> None:
        named = {part.split("=")[0] for part in file.split("/") if "=" in part}
        expected = T.StructType([f for f in EVENT_SCHEMA.fields if f.name not in named])
        try:
            check_schema(spark.read.parquet(file).schema, expected)
        except SchemaMismatch as problem:
            raise SchemaMismatch(f"{file}: {problem}") from None

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        list(pool.map(check, files))


def conform(df: DataFrame, expected: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Check ``df`` against the schema and keep exactly its columns, in order."""
    check_schema(df.schema, expected)
    return df.select(*[f.name for f in expected.fields])


def read_events(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Read the event log stored as Parquet at ``path`` with the explicit schema.

    The schema of every file (footer metadata only) is compared with
    ``EVENT_SCHEMA`` first: a missing column or a different type raises
    :class:`SchemaMismatch` before any row is read.  Extra columns are ignored.
    The scan then runs with the explicit schema, so no schema inference happens
    and column pruning and filter pushdown reach the Parquet reader.

    With ``spread``, a log stored in fewer splits than the cluster has cores (a
    few large row groups) is round-robined over all cores after the scan; a
    wide scan is left as it is.  The aggregations here are light per row, so
    the default keeps the scan as stored.
    """
    check_schema(spark.read.parquet(path).schema)
    ev = spark.read.schema(EVENT_SCHEMA).parquet(path)
    files = ev.inputFiles()
    if len(files) > 1:  # the schema of a single file has just been checked
        check_files(spark, files)
    return spread_scan(ev) if spread else ev


def spread_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer tasks than the cluster has cores.

    Row-group splits bound a scan's parallelism; when a source has fewer splits
    than cores, the rows are spread evenly (round robin, so no key can make a
    partition hot) before the CPU-bound stages.  Filters and column pruning
    still reach the scan below the exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_events_validated(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the log, unchanged, with exactly the 18 schema columns."""
    return read_events(spark, path).select(*EVENT_COLUMNS)


def dedup_tasks(ev: DataFrame) -> int:
    """How many tasks should look for copies in ``ev``."""
    return max(ev.sparkSession.sparkContext.defaultParallelism, ceil(ev.count() / DEDUP_ROWS))


def dedup_events(ev: DataFrame) -> DataFrame:
    """One row per ``event_id``: drop re-delivered copies.

    Copies are equal in every column, so whole rows are compared.  They are dealt out by
    ``event_id`` first, to more tasks the longer the log is: a task holds its rows in memory,
    and few copies lie together in the log for it to drop them any earlier.
    """
    return ev.repartition(dedup_tasks(ev), "event_id").distinct()


def quarantine_reason() -> F.Column:
    """The first rule a row breaks, or NULL for a clean row."""
    name = F.col("event_name")
    exact = name.isin(list(KNOWN_NAMES))
    misspelt = ~exact & canonical_name(name).isNotNull()
    return (
        F.when(F.col("player_id").isNull(), F.lit("null_player"))
        .when(F.col("date_utc").isNull(), F.lit("null_date"))
        .when(F.col("date_utc") != F.to_date(F.col("timestamp_utc")), F.lit("date_mismatch"))
        .when(misspelt, F.lit("misspelt_name"))
        .when(name.isin(list(TOURNAMENT_NAMES)) & F.col("room_id").isNull(), F.lit("null_room"))
    )


QUARANTINE_COLUMNS = ["event_id", "event_name", "player_id", "date_utc", "timestamp_utc", "reason"]


def split_quarantine(ev: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their reason) -- one pass each, no shuffle."""
    tagged = ev.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return clean, bad
