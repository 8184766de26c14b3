"""Compare stored fact tables with a full build, and mend what differs.

Scheduled runs can miss late events, so a stored table drifts from what the whole
log says.  ``differences`` finds the rows, ``repair_by_day`` and ``repair_rooms``
replace only what they name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playfacts.functions.joins import join_on
from playfacts.operators.games import games_fact
from playfacts.operators.players import daily_player_fact
from playfacts.operators.rooms import rooms_fact
from playfacts.plans.refresh import date_filter
from playfacts.plans.sinks import merge_upsert, overwrite_partitions, read_table, write_clustered, write_keyed
from playfacts.plans.storage import materialize
from playfacts.schemas import GAMES_LAYOUT, GAMES_SCHEMA, PLAYER_DAYS_LAYOUT, PLAYER_DAYS_SCHEMA, ROOMS_SCHEMA

#: Relative difference up to which two doubles count as equal, since sums depend on their order.
TOLERANCE = 1e-9


def _digest(columns) -> Column:
    """64 bits that stand for the values of ``columns``; the hash passes over NULLs, so it also takes where they are."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def differences(full: DataFrame, stored: DataFrame, key, date: str | Column = "date_utc") -> DataFrame:
    """One row per ``key`` of either table: ``key``, the row's ``date`` in ``full`` as ``day``, and ``state``.

    ``state`` is ``same``, ``missing`` from ``stored``, ``changed`` there, or ``extra`` if only ``stored`` has the key;
    ``repeated`` tells whether ``stored`` has it more than once.  NULL keys are equal.  Only keys, doubles
    and a digest of all other values are shuffled, not whole rows.
    """
    doubles = [f.name for f in full.schema.fields if isinstance(f.dataType, T.DoubleType)]
    others = [c for c in full.columns if c not in doubles and c not in key]
    date = F.col(date) if isinstance(date, str) else date

    def narrow(df: DataFrame, is_full: bool) -> DataFrame:
        day = date if is_full else F.lit(None).cast("date")
        return df.select(*key, *doubles, _digest(others).alias("_digest"), day.alias("_day"), F.lit(is_full).alias("_full"))

    low_high = [e.alias(f"_{how}_{c}") for c in doubles for how, e in (("low", F.min(c)), ("high", F.max(c)), ("known", F.count(c)))]
    grouped = narrow(full, True).unionAll(narrow(stored, False)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_full").alias("_built"), F.max("_day").alias("day"),
        (F.min("_digest") == F.max("_digest")).alias("_same"), *low_high)
    same = F.col("_same")
    for c in doubles:
        low, high, known = (F.col(f"_{how}_{c}") for how in ("low", "high", "known"))
        close = (low == high) | (high - low <= TOLERANCE * F.greatest(F.abs(low), F.abs(high)))
        same = same & ((known == 0) | ((known == F.col("_rows")) & close))
    state = (F.when(F.col("_built") == 0, "extra").when(F.col("_rows") == F.col("_built"), "missing")
             .when(same, "same").otherwise("changed"))
    return grouped.select(*key, "day", state.alias("state"), (F.col("_rows") - F.col("_built") > 1).alias("repeated"))


def by_date(compared: DataFrame, table: str) -> DataFrame:
    """Per date: rows of the full build, missing and changed rows, and ``unexplained`` keys, which the log doesn't have once."""
    state = F.col("state")
    return compared.groupBy(F.col("day").alias("date_utc")).agg(
        F.count_if(state != "extra").alias("full_rows"), F.count_if(state == "missing").alias("missing_rows"),
        F.count_if(state == "changed").alias("changed_rows"), F.count_if((state == "extra") | F.col("repeated")).alias("unexplained"),
    ).select(F.lit(table).alias("table_name"), "*")


def wrong_dates(counts: DataFrame) -> DataFrame:
    """The dates in ``counts`` with missing or changed rows."""
    return counts.where("missing_rows + changed_rows > 0").drop("unexplained")


def _has_unexplained(counts: DataFrame) -> bool:
    return bool(counts.where("unexplained > 0").limit(1).count())


def repair_by_day(full: DataFrame, location: str, counts: DataFrame, layout) -> None:
    """Rebuild the days that are wrong by ``counts``; all others stay as stored.

    A table with rows that no event explains is written anew as a whole.
    """
    if _has_unexplained(counts):
        write_clustered(full, location, *layout)
        return
    dates = [r.date_utc for r in wrong_dates(counts).select("date_utc").collect()]  # calendar days
    if dates:
        overwrite_partitions(full.where(date_filter(dates)), location, *layout)


def repair_rooms(spark: SparkSession, full: DataFrame, compared: DataFrame, location: str, counts: DataFrame) -> None:
    """Upsert the rooms that are missing or changed."""
    if _has_unexplained(counts):
        write_keyed(full, location, ["room_id"])
        return
    wrong = compared.where(F.col("state") != "same").select("room_id")
    merge_upsert(spark, join_on(full, wrong, ["room_id"], "left_semi", null_safe=True), location, ["room_id"], ROOMS_SCHEMA)


def repair_tables(spark: SparkSession, ev: DataFrame, locations: dict[str, str]) -> DataFrame:
    """Mend the stored ``games``, ``rooms`` and ``player_days``; return the differences as found before."""
    game_key, day_key = ["date_utc", "player_id", "tournament_id", "room_id"], ["date_utc", "player_id"]
    reports = []
    for table, full, schema, layout, key in (
        ("games", games_fact(ev), GAMES_SCHEMA, GAMES_LAYOUT, game_key),
        ("player_days", daily_player_fact(ev), PLAYER_DAYS_SCHEMA, PLAYER_DAYS_LAYOUT, day_key),
    ):
        full = materialize(full.select(*schema.fieldNames()))
        stored = read_table(spark, locations[table], schema)
        counts = materialize(by_date(differences(full, stored, key), table))
        repair_by_day(full, locations[table], counts, layout)
        reports.append(wrong_dates(counts))
    full = materialize(rooms_fact(ev).select(*ROOMS_SCHEMA.fieldNames()))
    stored = read_table(spark, locations["rooms"], ROOMS_SCHEMA)
    compared = materialize(differences(full, stored, ["room_id"], F.to_date("room_open_time")))
    counts = materialize(by_date(compared, "rooms"))
    repair_rooms(spark, full, compared, locations["rooms"], counts)
    return reports[0].union(reports[1]).union(wrong_dates(counts))
