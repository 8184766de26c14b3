"""Data checks on the fact tables: not-null, unique key, unique key in a
date range, and a report of violation counts for the six declared checks.

A check returns the violating rows (or keys with their count ``cnt``); no
rows means it passes.  NULL is a key value like any other: two rows with a
NULL key violate uniqueness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playfacts.functions.clock import date_lit, run_window
from playfacts.functions.kinds import is_join


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns) -> DataFrame:
    """Key values that occur more than once, with their count ``cnt``.

    ``groupBy`` keeps NULL as a group, so repeated NULL keys are reported.
    """
    columns = list(columns)
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def check_unique_window(df: DataFrame, columns, partition_column: str, start, end) -> DataFrame:
    """``check_unique`` over the rows whose ``partition_column`` lies in
    ``[start, end]`` (both inclusive)."""
    in_range = F.col(partition_column).between(date_lit(start), date_lit(end))
    return check_unique(df.where(in_range), columns)


def repeated_joins(ev: DataFrame, as_of) -> DataFrame:
    """The same player joining the same room more than once on a day of the
    daily range at ``as_of``."""
    window = run_window(as_of)
    return check_unique_window(
        ev.where(is_join()), ["date_utc", "player_id", "room_id"], "date_utc",
        window.start_date, window.end_date,
    )


# (check name, table name) of the six declared checks, in report order.
DECLARED_CHECKS = [
    ("player_days_date_not_null", "player_days"),
    ("player_days_key_unique", "player_days"),
    ("games_date_not_null", "games"),
    ("games_key_unique", "games"),
    ("rooms_id_not_null", "rooms"),
    ("rooms_id_unique", "rooms"),
]


def _count(df: DataFrame, name: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), "violations"
    )


def quality_report(spark: SparkSession, games: DataFrame, rooms: DataFrame,
                   player_days: DataFrame, as_of, nightly_as_of=None) -> DataFrame:
    """Violation counts of the six declared checks; 0 means pass.

    The key checks of the two day-partitioned tables cover yesterday and today
    at ``as_of`` (for player-days at ``nightly_as_of``, if given); the room check
    covers the whole table.  The tables may come from anywhere.  Each count is a
    distributed aggregate; only the six one-row results are unioned.
    """
    window = run_window(as_of)
    lo, hi = window.start_date, window.end_date
    nightly = run_window(nightly_as_of or as_of)
    parts = [
        _count(check_not_null(player_days, "date_utc"), *DECLARED_CHECKS[0]),
        _count(check_unique_window(player_days, ["date_utc", "player_id"], "date_utc",
                                   nightly.start_date, nightly.end_date), *DECLARED_CHECKS[1]),
        _count(check_not_null(games, "date_utc"), *DECLARED_CHECKS[2]),
        _count(check_unique_window(games, ["date_utc", "player_id", "room_id", "tournament_id"],
                                   "date_utc", lo, hi), *DECLARED_CHECKS[3]),
        _count(check_not_null(rooms, "room_id"), *DECLARED_CHECKS[4]),
        _count(check_unique(rooms, ["room_id"]), *DECLARED_CHECKS[5]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
