"""Which days a room's events lie on, so that a refresh of games reads only those.

The index is a log: each run adds one row per room and day on which something that can
change a game has arrived since the run before, under the run's clock.  Writing it costs as
much as the new events do, and a repeated run replaces its own rows.

Beside it lies, for each day of the game table, the clock of the run that last brought it up
to date.  A game follows from the events of its room alone, so the stored games of a day
stay right unless something has arrived for their room after that clock.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playfacts.functions.clock import arrived_by, as_datetime, epoch_micros, ntz
from playfacts.functions.joins import join_on
from playfacts.functions.kinds import FOLLOW_UP_NAMES, is_any, is_join
from playfacts.plans import versions
from playfacts.plans.sinks import overwrite_partitions
from playfacts.plans.storage import partition_values, table_exists

RUN_COLUMN = "run"
INDEX_SCHEMA = T.StructType([
    T.StructField("room_id", T.LongType()), T.StructField("date_utc", T.DateType()),
    T.StructField("joined", T.BooleanType()), T.StructField("arrived", T.LongType()),
    T.StructField(RUN_COLUMN, T.LongType()),
])
_EPOCH = dt.datetime(1970, 1, 1)


def run_number(as_of) -> int:
    """The run's clock in microseconds since 1970."""
    return (as_datetime(as_of) - _EPOCH) // dt.timedelta(microseconds=1)


def index_location(location: str) -> str:
    """Where the index of a game table lies: beside it."""
    return f"{location}-room-days"


def last_run(spark: SparkSession, index_at: str) -> int | None:
    """The latest run that added to the index."""
    return max(partition_values(spark, index_at, RUN_COLUMN), default=None) if table_exists(spark, index_at) else None


def add_arrivals(events: DataFrame, index_at: str, as_of, after: int | None) -> None:
    """Add what has arrived by ``as_of`` and after the run ``after`` to the index.

    Follow-ups without a player or room belong to no game, so they aren't listed.
    """
    new = arrived_by(events, as_of)
    if after is not None:
        new = new.where(F.col("ingested_at") > ntz(_EPOCH + dt.timedelta(microseconds=after)))
    rows = new.where(is_join() | (is_any(FOLLOW_UP_NAMES) & F.col("room_id").isNotNull() & F.col("player_id").isNotNull()))
    listed = rows.groupBy("room_id", "date_utc").agg(
        F.max(is_join()).alias("joined"), epoch_micros(F.max("ingested_at")).alias("arrived"))
    overwrite_partitions(listed.withColumn(RUN_COLUMN, F.lit(run_number(as_of)).cast("bigint")), index_at, [RUN_COLUMN], ["room_id"])


def read_index(spark: SparkSession, index_at: str) -> DataFrame:
    """One row per room and day: whether the room was joined on it, and when something last arrived."""
    return (spark.read.schema(INDEX_SCHEMA).parquet(index_at)
            .groupBy("room_id", "date_utc").agg(F.max("joined").alias("joined"), F.max("arrived").alias("arrived")))


@dataclass
class DayClocks:
    """The run that last brought each day up to date: ``since`` for all days not in ``days``, None if unknown."""

    since: int | None = None
    days: dict[str, int | None] = field(default_factory=dict)

    def of(self, day: dt.date | None) -> int | None:
        return self.days.get(str(day), self.since)

    def at(self, dates, run: int | None) -> DayClocks:
        return DayClocks(self.since, self.days | {str(day): run for day in dates})


def read_clocks(spark: SparkSession, index_at: str) -> DayClocks:
    stored = versions.current(spark, f"{index_at}-clocks").holds
    return DayClocks(**json.loads(stored)) if stored else DayClocks()


def write_clocks(spark: SparkSession, index_at: str, clocks: DayClocks) -> None:
    place = f"{index_at}-clocks"
    versions.publish(spark, place, versions.current(spark, place).number, {}, json.dumps(vars(clocks)))


@dataclass
class Outdated:
    """Games to compute anew: those of ``rooms`` on the days ``write``, from the events of the days ``read``."""

    rooms: DataFrame
    write: list[dt.date | None]
    read: list[dt.date | None]


def outdated(spark: SparkSession, index_at: str, touched: DataFrame) -> Outdated | None:
    """What has changed on the days on which some room in ``touched`` was joined; None if nothing has.

    Only days are collected, of which there are as many as the calendar has.  Games without a
    room have neither follow-ups nor fellow players, so each depends on its own day alone.
    """
    index, clocks = read_index(spark, index_at), read_clocks(spark, index_at)
    joined = index.where("joined")
    affected = [r.date_utc for r in join_on(joined, touched, ["room_id"], "left_semi", null_safe=True).select("date_utc").distinct().collect()]
    if not affected:
        return None
    built = spark.createDataFrame([(day, clocks.of(day)) for day in affected], "date_utc date, built long")
    latest = index.where("room_id is not null").groupBy("room_id").agg(F.max("arrived").alias("latest"))
    dated = join_on(join_on(joined, built, ["date_utc"], "inner", null_safe=True), latest, ["room_id"], "left")
    behind = dated.where(F.col("built").isNull() | (F.coalesce("latest", "arrived") > F.col("built"))).select("room_id", "date_utc")
    write = [r.date_utc for r in behind.select("date_utc").distinct().collect()]
    if not write:
        return None
    rooms = behind.select("room_id").distinct()
    read = [r.date_utc for r in join_on(index, rooms, ["room_id"], "left_semi").select("date_utc").distinct().collect()]
    return Outdated(rooms, write, list({*read, *write}))
