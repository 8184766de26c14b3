"""The room table over time: what each scheduled run knew about every room.

An event becomes known at the first run after its arrival.  Events are summed up by room
and that run, and running totals over a room's runs give its state at each of them, so no
run's table is built by itself.  A room has at most as many rows to order as there were runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playfacts.functions.clock import hour_floor, ntz
from playfacts.functions.joins import join_on
from playfacts.functions.kinds import is_join
from playfacts.operators.rooms import finish_rooms, room_aggregates
from playfacts.schemas import ROOMS_SCHEMA

HISTORY_SCHEMA = T.StructType([
    ROOMS_SCHEMA["room_id"], T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
    *ROOMS_SCHEMA.fields[1:],
])
_RUNNING = {
    "_joins": "sum", "tournament_id": "max", "players_capacity": "max", "entry_fee": "max", "room_open_time": "min",
    "_min_capacity": "min", "_sink": "sum", "_closing_time": "max", "_rewards": "sum", "_play_time": "sum", "_finishes": "sum",
    "_players": "sum",
}


def known_at(ev: DataFrame, clocks: list[dt.datetime]) -> DataFrame:
    """``ev`` with the first of the run ``clocks`` at or after each row's arrival; rows that came later are dropped.

    Rows meet the run by the hour they arrived in; a run has as many hours as have passed since the one before.
    """
    clocks = sorted(set(clocks))
    hour, slots = dt.timedelta(hours=1), []
    for after, clock in zip(clocks, clocks[1:]):
        at = after.replace(minute=0, second=0, microsecond=0)
        while at <= clock:
            slots.append((at, after, clock))
            at += hour
    slots = ev.sparkSession.createDataFrame(slots, "_hour timestamp_ntz, _after timestamp_ntz, _run timestamp_ntz")
    first = ntz(clocks[0]) if clocks else F.lit(None).cast("timestamp_ntz")
    early = ev.where(F.col("ingested_at") <= first).withColumn("known_at", first)
    later = ev.where(F.col("ingested_at") > first).withColumn("_hour", hour_floor(F.col("ingested_at")))
    met = later.join(slots, "_hour").where("ingested_at > _after and ingested_at <= _run")
    return early.unionByName(met.withColumn("known_at", F.col("_run")).select(*early.columns))


def room_history(ev: DataFrame, clocks: list[dt.datetime]) -> DataFrame:
    """One row per version of a room: a longest series of runs at which its row was the same."""
    known = known_at(ev, clocks)
    keys = ["known_at", "room_id"]
    parts = room_aggregates(known, keys)
    joiners = known.where(is_join() & F.col("room_id").isNotNull() & F.col("player_id").isNotNull()).groupBy("room_id", "player_id").agg(
        F.min("known_at").alias("known_at")).groupBy(*keys).agg(F.count(F.lit(1)).alias("_players"))
    parts = join_on(parts.drop("_players"), joiners, keys, "left")
    by_room = Window.partitionBy("room_id").orderBy("known_at")
    states = parts.select(*keys, *(getattr(F, how)(name).over(by_room).alias(name) for name, how in _RUNNING.items()))
    whole = states.where("_joins > 0").withColumns({
        "_players": F.coalesce("_players", F.lit(0)),
        "_avg_duration": F.try_divide(F.col("_play_time").cast("double"), "_finishes"),
    })
    rows = finish_rooms(whole, extra=["known_at"]).withColumn("_state", F.struct(*ROOMS_SCHEMA.fieldNames()[1:]))
    # the first row of a room has no state before it, which differs from any state
    changed = rows.withColumn("_same", F.col("_state").eqNullSafe(F.lag("_state").over(by_room))).where("not _same")
    return changed.withColumn("valid_to", F.lead("known_at").over(by_room)).withColumnRenamed("known_at", "valid_from").select(
        *HISTORY_SCHEMA.fieldNames())
