"""The per-room fact and its stages.

One row per room that has a join.  ``rooms_fact`` fuses every stage into a
single scan and a single ``groupBy("room_id")`` of conditional aggregates; the
only distinct count (joiners) is planned by Spark as a two-step aggregate on
``(room_id, player_id)`` then ``room_id``, so even a room holding a large share
of all joins is combined map-side before its final task.

Two modes:

* ``corrected`` (default): each measure once per room; the room opens at its
  earliest join.
* ``as_written``: the legacy arithmetic, in which the room's measures are
  multiplied by ``k``, its number of distinct ``(date_utc, tournament_id,
  entry_fee, players_capacity)`` join groups, and the open time is the latest
  of the per-group first joins.  ``k`` comes from a second, small aggregate
  joined on ``room_id``; the fan-out itself is never materialised.

The NULL ``room_id`` forms one row, which takes only the join columns
(tournament, capacity, fee, open time); it matches no follow-up, so its counts
and sums are 0, its close time and open duration NULL and its flags 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from playfacts.functions.clock import epoch_micros, whole_seconds
from playfacts.functions.joins import join_on
from playfacts.functions.kinds import (
    TOURNAMENT_NAMES,
    is_any,
    is_claim,
    is_close,
    is_finish,
    is_join,
)

ROOM_COLUMNS = [
    "room_id", "tournament_id", "players_capacity", "entry_fee", "room_open_time",
    "room_closing_time", "actual_players", "total_coins_sink", "total_coins_rewards",
    "avg_play_duration", "room_open_duration", "is_closed", "is_full",
]

OPEN_GROUP_KEYS = ["date_utc", "tournament_id", "room_id", "entry_fee", "players_capacity"]


def _when(cond, col):
    return F.when(cond, F.col(col))


# --- stages ---------------------------------------------------------------

def room_opens(ev: DataFrame, extra=()) -> DataFrame:
    """Earliest join per (date, tournament, room, fee, capacity) group."""
    return (
        ev.where(is_join())
        .groupBy(*extra, *OPEN_GROUP_KEYS)
        .agg(F.min("timestamp_utc").alias("room_open_time"))
        .select(*extra, *OPEN_GROUP_KEYS, "room_open_time")
    )


def room_closes(ev: DataFrame) -> DataFrame:
    """Latest close time per room (NULL room a group of its own)."""
    return (
        ev.where(is_close())
        .groupBy("room_id")
        .agg(F.max("timestamp_utc").alias("room_closing_time"))
    )


def room_players(ev: DataFrame) -> DataFrame:
    """Distinct joiners and coins spent on entries per room."""
    return (
        ev.where(is_join())
        .groupBy("room_id")
        .agg(
            F.count_distinct("player_id").alias("actual_players"),
            F.sum("coins_spent").alias("total_coins_sink"),
        )
    )


def room_rewards(ev: DataFrame) -> DataFrame:
    """Coins claimed as rewards per room."""
    return (
        ev.where(is_claim())
        .groupBy("room_id")
        .agg(F.sum("coins_claimed").alias("total_coins_rewards"))
    )


def room_durations(ev: DataFrame) -> DataFrame:
    """Mean non-null play duration of the finishes per room."""
    return (
        ev.where(is_finish())
        .groupBy("room_id")
        .agg(F.avg("play_duration").alias("avg_play_duration"))
    )


def minutes_between(start: str, end: str) -> F.Column:
    """Whole seconds (truncated toward zero) from ``start`` to ``end``, over 60."""
    return whole_seconds(F.col(start), F.col(end)) / F.lit(60.0)


# --- fused aggregate ------------------------------------------------------

def room_aggregates(ev: DataFrame, keys=("room_id",)) -> DataFrame:
    """All per-room measures in one pass over the tournament events.

    ``keys`` may add grouping columns ahead of ``room_id`` (refresh plans group
    per run clock as well).  Rooms without a join are kept here with
    ``_joins == 0`` and dropped by the callers.
    """
    j, f, c, cl = is_join(), is_finish(), is_close(), is_claim()
    return (
        ev.where(is_any(TOURNAMENT_NAMES))
        .groupBy(*keys)
        .agg(
            F.count(F.when(j, F.lit(1))).alias("_joins"),
            F.max(_when(j, "tournament_id")).alias("tournament_id"),
            F.max(_when(j, "players_capacity")).alias("players_capacity"),
            F.max(_when(j, "entry_fee")).alias("entry_fee"),
            F.min(_when(j, "timestamp_utc")).alias("room_open_time"),
            F.min(_when(j, "players_capacity")).alias("_min_capacity"),
            F.count_distinct(_when(j, "player_id")).alias("_players"),
            F.sum(_when(j, "coins_spent")).alias("_sink"),
            F.max(_when(c, "timestamp_utc")).alias("_closing_time"),
            F.sum(_when(cl, "coins_claimed")).alias("_rewards"),
            F.avg(_when(f, "play_duration")).alias("_avg_duration"),
            F.sum(_when(f, "play_duration")).alias("_play_time"),
            F.count(_when(f, "play_duration")).alias("_finishes"),
        )
    )


#: How each column of a room's state combines over parts of its events.
_STATE = {
    "joins": "sum", "tournament_id": "max", "players_capacity": "max", "entry_fee": "max", "room_open_time": "min",
    "min_capacity": "min", "sink": "sum", "closing_time": "max", "rewards": "sum", "play_time": "sum", "finishes": "sum",
}


def room_state(ev: DataFrame) -> DataFrame:
    """What later events of a room need to know of its earlier ones: sums, counts, extremes and who joined.

    The NULL room reports no players, so it keeps none.
    """
    j, f, c, cl = is_join(), is_finish(), is_close(), is_claim()
    return ev.where(is_any(TOURNAMENT_NAMES)).groupBy("room_id").agg(
        F.count_if(j).alias("joins"),
        F.max(_when(j, "tournament_id")).alias("tournament_id"),
        F.max(_when(j, "players_capacity")).alias("players_capacity"),
        F.max(_when(j, "entry_fee")).alias("entry_fee"),
        F.min(_when(j, "timestamp_utc")).alias("room_open_time"),
        F.min(_when(j, "players_capacity")).alias("min_capacity"),
        F.sum(_when(j, "coins_spent")).alias("sink"),
        F.max(_when(c, "timestamp_utc")).alias("closing_time"),
        F.sum(_when(cl, "coins_claimed")).alias("rewards"),
        F.sum(_when(f, "play_duration")).alias("play_time"),
        F.count(_when(f, "play_duration")).alias("finishes"),
        F.collect_set(_when(j & F.col("room_id").isNotNull(), "player_id")).alias("players"),
    )


def merge_room_states(states: DataFrame) -> DataFrame:
    """One state for each room from the states of parts of its events."""
    combined = [getattr(F, how)(name).alias(name) for name, how in _STATE.items()]
    players = F.array_distinct(F.flatten(F.collect_list("players"))).alias("players")
    return states.groupBy("room_id").agg(*combined, players)


def rooms_from_state(states: DataFrame) -> DataFrame:
    """The rows of :func:`rooms_fact` from whole states."""
    return finish_rooms(states.where("joins > 0").select(
        "room_id", "tournament_id", "players_capacity", "entry_fee", "room_open_time", F.col("min_capacity").alias("_min_capacity"),
        F.size("players").cast("bigint").alias("_players"), F.col("sink").alias("_sink"), F.col("closing_time").alias("_closing_time"),
        F.col("rewards").alias("_rewards"), F.try_divide(F.col("play_time").cast("double"), "finishes").alias("_avg_duration")))


def finish_rooms(agg: DataFrame, multiplier: F.Column | None = None,
                  open_time: F.Column | None = None, extra=()) -> DataFrame:
    """Apply defaults, NULL-room masking and the optional multiplier; ``extra`` columns come first."""
    real = F.col("room_id").isNotNull()
    k = F.lit(1) if multiplier is None else multiplier
    closing = F.when(real, F.col("_closing_time"))
    players = F.when(real, F.col("_players")).otherwise(F.lit(0))

    def measure(col, default):
        return F.when(real, F.coalesce(F.col(col), F.lit(default)) * k).otherwise(F.lit(default))

    return agg.select(
        *extra,
        "room_id",
        "tournament_id",
        "players_capacity",
        "entry_fee",
        (F.col("room_open_time") if open_time is None else open_time).alias("room_open_time"),
        closing.alias("room_closing_time"),
        (players * k).cast("bigint").alias("actual_players"),
        measure("_sink", 0).cast("bigint").alias("total_coins_sink"),
        measure("_rewards", 0).cast("bigint").alias("total_coins_rewards"),
        measure("_avg_duration", 0.0).cast("double").alias("avg_play_duration"),
        F.when(
            closing.isNotNull(),
            whole_seconds(F.col("room_open_time"), closing) / F.lit(60.0),
        ).alias("room_open_duration"),
        F.when(closing.isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_closed"),
        F.when(real & (players >= F.col("_min_capacity")), F.lit(1)).otherwise(F.lit(0)).alias("is_full"),
    )


def rooms_fact(ev: DataFrame, mode: str = "corrected") -> DataFrame:
    """One row per room with a join: times, occupancy, coins in and out, status."""
    if mode == "as_written":
        return rooms_fact_as_written(ev)
    if mode != "corrected":
        raise ValueError(f"unknown mode {mode!r}")
    agg = room_aggregates(ev).where(F.col("_joins") > 0)
    return finish_rooms(agg)


def open_groups(ev: DataFrame, extra=()) -> DataFrame:
    """Per room: ``k`` join groups and the latest of their first-join times."""
    return (
        room_opens(ev, extra)
        .groupBy(*extra, "room_id")
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.max("room_open_time").alias("_latest_open"),
        )
    )


def rooms_fact_as_written(ev: DataFrame, extra=()) -> DataFrame:
    """The per-room fact with the legacy multiplier ``k`` (see module notes).

    ``extra`` grouping columns split a room further (a replay keeps one NULL
    room row per run).
    """
    extra = list(extra)
    agg = room_aggregates(ev, keys=(*extra, "room_id")).where(F.col("_joins") > 0)
    groups = open_groups(ev, extra)
    joined = join_on(agg, groups, [*extra, "room_id"], "left", null_safe=True)
    return finish_rooms(joined, multiplier=F.col("_k"), open_time=F.col("_latest_open")).select(
        # room_open_duration keeps the earliest open, computed before the swap
        *ROOM_COLUMNS
    )


def room_status(ev: DataFrame) -> DataFrame:
    """Minutes open, closed flag and full flag per room with a join."""
    return rooms_fact(ev).select("room_id", "room_open_duration", "is_closed", "is_full")


def room_fill_time(ev: DataFrame, buckets: int = 64) -> DataFrame:
    """Per non-null room with a join: seconds from its first join to the join
    that filled its last seat.

    A room fills when its distinct joiners reach its smallest stated capacity
    (the rule behind ``is_full``); the filling join is the first join of the
    ``capacity``-th distinct joiner in first-join order.  Rooms that never
    fill keep their row with a NULL fill time.

    Exact without a whole-room sort: joiners are first cut into ``buckets``
    hash buckets per room, each bucket keeps only its earliest ``capacity``
    joiners (the room's earliest ``capacity`` are among those), and the final
    per-room ranking sees at most ``buckets * capacity`` rows.  A room holding
    a large share of all joins is therefore spread over many window tasks.
    """
    # One aggregate per (room, player); the NULL player stays as its own group so
    # its joins still open the room and state its capacity.
    per_player = (
        ev.where(is_join() & F.col("room_id").isNotNull())
        .groupBy("room_id", "player_id")
        .agg(F.min("timestamp_utc").alias("first_join"),
             F.min("players_capacity").alias("_capacity"))
    )
    rooms = per_player.groupBy("room_id").agg(
        F.min("_capacity").alias("players_capacity"),
        F.count("player_id").alias("actual_players"),
        F.min("first_join").alias("room_open_time"),
    )
    seat = F.greatest(F.col("players_capacity"), F.lit(1))
    firsts = (
        per_player.where(F.col("player_id").isNotNull())
        .select("room_id", "player_id", "first_join")
        .join(rooms.select("room_id", "players_capacity"), "room_id")
        .where(F.col("players_capacity").isNotNull())
        .withColumn("_bucket", F.pmod(F.xxhash64("player_id"), F.lit(buckets)))
    )
    order = ["first_join", "player_id"]
    in_bucket = Window.partitionBy("room_id", "_bucket").orderBy(*order)
    in_room = Window.partitionBy("room_id").orderBy(*order)
    filled = (
        firsts.withColumn("_n", F.row_number().over(in_bucket))
        .where(F.col("_n") <= seat)
        .withColumn("_n", F.row_number().over(in_room))
        .where(F.col("_n") == seat)
        .select("room_id", F.col("first_join").alias("room_filled_time"))
    )
    return rooms.join(filled, "room_id", "left").select(
        "room_id",
        "players_capacity",
        "actual_players",
        "room_open_time",
        "room_filled_time",
        ((epoch_micros(F.col("room_filled_time")) - epoch_micros(F.col("room_open_time")))
         .cast("double") / F.lit(1e6)).alias("fill_seconds"),
    )
