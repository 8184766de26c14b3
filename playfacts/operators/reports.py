"""Reports over the event log and the room table: tournament and economy
rollups, outstanding rewards, funnels, stale rooms, event-name profile and
approximate dashboards.

All are grouped aggregates (partial on the map side) and joins of
aggregates; none collects a group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playfacts.functions.clock import as_datetime, ntz
from playfacts.functions.joins import join_on
from playfacts.functions.kinds import (
    FOLLOW_UP_NAMES,
    KNOWN_NAMES,
    canonical_name,
    is_any,
    is_claim,
    is_close,
    is_finish,
    is_join,
    is_purchase,
)


def _zero(col: str):
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col)


def tournament_daily_summary(ev: DataFrame) -> DataFrame:
    """Per (tournament, day) with a join or a claim: rooms opened, entries,
    distinct players, coins spent on entries and coins claimed as rewards."""
    j, cl = is_join(), is_claim()
    return (
        ev.where(j | cl)
        .groupBy("tournament_id", "date_utc")
        .agg(
            F.count_distinct(F.when(j, F.col("room_id"))).alias("rooms"),
            F.count(F.when(j, F.lit(1))).alias("entries"),
            F.count_distinct(F.when(j, F.col("player_id"))).alias("players"),
            F.sum(F.when(j, F.col("coins_spent"))).alias("coins_sink"),
            F.sum(F.when(cl, F.col("coins_claimed"))).alias("coins_rewards"),
        )
        .select("tournament_id", "date_utc", _zero("rooms"), _zero("entries"), _zero("players"),
                _zero("coins_sink"), _zero("coins_rewards"))
    )


def coin_economy_daily(ev: DataFrame) -> DataFrame:
    """Per day: active and paying players, coins sunk, paid out and bought,
    net coins and dollar revenue.

    Two aggregation levels -- per (day, player), then per day -- count active
    and paying players without a row-doubling ``Expand``; both levels combine
    map-side, so a very active account costs one row per task.
    """
    j, cl, pu = is_join(), is_claim(), is_purchase()
    per_player = ev.groupBy("date_utc", "player_id").agg(
        F.max(F.when(pu, F.lit(1))).alias("_paid"),
        F.sum(F.when(j, F.col("coins_spent"))).alias("_sink"),
        F.sum(F.when(cl, F.col("coins_claimed"))).alias("_src_t"),
        F.sum(F.when(pu, F.col("coins_claimed"))).alias("_src_p"),
        F.sum(F.when(pu, F.col("price_usd"))).alias("_revenue"),
    )
    known = F.col("player_id").isNotNull()
    agg = per_player.groupBy("date_utc").agg(
        F.count(F.when(known, F.lit(1))).alias("active_players"),
        F.count(F.when(known & (F.col("_paid") == 1), F.lit(1))).alias("paying_players"),
        F.sum("_sink").alias("coins_sink_tournaments"),
        F.sum("_src_t").alias("coins_source_tournaments"),
        F.sum("_src_p").alias("coins_source_purchases"),
        F.sum("_revenue").alias("revenue"),
    )
    sink, src_t, src_p = (F.coalesce(F.col(c), F.lit(0)) for c in (
        "coins_sink_tournaments", "coins_source_tournaments", "coins_source_purchases"))
    return agg.select(
        "date_utc",
        _zero("active_players"),
        _zero("paying_players"),
        _zero("coins_sink_tournaments"),
        _zero("coins_source_tournaments"),
        _zero("coins_source_purchases"),
        (src_t + src_p - sink).cast("bigint").alias("net_coins"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


def unclaimed_rewards(ev: DataFrame) -> DataFrame:
    """Rewards won in closed rooms and never claimed, per player and room."""
    keyed = F.col("player_id").isNotNull() & F.col("room_id").isNotNull()
    won = (
        ev.where(is_close() & keyed & (F.col("reward") > 0))
        .groupBy("player_id", "room_id")
        .agg(
            F.max("tournament_id").alias("tournament_id"),
            F.max("reward").alias("reward"),
            F.max("timestamp_utc").alias("close_time"),
        )
    )
    claimed = ev.where(is_claim() & keyed).select("player_id", "room_id").distinct()
    return join_on(won, claimed, ["player_id", "room_id"], "left_anti")


def tournament_funnel(ev: DataFrame) -> DataFrame:
    """Per tournament: games entered and how many reached a finish, a close and
    a claim (follow-ups on any date)."""
    keyed = F.col("player_id").isNotNull() & F.col("room_id").isNotNull()
    games = ev.where(is_join() & keyed).select("tournament_id", "player_id", "room_id").distinct()
    reached = (
        ev.where(is_any(FOLLOW_UP_NAMES) & keyed)
        .groupBy("player_id", "room_id")
        .agg(
            F.max(F.when(is_finish(), F.lit(1))).alias("_f"),
            F.max(F.when(is_close(), F.lit(1))).alias("_c"),
            F.max(F.when(is_claim(), F.lit(1))).alias("_r"),
        )
    )
    joined = join_on(games, reached, ["player_id", "room_id"], "left")
    return joined.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.col("_f")).alias("finished"),
        F.count(F.col("_c")).alias("closed"),
        F.count(F.col("_r")).alias("claimed"),
    )


def stale_open_rooms(ev: DataFrame, as_of, min_age_hours: int = 24) -> DataFrame:
    """Rooms whose first join is at least ``min_age_hours`` before ``as_of``
    and that have no close, counting only rows arrived by ``as_of``."""
    cutoff = as_datetime(as_of) - dt.timedelta(hours=min_age_hours)
    arrived = ev.where((F.col("ingested_at") <= ntz(as_of)) & F.col("room_id").isNotNull())
    rooms = (
        arrived.where(is_join())
        .groupBy("room_id")
        .agg(
            F.max("tournament_id").alias("tournament_id"),
            F.min("timestamp_utc").alias("room_open_time"),
            F.count_distinct("player_id").alias("players"),
        )
        .where(F.col("room_open_time") <= ntz(cutoff))
    )
    closed = arrived.where(is_close()).select("room_id").distinct()
    return join_on(rooms, closed, ["room_id"], "left_anti")


def event_name_profile(ev: DataFrame) -> DataFrame:
    """Rows and players per exact event name, with the known name a misspelt
    one stands for."""
    return (
        ev.groupBy("event_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("player_id").alias("players"),
        )
        .select(
            "event_name",
            "n_rows",
            "players",
            canonical_name("event_name").alias("canonical_name"),
            F.col("event_name").isin(list(KNOWN_NAMES)).alias("is_exact"),
        )
    )


def tournament_room_summary(rooms: DataFrame) -> DataFrame:
    """Per tournament rollup of the room table, with the house margin."""
    return rooms.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.count(F.when(F.col("is_closed") == 1, F.lit(1))).alias("closed_rooms"),
        F.count(F.when(F.col("is_full") == 1, F.lit(1))).alias("full_rooms"),
        F.avg("room_open_duration").alias("mean_open_minutes"),
        F.sum("total_coins_sink").alias("coins_sink"),
        F.sum("total_coins_rewards").alias("coins_rewards"),
        (F.sum("total_coins_sink") - F.sum("total_coins_rewards")).alias("house_margin"),
    )


def approx_daily_active_players(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active players per day (HyperLogLog++, relative
    standard deviation ``rsd``); mergeable sketches, no exact distinct set."""
    return (
        ev.where(F.col("date_utc").isNotNull())
        .groupBy("date_utc")
        .agg(F.approx_count_distinct("player_id", rsd).alias("approx_players"))
    )


def approx_score_quantiles(ev: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finish scores per
    tournament, from mergeable quantile sketches (rank error about
    ``n / accuracy``)."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        ev.where(is_finish() & F.col("score").isNotNull() & F.col("tournament_id").isNotNull())
        .groupBy("tournament_id")
        .agg(F.count(F.lit(1)).alias("n_scores"), q.alias("_q"))
        .select(
            "tournament_id",
            "n_scores",
            F.col("_q")[0].alias("score_p50"),
            F.col("_q")[1].alias("score_p90"),
            F.col("_q")[2].alias("score_p99"),
        )
    )


def player_lifetime(ev: DataFrame) -> DataFrame:
    """Per player: first and last active day, active days, games entered,
    purchases, revenue, and net coins from tournaments and purchases.

    One grouped aggregate; the distinct-day count is bounded by the calendar,
    and a very active account is combined map-side before its final task.
    """
    j, cl, pu = is_join(), is_claim(), is_purchase()
    return (
        ev.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            F.min("date_utc").alias("first_day"),
            F.max("date_utc").alias("last_day"),
            F.count_distinct("date_utc").alias("active_days"),
            F.count(F.when(j, F.lit(1))).alias("entries"),
            F.count(F.when(pu, F.lit(1))).alias("purchases"),
            F.coalesce(F.sum(F.when(pu, F.col("price_usd"))), F.lit(0)).cast("decimal(22,2)")
            .alias("revenue"),
            (
                F.coalesce(F.sum(F.when(cl | pu, F.col("coins_claimed"))), F.lit(0))
                - F.coalesce(F.sum(F.when(j, F.col("coins_spent"))), F.lit(0))
            ).cast("bigint").alias("net_coins"),
        )
    )
