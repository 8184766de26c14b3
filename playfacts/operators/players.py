"""The player-day fact and its stages.

One row per ``(player_id, date_utc)`` over events of any name, NULL counting as
a key value.  The events are dealt out by player-day once, and all else happens where they
then lie, with no row-multiplying ``Expand`` for the three distinct counts:

1. one ordered scan of each player-day gives the length of its win and loss runs
   (``streaks.run_lengths``);
2. group by ``(player_id, date_utc, room_id)``: per-room flags (played, won,
   claimed) plus partial sums, extrema and first/last balances;
3. group by ``(player_id, date_utc)``: distinct rooms become sums of the
   flags; the opening and closing balances are ``min_by``/``max_by`` over
   ``(timestamp_utc, event_id)``.

The number of tasks follows from the number of events, so that the memory of one doesn't
grow with the log.  A single player-day is never divided.

Modes: ``corrected`` reports each measure once; ``as_written`` multiplies the
eight daily sums by ``n**2``, ``n`` being the day's row count, as the legacy
self-join of the two balance stages did.  Groups with a NULL key keep only the
opening balance: closing balance NULL, measures 0, in both modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playfacts.functions.kinds import (
    FINISH,
    CLOSE,
    is_claim,
    is_join,
    is_kind,
    is_purchase,
)
from playfacts.functions.clock import order_key
from playfacts.operators.streaks import DAY_KEYS, run_lengths

PLAYER_DAY_COLUMNS = [
    "player_id", "date_utc", "balance_day_start", "balance_day_end", "matches_played",
    "total_matches_duration", "matches_won_reward", "matches_claimed",
    "coins_sink_tournaments", "coins_source_tournaments", "max_score", "avg_score",
    "max_position", "avg_position", "max_reward_won_streak", "max_losing_streak",
    "revenue", "coins_source_purchases",
]

# The eight daily sums that the legacy self-join multiplies by n**2.
MULTIPLIED = [
    "matches_played", "total_matches_duration", "matches_won_reward", "matches_claimed",
    "coins_sink_tournaments", "coins_source_tournaments", "revenue", "coins_source_purchases",
]

REVENUE_TYPE = "decimal(22,2)"


def _order_key() -> F.Column:
    return order_key("timestamp_utc", "event_id")


def _is_match() -> F.Column:
    return is_kind(FINISH) | is_kind(CLOSE)


# --- stages ---------------------------------------------------------------

def day_start_balance(ev: DataFrame) -> DataFrame:
    """``balance_before`` of each player-day's first row (NULL kept)."""
    return ev.groupBy(*DAY_KEYS).agg(
        F.min_by("balance_before", _order_key()).alias("balance_day_start")
    )


def day_end_balance(ev: DataFrame) -> DataFrame:
    """``balance_before`` of each player-day's last row (before that event)."""
    return ev.groupBy(*DAY_KEYS).agg(
        F.max_by("balance_before", _order_key()).alias("balance_day_end")
    )


def _rooms_flagged(flag: str) -> F.Column:
    """Distinct non-null rooms of a day: per-room rows whose ``flag`` is set."""
    return F.count(F.when(F.col("room_id").isNotNull() & (F.col(flag) == 1), F.lit(1))).cast("bigint")


def daily_matches(ev: DataFrame) -> DataFrame:
    """Per player-day statistics over finishes and closes."""
    m = ev.where(_is_match())
    per_room = m.groupBy(*DAY_KEYS, "room_id").agg(
        F.max(F.lit(1)).alias("_played"),
        F.max(F.when(F.col("position") == 0, F.lit(1))).alias("_won"),
        F.sum("play_duration").alias("_dur"),
        F.max("score").alias("_score_max"),
        F.sum("score").alias("_score_sum"),
        F.count("score").alias("_score_n"),
        F.min("position").alias("_pos_min"),
        F.sum("position").alias("_pos_sum"),
        F.count("position").alias("_pos_n"),
    )
    return per_room.groupBy(*DAY_KEYS).agg(
        _rooms_flagged("_played").alias("matches_played"),
        F.sum("_dur").alias("total_matches_duration"),
        _rooms_flagged("_won").alias("matches_won_reward"),
        F.max("_score_max").alias("max_score"),
        (F.sum("_score_sum").cast("double") / F.sum("_score_n")).alias("avg_score"),
        F.min("_pos_min").alias("max_position"),
        (F.sum("_pos_sum").cast("double") / F.sum("_pos_n")).alias("avg_position"),
    )


def daily_claims(ev: DataFrame) -> DataFrame:
    """Per player-day distinct rooms claimed and coins won from tournaments."""
    c = ev.where(is_claim())
    per_room = c.groupBy(*DAY_KEYS, "room_id").agg(F.sum("coins_claimed").alias("_coins"))
    return per_room.groupBy(*DAY_KEYS).agg(
        F.count("room_id").alias("matches_claimed"),
        F.sum("_coins").alias("coins_source_tournaments"),
    )


def daily_joins(ev: DataFrame) -> DataFrame:
    """Per player-day coins spent on tournament entries."""
    return ev.where(is_join()).groupBy(*DAY_KEYS).agg(
        F.sum("coins_spent").alias("coins_sink_tournaments")
    )


def daily_purchases(ev: DataFrame) -> DataFrame:
    """Per player-day coins bought and exact dollar revenue."""
    return ev.where(is_purchase()).groupBy(*DAY_KEYS).agg(
        F.sum("coins_claimed").alias("coins_source_purchases"),
        F.sum("price_usd").cast(REVENUE_TYPE).alias("revenue"),
    )


# --- the fact -------------------------------------------------------------

def player_day_aggregates(ev: DataFrame, keys=DAY_KEYS) -> DataFrame:
    """Every measure of the fact, by ``keys``, in two levels."""
    keys = list(keys)
    match, claim, join, purchase = _is_match(), is_claim(), is_join(), is_purchase()
    order = _order_key()

    def w(cond, col):
        return F.when(cond, F.col(col))

    # this deals the rows out by ``keys``; both levels then group them where they lie
    per_room = run_lengths(ev, keys).groupBy(*keys, "room_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("balance_before", order).alias("_b_first"),
        F.min(order).alias("_k_first"),
        F.max_by("balance_before", order).alias("_b_last"),
        F.max(order).alias("_k_last"),
        F.max(F.when(match, F.lit(1))).alias("_played"),
        F.max(F.when(match & (F.col("position") == 0), F.lit(1))).alias("_won"),
        F.max(F.when(claim, F.lit(1))).alias("_claimed"),
        F.sum(w(match, "play_duration")).alias("_dur"),
        F.max(w(match, "score")).alias("_score_max"),
        F.sum(w(match, "score")).alias("_score_sum"),
        F.count(w(match, "score")).alias("_score_n"),
        F.min(w(match, "position")).alias("_pos_min"),
        F.sum(w(match, "position")).alias("_pos_sum"),
        F.count(w(match, "position")).alias("_pos_n"),
        F.sum(w(claim, "coins_claimed")).alias("_coins_tour"),
        F.sum(w(join, "coins_spent")).alias("_sink"),
        F.sum(w(purchase, "price_usd")).alias("_revenue"),
        F.sum(w(purchase, "coins_claimed")).alias("_coins_buy"),
        F.max("win_run").alias("_win_run"),
        F.max("loss_run").alias("_loss_run"),
    )
    return per_room.groupBy(*keys).agg(
        F.sum("_n").alias("_n"),
        F.min_by("_b_first", F.col("_k_first")).alias("balance_day_start"),
        F.max_by("_b_last", F.col("_k_last")).alias("balance_day_end"),
        _rooms_flagged("_played").alias("matches_played"),
        F.sum("_dur").alias("total_matches_duration"),
        _rooms_flagged("_won").alias("matches_won_reward"),
        _rooms_flagged("_claimed").alias("matches_claimed"),
        F.sum("_sink").alias("coins_sink_tournaments"),
        F.sum("_coins_tour").alias("coins_source_tournaments"),
        F.max("_score_max").alias("max_score"),
        (F.sum("_score_sum").cast("double") / F.sum("_score_n")).alias("avg_score"),
        F.min("_pos_min").alias("max_position"),
        (F.sum("_pos_sum").cast("double") / F.sum("_pos_n")).alias("avg_position"),
        F.sum("_revenue").alias("revenue"),
        F.sum("_coins_buy").alias("coins_source_purchases"),
        F.max("_win_run").alias("max_reward_won_streak"),
        F.max("_loss_run").alias("max_losing_streak"),
    )


def daily_player_fact(ev: DataFrame, mode: str = "corrected", keys=DAY_KEYS) -> DataFrame:
    """One row per player-day: balances, matches, coins, streaks and revenue."""
    if mode not in ("corrected", "as_written"):
        raise ValueError(f"unknown mode {mode!r}")
    keys = list(keys)
    extra = [k for k in keys if k not in DAY_KEYS]
    agg = player_day_aggregates(ev, keys)
    real = F.col("player_id").isNotNull() & F.col("date_utc").isNotNull()
    squared = F.col("_n") * F.col("_n")

    def measure(name, default, cast):
        value = F.coalesce(F.col(name), F.lit(default))
        if mode == "as_written" and name in MULTIPLIED:
            if cast == "bigint":  # the products outgrow 64 bits
                value, cast = value.cast("decimal(19,0)") * squared.cast("decimal(19,0)"), "decimal(38,0)"
            else:
                value = value * squared
        return F.when(real, value).otherwise(F.lit(default)).cast(cast).alias(name)

    return agg.select(
        *extra,
        "player_id",
        "date_utc",
        "balance_day_start",
        F.when(real, F.col("balance_day_end")).alias("balance_day_end"),
        measure("matches_played", 0, "bigint"),
        measure("total_matches_duration", 0, "bigint"),
        measure("matches_won_reward", 0, "bigint"),
        measure("matches_claimed", 0, "bigint"),
        measure("coins_sink_tournaments", 0, "bigint"),
        measure("coins_source_tournaments", 0, "bigint"),
        measure("max_score", 0, "bigint"),
        measure("avg_score", 0.0, "double"),
        measure("max_position", 0, "bigint"),
        measure("avg_position", 0.0, "double"),
        measure("max_reward_won_streak", 0, "bigint"),
        measure("max_losing_streak", 0, "bigint"),
        measure("revenue", 0, REVENUE_TYPE),
        measure("coins_source_purchases", 0, "bigint"),
    )


def daily_player_fact_as_written(ev: DataFrame) -> DataFrame:
    return daily_player_fact(ev, mode="as_written")
