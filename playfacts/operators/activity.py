"""What players do over time: sessions, cohorts, coin balances and repeated opponents.

A single account can hold a large share of the log.  Its rows are therefore
first summed up in short stretches of time; what is ordered per player after
that has at most one row for each stretch of the calendar.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playfacts.functions.clock import epoch_micros
from playfacts.functions.kinds import CLAIM, CLOSE, PURCHASE, is_any, is_close, is_join, is_kind, is_purchase
from playfacts.plans.storage import materialize

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
LEDGER_MICROS = 60 * 1_000_000

#: Seats, or pairs of players, that one task sums up.
ROWS_A_TASK = 250_000


def _total(value, kind):
    return F.coalesce(F.sum(F.when(kind, F.col(value))), F.lit(0))


def player_sessions(ev: DataFrame) -> DataFrame:
    """One row per play session: a player's rows, each at most 30 minutes after the one before.

    Room closes don't count, since the server writes them for every joiner.  Two rows in the
    same half-hour of the clock always share a session, so half-hours are the units that
    are strung together.
    """
    rows = ev.where(F.col("player_id").isNotNull() & ~is_close()).select(
        "player_id", "timestamp_utc", "event_name", "coins_spent", "coins_claimed", "price_usd",
        F.when(is_join(), F.col("room_id")).alias("room"),
        F.floor(epoch_micros(F.col("timestamp_utc")) / F.lit(SESSION_GAP_MICROS)).alias("half_hour"))
    parts = rows.groupBy("player_id", "half_hour", "room").agg(
        F.min("timestamp_utc").alias("first"),
        F.max("timestamp_utc").alias("last"),
        F.count(F.lit(1)).alias("events"),
        _total("coins_spent", is_join()).alias("coins_spent"),
        _total("coins_claimed", is_any((CLAIM, PURCHASE))).alias("coins_gained"),
        _total("price_usd", is_purchase()).alias("revenue"),
    )
    halves = parts.groupBy("player_id", "half_hour").agg(F.min("first").alias("begin"), F.max("last").alias("end"))
    in_order = Window.partitionBy("player_id").orderBy("half_hour")
    pause = epoch_micros(F.col("begin")) - epoch_micros(F.lag("end").over(in_order))
    opens = halves.withColumn("opens", F.when(F.coalesce(pause > SESSION_GAP_MICROS, F.lit(True)), F.col("begin")))
    sessions = opens.select("player_id", "half_hour", F.max("opens").over(in_order).alias("session_start"))
    seconds = (epoch_micros(F.col("session_end")) - epoch_micros(F.col("session_start"))) / F.lit(1_000_000)
    return (
        parts.join(sessions, ["player_id", "half_hour"])
        .groupBy("player_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
            F.count_distinct("room").alias("rooms_joined"),
            F.sum("coins_spent").alias("coins_spent"),
            F.sum("coins_gained").alias("coins_gained"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        )
        .select("player_id", "session_start", "session_end", F.floor(seconds).alias("duration_seconds"),
                "events", "rooms_joined", "coins_spent", "coins_gained", "revenue")
    )


def player_cohorts(ev: DataFrame) -> DataFrame:
    """Players grouped by their first active day: how many return after how many days, and what they spent.

    On day 0 the whole cohort is active, so that day's count is the cohort's size.
    """
    days = ev.where("player_id is not null and date_utc is not null").groupBy("player_id", "date_utc").agg(
        _total("price_usd", is_purchase()).alias("spent"))
    first = F.min("date_utc").over(Window.partitionBy("player_id"))
    by_day = (
        days.withColumn("cohort_date", first)
        .groupBy("cohort_date", F.date_diff("date_utc", "cohort_date").alias("day_number"))
        .agg(F.count(F.lit(1)).alias("active_players"), F.sum("spent").cast("decimal(22,2)").alias("revenue"))
    )
    so_far = Window.partitionBy("cohort_date").orderBy("day_number").rowsBetween(Window.unboundedPreceding, 0)
    return by_day.select(
        "cohort_date", "day_number", F.first("active_players").over(so_far).alias("cohort_size"), "active_players",
        "revenue", F.sum("revenue").over(so_far).cast("decimal(22,2)").alias("cumulative_revenue"),
    ).select(
        "cohort_date", "day_number", "cohort_size", "active_players",
        (F.col("active_players") / F.col("cohort_size")).alias("retention"),
        "revenue", "cumulative_revenue",
        (F.col("cumulative_revenue").cast("double") / F.col("cohort_size")).alias("revenue_per_player"),
    )


def coin_ledger_audit(ev: DataFrame) -> DataFrame:
    """Per player, how far balance readings differ from the coin movements logged between them.

    ``drift`` is a reading less all coins moved before it; it stays the same while the log
    explains the balance.  It is followed within each minute, then from minute to minute.
    Re-delivered rows lie next to each other in a minute, and only the first counts.
    """
    moved = F.when(is_join(), -F.col("coins_spent")).when(is_any((CLAIM, PURCHASE)), F.col("coins_claimed"))
    minute = Window.partitionBy("player_id", "minute").orderBy("timestamp_utc", "event_id")
    earlier = minute.rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        ev.where("player_id is not null")
        .select("player_id", "timestamp_utc", "event_id", "balance_before", F.coalesce(moved, F.lit(0)).alias("moved"),
                F.floor(epoch_micros(F.col("timestamp_utc")) / F.lit(LEDGER_MICROS)).alias("minute"))
        .withColumn("copy", F.col("event_id").eqNullSafe(F.lag("event_id").over(minute)))
        .withColumn("moved", F.when(F.col("copy"), 0).otherwise(F.col("moved")))
        .withColumn("drift", F.when(~F.col("copy"), F.col("balance_before") - F.coalesce(F.sum("moved").over(earlier), F.lit(0))))
        .withColumn("gap", F.col("drift") - F.last("drift", ignorenulls=True).over(earlier))
    )
    read = F.when(F.col("drift").isNotNull(), F.struct("timestamp_utc", "event_id", "drift"))
    gaps = lambda: [
        F.count(F.when(F.col("gap") != 0, F.lit(1))).alias("breaks"),
        F.sum(F.when(F.col("gap") > 0, F.col("gap")).otherwise(0)).alias("gap_in"),
        F.sum(F.when(F.col("gap") < 0, -F.col("gap")).otherwise(0)).alias("gap_out"),
        F.min(F.when(F.col("gap") != 0, F.col("timestamp_utc"))).alias("first_break"),
    ]
    minutes = rows.groupBy("player_id", "minute").agg(
        F.count("drift").alias("readings"), F.sum("moved").alias("moved"),
        F.min(read).alias("first"), F.max(read).alias("last"), *gaps())
    in_order = Window.partitionBy("player_id").orderBy("minute")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    linked = (
        minutes.withColumn("moved_before", F.coalesce(F.sum("moved").over(before), F.lit(0)))
        .withColumn("closing", F.col("last.drift") - F.col("moved_before"))
        .withColumn("gap", F.col("first.drift") - F.col("moved_before") - F.last("closing", ignorenulls=True).over(before))
        .withColumn("timestamp_utc", F.col("first.timestamp_utc"))
    )
    across = [c.alias(f"{name}_across") for c, name in zip(gaps(), ("breaks", "gap_in", "gap_out", "first_break"), strict=True)]
    players = linked.groupBy("player_id").agg(
        F.sum("readings").alias("readings"), F.sum("breaks").alias("breaks"), F.sum("gap_in").alias("gap_in"),
        F.sum("gap_out").alias("gap_out"), F.min("first_break").alias("first_break"), *across)
    return players.where("readings > 0").select(
        "player_id", "readings",
        (F.col("breaks") + F.col("breaks_across")).alias("breaks"),
        (F.col("gap_in") + F.col("gap_in_across")).alias("coins_unexplained_in"),
        (F.col("gap_out") + F.col("gap_out_across")).alias("coins_unexplained_out"),
        F.least("first_break", "first_break_across").alias("first_break_time"),
    )


def _dealt(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys``, to more tasks the more there are, since a task holds its sums in memory."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, ceil(count / ROWS_A_TASK))
    return rows.repartition(tasks, *keys)


def repeat_opponents(ev: DataFrame) -> DataFrame:
    """Pairs of players who entered at least two of the same rooms, and who placed better how often.

    A room seats a few players, so it has few pairs.  Rows are never brought together by
    player alone: one account can hold a large share of all seats.
    """
    rows = ev.where((is_join() | is_close()) & F.col("player_id").isNotNull() & F.col("room_id").isNotNull()).select(
        "room_id", "player_id", is_join().alias("joined"), F.when(is_kind(CLOSE), F.col("position")).alias("place"))
    seats = materialize(
        _dealt(rows, ev.count(), "room_id", "player_id")
        .groupBy("room_id", "player_id")
        .agg(F.max("joined").alias("joined"), F.min("place").alias("place"))
        .where("joined")
        .drop("joined")
    )
    count = seats.groupBy("room_id").count().agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0
    by_room = _dealt(seats, count, "room_id")
    a, b = (by_room.select("room_id", F.col("player_id").alias(f"player_{side}"), F.col("place").alias(f"place_{side}")) for side in "ab")
    pairs = a.join(b, "room_id").where("player_a < player_b").drop("room_id")
    return (
        _dealt(pairs, count, "player_a", "player_b")
        .groupBy("player_a", "player_b")
        .agg(
            F.count(F.lit(1)).alias("rooms_together"),
            F.count(F.when(F.col("place_a") < F.col("place_b"), F.lit(1))).alias("a_ahead"),
            F.count(F.when(F.col("place_b") < F.col("place_a"), F.lit(1))).alias("b_ahead"),
        )
        .where("rooms_together > 1")
    )
