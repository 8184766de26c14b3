"""What players went through before they bought something."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playfacts.functions.clock import epoch_micros
from playfacts.functions.kinds import CLOSE, PURCHASE, is_any, is_close, is_purchase

_HOUR_MICROS = 3_600_000_000
_NO_HOUR = -(10**9)  # rows without a time come before all others


def purchase_lead_up(ev: DataFrame) -> DataFrame:
    """Per purchase: matches since the last one, the losing streak, coins left and time since the last match.

    A player's closes are numbered, first within each hour and then by the closes of earlier
    hours.  "Since" is a difference of two such numbers, so no task orders a player's whole past.
    """
    keys = ["player_id", "hour"]
    in_order = Window.partitionBy(*keys).orderBy("timestamp_utc", "event_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    match = F.when(is_close(), F.struct("timestamp_utc", "event_id", "room_id"))
    rows = (
        ev.where(is_any((CLOSE, PURCHASE)) & F.col("player_id").isNotNull())
        .select("event_id", "player_id", "timestamp_utc", "event_name", "price_usd", "balance_before", "room_id", "position")
        .distinct()
        .withColumn("hour", F.coalesce(F.floor(epoch_micros(F.col("timestamp_utc")) / F.lit(_HOUR_MICROS)), F.lit(_NO_HOUR)))
        .withColumn("closes", F.count_if(is_close()).over(so_far))
        .withColumn("purchases", F.count_if(is_purchase()).over(so_far))
        .withColumn("bought", F.when(is_purchase(), F.col("closes")))
        .withColumn("won", F.when(is_close() & (F.col("position") == 0), F.col("closes")))
        .withColumn("match", match)
    )
    recent = rows.select("*", *(F.last(name, ignorenulls=True).over(earlier).alias(f"last_{name}") for name in ("bought", "won", "match")))
    before = Window.partitionBy("player_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*keys).agg(*(F.max(name).alias(name) for name in ("closes", "purchases", "bought", "won", "match")))
    hours = hours.select(*keys, "bought", "won", "match", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"past_{n}") for n in ("closes", "purchases")))
    carried = hours.select(
        *keys, "past_closes", "past_purchases",
        F.last(F.col("bought") + F.col("past_closes"), ignorenulls=True).over(before).alias("past_bought"),
        F.last(F.col("won") + F.col("past_closes"), ignorenulls=True).over(before).alias("past_won"),
        F.last("match", ignorenulls=True).over(before).alias("past_match"),
    )

    def closes_since(name: str) -> F.Column:
        number = F.coalesce(F.col(f"last_{name}") + F.col("past_closes"), F.col(f"past_{name}"), F.lit(0))
        return F.col("closes") + F.col("past_closes") - number

    pause = epoch_micros(F.col("purchase_time")) - epoch_micros(F.col("last.timestamp_utc"))
    return (
        recent.where(is_purchase()).join(carried, keys)
        .withColumn("last", F.coalesce("last_match", "past_match"))
        .withColumnRenamed("timestamp_utc", "purchase_time")
        .select("event_id", "player_id", "purchase_time", "price_usd", "balance_before",
                (F.col("purchases") + F.col("past_purchases")).alias("purchase_number"),
                closes_since("bought").alias("matches_since_purchase"),
                closes_since("won").alias("losing_streak"),
                F.col("last.room_id").alias("last_room_id"),
                F.floor(pause / F.lit(1_000_000)).alias("seconds_since_close"))
    )
