"""Clean the event log, and show how far totals reported from it as delivered were off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playfacts.functions.kinds import CLAIM, PURCHASE, canonical_name, is_any, is_join, is_purchase
from playfacts.sources.events import EVENT_COLUMNS

_TOTALS = {"revenue": "decimal(22,2)", "coins_sink": "bigint", "coins_source": "bigint"}


def mended_events(ev: DataFrame) -> DataFrame:
    """Each event under the name it was meant to have and on the day of its time; copies stay."""
    return ev.withColumns({
        "event_name": F.coalesce(canonical_name(), F.col("event_name")),
        "date_utc": F.to_date("timestamp_utc"),
    }).select(*EVENT_COLUMNS)


def _daily_totals(ev: DataFrame, suffix: str) -> DataFrame:
    return ev.groupBy("date_utc").agg(
        F.sum(F.when(is_purchase(), F.col("price_usd"))).alias(f"revenue_{suffix}"),
        F.sum(F.when(is_join(), F.col("coins_spent"))).alias(f"coins_sink_{suffix}"),
        F.sum(F.when(is_any((CLAIM, PURCHASE)), F.col("coins_claimed"))).alias(f"coins_source_{suffix}"),
    )


def restated_daily_totals(delivered: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Revenue and coin totals of every day of either log, side by side (a NULL day is a day too)."""
    both = _daily_totals(delivered, "reported").unionByName(_daily_totals(cleaned, "restated"), allowMissingColumns=True)
    totals = [F.coalesce(F.max(f"{name}_{log}"), F.lit(0)).cast(kind).alias(f"{name}_{log}")
              for name, kind in _TOTALS.items() for log in ("reported", "restated")]
    return both.groupBy("date_utc").agg(*totals)
