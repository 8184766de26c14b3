"""Win and loss runs of each player-day.

A close is a win when its position is 0 and a loss otherwise (NULL included).
Within a player-day, closes are ordered by ``timestamp_utc`` then ``event_id``
(rows equal in both are identical copies, so their order is immaterial).
A *streak start* is a win whose previous close is a loss or absent; the
*streak group* of a close is the running count of starts up to it, so each
group is one run of wins followed by the losses after it; grouping by
``(streak_group, is_win)`` then gives the length of every run.

The longest runs of a day (``run_lengths``, ``daily_streaks``) come from one ordered scan of each
player-day, which needs a single shuffle; the largest player-day lies in one task, sorted
in bounded memory.

``streak_groups`` marks every close.  A plain window over ``(player_id, date_utc)`` would sort a whole player-day in
one task, and one account (a house bot, say) can own a large share of all
closes.  The ordered scan is therefore split into chunks of one minute of
``timestamp_utc``:

1. a window per ``(player, day, chunk)`` computes the lag and running count of
   starts *as if* the chunk began the day;
2. a per-chunk summary (first and last result, starts) goes through a second
   window per ``(player, day)`` over at most 1,440 chunk rows per day, which
   fixes the first row of each chunk (a win that continues the previous
   chunk's run is not a start) and gives each chunk its offset;
3. the offsets join back on the chunk key.

There every task sorts at most one minute of one player's closes, and the
output equals the single ordered scan exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playfacts.functions.clock import order_key
from playfacts.functions.kinds import is_close
from playfacts.functions.sizes import row_tasks

DAY_KEYS = ["player_id", "date_utc"]
RESULT_COLUMNS = ["player_id", "date_utc", "room_id", "timestamp_utc", "event_id", "is_win"]
_ORDER = ["timestamp_utc", "event_id"]


def match_results(ev: DataFrame) -> DataFrame:
    """Every room close labelled ``is_win`` 1 (position 0) or 0 (anything else)."""
    return match_results_with(ev, DAY_KEYS)


def _chunk(ts: F.Column) -> F.Column:
    """Minutes since the epoch of ``ts``: monotone in time, 1,440 per day."""
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(1440)
        + F.hour(ts) * F.lit(60)
        + F.minute(ts)
    )


def streak_groups(ev: DataFrame, keys=DAY_KEYS) -> DataFrame:
    """Each close with ``streak_start`` and ``streak_group`` within its player-day.

    ``keys`` names the grouping of runs (a player-day by default); any extra
    key columns must be present in ``ev`` and are carried through.
    """
    keys = list(keys)
    results = match_results_with(ev, keys)
    results = results.withColumn("_chunk", _chunk(F.col("timestamp_utc")))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*_ORDER)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("is_win").over(in_chunk)
    local = (
        results.withColumn("_first", prev.isNull())
        .withColumn(
            "_guess",
            F.when((F.col("is_win") == 1) & (prev.isNull() | (prev == 0)), F.lit(1)).otherwise(F.lit(0)),
        )
        .withColumn("_local", F.sum("_guess").over(running))
    )
    key = order_key(*_ORDER)
    chunks = local.groupBy(*keys, "_chunk").agg(
        F.min_by("is_win", key).alias("_first_win"),
        F.max_by("is_win", key).alias("_last_win"),
        F.sum("_guess").alias("_guesses"),
    )
    by_day = Window.partitionBy(*keys).orderBy("_chunk")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        chunks.withColumn(
            "_fix",
            F.when(
                (F.col("_first_win") == 1) & (F.lag("_last_win").over(by_day) == 1), F.lit(-1)
            ).otherwise(F.lit(0)),
        )
        .withColumn(
            "_offset",
            F.coalesce(F.sum(F.col("_guesses") + F.col("_fix")).over(before), F.lit(0)),
        )
        .select(*[F.col(k).alias(f"_c_{k}") for k in keys + ["_chunk"]], "_fix", "_offset")
    )
    on = None
    for k in keys + ["_chunk"]:
        part = F.col(k).eqNullSafe(F.col(f"_c_{k}"))
        on = part if on is None else on & part
    joined = local.join(chunks, on, "inner")
    extra = [c for c in RESULT_COLUMNS if c not in keys]
    return joined.select(
        *keys,
        *extra,
        (F.col("_guess") + F.when(F.col("_first"), F.col("_fix")).otherwise(F.lit(0)))
        .cast("int")
        .alias("streak_start"),
        (F.col("_offset") + F.col("_local") + F.col("_fix")).cast("bigint").alias("streak_group"),
    )


def match_results_with(ev: DataFrame, keys) -> DataFrame:
    """``match_results`` carrying any extra grouping columns in ``keys``."""
    extra = [k for k in keys if k not in RESULT_COLUMNS]
    return ev.where(is_close()).select(
        *extra,
        *RESULT_COLUMNS[:-1],
        F.when(F.col("position") == 0, F.lit(1)).otherwise(F.lit(0)).alias("is_win"),
    )


def streak_starts(ev: DataFrame) -> DataFrame:
    """Each close with ``streak_start``: 1 for a win after a loss or at day start."""
    return streak_groups(ev).select(*RESULT_COLUMNS, "streak_start")


def streak_lengths(ev: DataFrame, keys=DAY_KEYS) -> DataFrame:
    """Length of every winning and losing run per player-day."""
    keys = list(keys)
    return (
        streak_groups(ev, keys)
        .groupBy(*keys, "streak_group", "is_win")
        .agg(F.count(F.lit(1)).alias("streak_length"))
    )


def run_lengths(ev: DataFrame, keys=DAY_KEYS) -> DataFrame:
    """``ev`` with ``win_run`` and ``loss_run``: at each close, how long its run is up to there (NULL elsewhere).

    The largest of them is the longest run of a player-day.  Rows are dealt out by ``keys``, so
    that groupings by them, or by more columns, need no further shuffle; to more tasks the longer the log is.
    """
    ev = ev.repartition(row_tasks(ev), *keys)
    won = F.when(is_close(), F.coalesce(F.col("position") == 0, F.lit(False)))
    in_day = Window.partitionBy(*keys).orderBy(is_close(), *_ORDER)
    placed = ev.withColumn("_place", F.row_number().over(in_day)).withColumn("_turn", ~won.eqNullSafe(F.lag(won).over(in_day)))
    start = F.last(F.when(F.col("_turn"), F.col("_place")), ignorenulls=True).over(
        in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    length = (F.col("_place") - start + 1).cast("bigint")
    return (
        placed.withColumn("_length", length)
        .withColumn("win_run", F.when(won, F.col("_length")))
        .withColumn("loss_run", F.when(~won, F.col("_length")))
        .drop("_place", "_turn", "_length")
    )


def daily_streaks(ev: DataFrame, keys=DAY_KEYS) -> DataFrame:
    """Longest winning and losing run per player-day (0 when there is none)."""
    return run_lengths(ev.where(is_close()), keys).groupBy(*keys).agg(
        F.coalesce(F.max("win_run"), F.lit(0)).cast("bigint").alias("max_reward_won_streak"),
        F.coalesce(F.max("loss_run"), F.lit(0)).cast("bigint").alias("max_losing_streak"),
    )
