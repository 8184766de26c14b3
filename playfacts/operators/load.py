"""How many games are in play at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playfacts.functions.clock import epoch_micros
from playfacts.functions.kinds import is_finish, is_join

_MINUTE = 60_000_000
_HOUR = 60 * _MINUTE


def _time(hour: str, micros: F.Column) -> F.Column:
    """``micros`` microseconds into an hour counted from 1970."""
    seconds = (micros / F.lit(1_000_000)).cast("decimal(18,6)")
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return start + F.make_dt_interval(F.lit(0), F.col(hour).cast("int"), F.lit(0), seconds)


def peak_games_hourly(ev: DataFrame) -> DataFrame:
    """Per hour with a game in play: how many there were, the most at one moment and when, and the average.

    A game counts from its first join until its last finish.  Starts and ends are summed up
    within each minute, then minutes within each hour, then hours: however busy an hour, only
    the hours themselves, as many as the calendar has, are ever put in one order.
    """
    games = (
        ev.where((is_join() | is_finish()) & F.col("player_id").isNotNull() & F.col("room_id").isNotNull())
        .groupBy("player_id", "room_id")
        .agg(epoch_micros(F.min(F.when(is_join(), F.col("timestamp_utc")))).alias("begin"),
             epoch_micros(F.max(F.when(is_finish(), F.col("timestamp_utc")))).alias("end"))
        .where("end > begin")
    )
    change = lambda at, started, ended: F.struct(F.col(at).alias("at"), F.lit(started).alias("started"), F.lit(ended).alias("ended"))
    moments = (
        games.select(F.inline(F.array(change("begin", 1, 0), change("end", 0, 1))))
        .groupBy("at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
        .withColumn("change", F.col("started") - F.col("ended"))
        .withColumn("hour", F.floor(F.col("at") / F.lit(_HOUR)))
        .withColumn("minute", F.floor(F.col("at") / F.lit(_MINUTE)))
        .withColumn("into", F.col("at") - F.col("hour") * _HOUR)
    )
    on_the_hour = F.col("into") == 0
    minutes = (
        moments.withColumn("level", F.sum("change").over(Window.partitionBy("minute").orderBy("at")))
        .groupBy("hour", "minute")
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"),
             F.sum(F.when(on_the_hour, F.col("change")).otherwise(0)).alias("change_at_start"),
             F.sum(F.when(on_the_hour, F.col("ended")).otherwise(0)).alias("ended_at_start"),
             F.sum(F.col("change") * (F.lit(_HOUR) - F.col("into"))).alias("played"),
             F.max("level").alias("top"), F.max_by(-F.col("into"), F.struct("level", -F.col("into"))).alias("top_into"))
    )
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    sums = ["change", "started", "change_at_start", "ended_at_start", "played"]
    hours = (
        minutes.withColumn("top", F.col("top") + F.coalesce(F.sum("change").over(earlier), F.lit(0)))
        .groupBy("hour")
        .agg(*(F.sum(name).alias(name) for name in sums), F.max(F.struct("top", "top_into")).alias("top"))
    )
    in_order = Window.orderBy("hour")
    carried = F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    strung = hours.select("*", carried.alias("carried"), F.coalesce(F.lead("hour").over(in_order), F.col("hour") + 1).alias("next"))
    busy = strung.select(
        "hour", (F.col("carried") + F.col("started") - F.col("ended_at_start")).alias("games"),
        (F.col("carried") + F.col("change_at_start")).alias("at_start"),
        (F.col("carried") + F.col("top.top")).alias("top"), (-F.col("top.top_into")).alias("top_into"),
        (F.col("carried") + F.col("played") / F.lit(_HOUR)).alias("avg_games"))
    # hours in which no game starts or ends, though some are in play
    level = F.col("carried") + F.col("change")
    quiet = strung.where((level > 0) & (F.col("next") > F.col("hour") + 1)).select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), level.alias("games"), level.alias("at_start"),
        level.alias("top"), F.lit(0).cast("bigint").alias("top_into"), level.cast("double").alias("avg_games"))
    later = F.col("top") > F.col("at_start")
    return busy.union(quiet).where("games > 0").select(
        _time("hour", F.lit(0)).alias("hour_start"), "games",
        F.greatest("top", "at_start").alias("peak_games"),
        _time("hour", F.when(later, F.col("top_into")).otherwise(0)).alias("peak_time"), "avg_games")
