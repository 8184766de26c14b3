"""Daily leaderboards of every tournament, kept current while event files arrive.

Scores only add up: a player's best can rise or be reached earlier, never the reverse.  Who
is not among the first ten now can only get there by a score still to come.  So the boards
themselves are all the state there is, and late rows count however late they are.  Merging
a batch once more changes nothing, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playfacts.functions.clock import epoch_micros
from playfacts.functions.joins import join_on
from playfacts.functions.kinds import is_finish
from playfacts.plans.sinks import merge_upsert, read_table
from playfacts.plans.storage import table_exists

PLACES = 10
BOARD = ["tournament_id", "date_utc"]
LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("tournament_id", T.LongType()), T.StructField("date_utc", T.DateType()),
    T.StructField("player_id", T.LongType()), T.StructField("place", T.LongType()),
    T.StructField("best_score", T.LongType()), T.StructField("reached_at", T.TimestampNTZType()),
])


def scores(ev: DataFrame) -> DataFrame:
    """The scores that count, as entries without a place."""
    return ev.where(is_finish()).select(*BOARD, "player_id", F.col("score").alias("best_score"), F.col("timestamp_utc").alias("reached_at")).dropna(
        subset=[*BOARD, "player_id", "best_score"])


def leaderboards(entries: DataFrame) -> DataFrame:
    """The first ``PLACES`` places of each board; players with equal score and time share one."""
    best = F.max(F.struct("best_score", -epoch_micros(F.col("reached_at")), "reached_at")).alias("best")
    players = entries.groupBy(*BOARD, "player_id").agg(best).select(*BOARD, "player_id", "best.best_score", "best.reached_at")
    place = F.rank().over(Window.partitionBy(*BOARD).orderBy(F.desc("best_score"), F.asc_nulls_last("reached_at")))
    return players.withColumn("place", place).where(F.col("place") <= PLACES).select(*(
        F.col(f.name).cast(f.dataType) for f in LEADERBOARD_SCHEMA))


def merge_scores(spark: SparkSession, ev: DataFrame, location: str) -> None:
    """Bring the stored boards up to date with new events; boards without new scores stay as they are."""
    new = leaderboards(scores(ev))
    entries = new
    if table_exists(spark, location):
        stored = read_table(spark, location, LEADERBOARD_SCHEMA)
        entries = new.unionByName(join_on(stored, new.select(*BOARD), BOARD, "left_semi"))
    merge_upsert(spark, leaderboards(entries), location, BOARD, LEADERBOARD_SCHEMA, check_unique=False)


def run_leaderboard_stream(spark: SparkSession, events: DataFrame, location: str, checkpoint: str):
    """Start the stream that maintains the boards at ``location``; it stops when all files there are have been read."""
    def each(batch: DataFrame, batch_id: int) -> None:
        merge_scores(spark, batch, location)

    return events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
