"""Keep the fact tables current as event files arrive (Structured Streaming).

The event log is read as a file stream with its explicit schema.  Streaks need
``lag`` and the facts need exact distinct counts, which a streaming aggregate
cannot give, so each micro-batch is handled with batch DataFrames in
``foreachBatch``:

1. the batch's rows are stored in the event store under their batch id and day
   (a dynamic overwrite of those partitions, so a re-executed batch replaces
   its own rows instead of adding them twice);
2. the batch is merged into the stored state of each room, which gives the new
   rows of the rooms it touches; the days it touches are rebuilt from every row
   stored so far.  Both are written as by the scheduled refreshes.

Every step is idempotent and the stream's checkpoint records committed
batches, so a stop and restart neither loses nor repeats a batch, and late
rows are picked up whenever they arrive -- no watermark or state store is
needed.  Once the whole source is consumed each table equals its full
corrected build, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playfacts.operators.games import games_fact_scoped
from playfacts.operators.players import daily_player_fact
from playfacts.plans import versions
from playfacts.plans.refresh import (
    affected_dates,
    date_filter,
    merge_new_events,
    room_states,
    touched_rooms,
    upsert_rooms_from_state,
)
from playfacts.plans.sinks import overwrite_partitions
from playfacts.schemas import GAMES_LAYOUT, PLAYER_DAYS_LAYOUT
from playfacts.sources.events import EVENT_COLUMNS, EVENT_SCHEMA

BATCH_COLUMN = "_batch"
STORE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])


def event_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The event files under ``folder`` as a stream, oldest files first."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def store_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write the batch's rows under its id, replacing any earlier attempt.

    Within a batch rows lie by day, so a rebuild of some days reads only those.
    """
    rows = batch.select(*EVENT_COLUMNS).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    overwrite_partitions(rows, store, [BATCH_COLUMN, "date_utc"], ["room_id"])


def seen_so_far(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """Every row stored by batches up to and including ``batch_id``."""
    return (
        spark.read.schema(STORE_SCHEMA).parquet(store)
        .where(F.col(BATCH_COLUMN) <= batch_id)
        .select(*EVENT_COLUMNS)
    )


def refresh_rooms_batch(spark, batch, batch_id, seen, target) -> None:
    state_at = room_states(target)
    held = versions.current(spark, state_at).holds
    if held is None or held < batch_id:  # else an earlier attempt has merged this batch
        merge_new_events(spark, batch, state_at, batch_id)
    upsert_rooms_from_state(spark, touched_rooms(batch), state_at, target)


def refresh_games_batch(spark, batch, batch_id, seen, target) -> None:
    # affected days form a short control list (calendar days)
    dates = [r.date_utc for r in affected_dates(seen, batch.select("room_id").distinct()).collect()]
    if dates:
        partition_by, cluster_by = GAMES_LAYOUT
        overwrite_partitions(games_fact_scoped(seen, date_filter(dates)), target, partition_by,
                             cluster_by)


def refresh_daily_player_batch(spark, batch, batch_id, seen, target) -> None:
    dates = [r.date_utc for r in batch.select("date_utc").distinct().collect()]
    if dates:
        partition_by, cluster_by = PLAYER_DAYS_LAYOUT
        overwrite_partitions(daily_player_fact(seen.where(date_filter(dates))), target,
                             partition_by, cluster_by)


HANDLERS = {
    "rooms": refresh_rooms_batch,
    "games": refresh_games_batch,
    "player_days": refresh_daily_player_batch,
}


def run_refresh_stream(spark: SparkSession, events: DataFrame, targets: dict, store: str,
                       checkpoint: str, available_now: bool = True):
    """Start the stream that maintains each table in ``targets`` (a mapping of
    "rooms", "games" or "player_days" to its location).

    Each micro-batch is stored once in the event store and then refreshes
    every target.  With ``available_now`` the stream consumes what is there in
    as many micro-batches as the source options give, then stops.
    """
    handlers = {HANDLERS[table]: location for table, location in targets.items()}

    def each(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, store)
        seen = seen_so_far(spark, store, batch_id)
        for handler, location in handlers.items():
            handler(spark, batch, batch_id, seen, location)

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
