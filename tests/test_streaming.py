"""Streams over event files arriving in several batches, with a stop and a
restart, end equal to the full corrected builds."""

from pyspark.sql import functions as F

from playfacts import jobs
from playfacts.jobs import events_path, uploads_path
from playfacts.operators import games, players, rooms
from playfacts.plans import sinks
from playfacts.plans.storage import fresh_location
from playfacts.schemas import GAMES_SCHEMA, PLAYER_DAYS_SCHEMA, ROOMS_SCHEMA
from playfacts.sources.events import read_events
from playfacts.sources.uploads import ingest_upload_lines
from playfacts.streaming import leaderboards, refresh_stream, uploads_stream
from tests.test_replay import _rows


def _arrival_chunks(ev, parts):
    """The log cut into ``parts`` pieces in arrival order, oldest first."""
    staged = ev.withColumn("_arrival", F.unix_micros(F.col("ingested_at").cast("timestamp")))
    bounds = staged.approxQuantile("_arrival", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + bounds + [float("inf")]
    return [
        staged.where((F.col("_arrival") > edges[i]) & (F.col("_arrival") <= edges[i + 1]))
        .drop("_arrival")
        for i in range(parts)
    ]


def _arrive(chunk, folder, i):
    chunk.coalesce(1).write.parquet(f"{folder}/part={i:03d}")


CASES = {
    "rooms": (rooms.rooms_fact, ROOMS_SCHEMA),
    "games": (games.games_fact, GAMES_SCHEMA),
    "player_days": (players.daily_player_fact, PLAYER_DAYS_SCHEMA),
}


def test_one_stream_with_restart_keeps_all_facts_equal_to_full_builds(spark, odd):
    ev = read_events(spark, events_path(odd))
    chunks = _arrival_chunks(ev, 4)
    source = fresh_location(spark, "arrivals")
    store, ckpt = fresh_location(spark, "store"), fresh_location(spark, "ckpt")
    targets = {table: fresh_location(spark, table) for table in CASES}
    # the two oldest files arrive; the first session takes one per micro-batch, then stops
    _arrive(chunks[0], source, 0)
    _arrive(chunks[1], source, 1)
    first = refresh_stream.event_stream(spark, source, file_glob="*.parquet",
                                        max_files_per_trigger=1)
    refresh_stream.run_refresh_stream(spark, first, targets, store, ckpt).awaitTermination()
    # later files arrive; a restart from the same checkpoint consumes only them
    _arrive(chunks[2], source, 2)
    _arrive(chunks[3], source, 3)
    rest = refresh_stream.event_stream(spark, source, file_glob="*.parquet", max_files_per_trigger=2)
    refresh_stream.run_refresh_stream(spark, rest, targets, store, ckpt).awaitTermination()
    for table, (build, schema) in CASES.items():
        got = _rows(sinks.read_table(spark, targets[table], schema))
        expected = _rows(build(ev).select(*schema.fieldNames()))
        assert got == expected, table


def test_upload_stream_equals_batch_parse(spark, odd):
    lines = spark.read.parquet(uploads_path(odd))
    source = fresh_location(spark, "upload-arrivals")
    early = F.col("line_no") % 3 != 0
    lines.where(early).repartition(2).write.parquet(f"{source}/u=000")
    events_at, quarantine_at, ckpt = (fresh_location(spark, n) for n in ("ev", "bad", "ckpt"))
    stream = uploads_stream.upload_stream(spark, source, file_glob="*.parquet", max_files_per_trigger=1)
    uploads_stream.run_upload_stream(spark, stream, events_at, quarantine_at, ckpt).awaitTermination()
    lines.where(~early).coalesce(1).write.parquet(f"{source}/u=001")
    again = uploads_stream.upload_stream(spark, source, file_glob="*.parquet")
    uploads_stream.run_upload_stream(spark, again, events_at, quarantine_at, ckpt).awaitTermination()
    good, bad = ingest_upload_lines(lines)
    assert _rows(uploads_stream.read_parsed(spark, events_at)) == _rows(good)
    assert spark.read.parquet(quarantine_at).count() == bad.count()


def _in_folders(spark, source):
    """The tables of ``source`` stored as folders of three files each."""
    folder = fresh_location(spark, "tables")
    for path in (events_path, uploads_path):
        spark.read.parquet(path(source)).repartition(3).write.parquet(path(folder))
    return folder


def test_upload_stream_reads_a_table_stored_as_a_folder(spark, odd):
    got = jobs.stream_ingest_uploads(spark, _in_folders(spark, odd))
    assert _rows(got) == _rows(ingest_upload_lines(spark.read.parquet(uploads_path(odd)))[0])


def test_leaderboard_stream_reads_a_log_stored_as_a_folder(spark, odd):
    got = jobs.stream_leaderboards(spark, _in_folders(spark, odd))
    best = leaderboards.leaderboards(leaderboards.scores(read_events(spark, events_path(odd))))
    assert _rows(got) == _rows(best) and got.count()


def _assert_streams_a_folder(spark, source, job, table):
    build, schema = CASES[table]
    expected = build(read_events(spark, events_path(source))).select(*schema.fieldNames())
    assert _rows(job(spark, _in_folders(spark, source))) == _rows(expected)


def test_player_day_stream_reads_a_log_stored_as_a_folder(spark, odd):
    _assert_streams_a_folder(spark, odd, jobs.stream_refresh_daily_player, "player_days")


def test_game_stream_reads_a_log_stored_as_a_folder(spark, odd):
    _assert_streams_a_folder(spark, odd, jobs.stream_refresh_games, "games")


def test_room_stream_reads_a_log_stored_as_a_folder(spark, odd):
    _assert_streams_a_folder(spark, odd, jobs.stream_refresh_rooms, "rooms")
