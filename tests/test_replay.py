"""A replay of logged runs equals applying the same runs one at a time with
the single-run refresh, whatever the chunking, and resumes after a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playfacts.functions.clock import arrived_by
from playfacts.jobs import events_path, runs_path
from playfacts.plans import refresh, replay, sinks
from playfacts.plans.storage import fresh_location
from playfacts.schemas import GAMES_SCHEMA, PLAYER_DAYS_SCHEMA, ROOMS_SCHEMA
from playfacts.sources.events import read_events
from tests.compare import rows_of
from tests.events import event, frame


def _rows(df):
    cols = df.columns
    out = rows_of([r.asDict() for r in df.collect()], cols)
    return sorted(out, key=lambda row: tuple((x is None, str(x)) for x in row))


def _runs(spark, folder, selector, lo, hi):
    runs = replay.successful_runs(spark.read.parquet(runs_path(folder)), selector)
    return [(i, t) for i, t in runs if lo <= t <= hi]


CASES = [
    ("games", "hourly", replay.replay_games, refresh.refresh_games, "corrected", GAMES_SCHEMA),
    ("rooms", "hourly", replay.replay_rooms, refresh.refresh_rooms, "corrected", ROOMS_SCHEMA),
    ("games-legacy", "hourly", replay.replay_games_as_written, refresh.refresh_games, "as_written",
     GAMES_SCHEMA),
    ("rooms-legacy", "hourly", replay.replay_rooms_as_written, refresh.refresh_rooms, "as_written",
     ROOMS_SCHEMA),
    ("player-days", "daily", replay.replay_daily_player, refresh.refresh_daily_player, "corrected",
     PLAYER_DAYS_SCHEMA),
]


@pytest.mark.parametrize("name,selector,replay_fn,refresh_fn,mode,schema", CASES,
                         ids=[c[0] for c in CASES])
def test_replay_equals_runs_applied_in_order(spark, odd, name, selector, replay_fn, refresh_fn,
                                             mode, schema):
    ev = read_events(spark, events_path(odd))
    if selector == "hourly":
        runs = _runs(spark, odd, selector, dt.datetime(2026, 4, 9, 19), dt.datetime(2026, 4, 10, 13))
    else:
        runs = _runs(spark, odd, selector, dt.datetime(2026, 4, 4), dt.datetime(2026, 4, 12))
    assert len(runs) >= 5

    one_by_one = fresh_location(spark, name)
    for _, clock in runs:
        refresh_fn(spark, arrived_by(ev, clock), one_by_one, clock, mode)

    replayed = fresh_location(spark, name)
    stop = len(runs) // 2
    replay_fn(spark, ev, runs[:stop], replayed, chunk_runs=2)   # stops part-way
    replay_fn(spark, ev, runs, replayed, chunk_runs=3)          # resumes after its last chunk

    expected = _rows(sinks.read_table(spark, one_by_one, schema))
    got = _rows(sinks.read_table(spark, replayed, schema))
    assert len(got) == len(expected)
    assert got == expected


def test_a_replay_stopped_after_a_write_does_not_repeat_it(spark, odd, monkeypatch):
    unnamed = [event(-h, f"2026-04-09 {h}:30:00", "tournamentJoined", 1, 100, None, tournament=1) for h in (20, 22)]
    ev = read_events(spark, events_path(odd)).unionByName(frame(spark, unnamed))
    runs = _runs(spark, odd, "hourly", dt.datetime(2026, 4, 9, 19), dt.datetime(2026, 4, 10, 13))
    whole, stopped = fresh_location(spark, "rooms"), fresh_location(spark, "rooms")
    replay.replay_rooms_as_written(spark, ev, runs, whole)

    def upsert_and_stop(*args, **options):
        sinks.merge_upsert(*args, **options)
        raise RuntimeError("stopped")

    monkeypatch.setattr(replay, "merge_upsert", upsert_and_stop)
    with pytest.raises(RuntimeError, match="stopped"):
        replay.replay_rooms_as_written(spark, ev, runs, stopped, chunk_runs=9)
    monkeypatch.undo()
    replay.replay_rooms_as_written(spark, ev, runs, stopped, chunk_runs=9)
    table = sinks.read_table(spark, stopped, ROOMS_SCHEMA)
    assert table.where("room_id is null").count() > 1
    assert _rows(table) == _rows(sinks.read_table(spark, whole, ROOMS_SCHEMA))


def test_late_rows_reach_a_room_only_through_a_later_window(spark, odd):
    ev = read_events(spark, events_path(odd))
    runs = _runs(spark, odd, "hourly", dt.datetime(2026, 4, 9, 19), dt.datetime(2026, 4, 10, 13))
    location = fresh_location(spark, "rooms")
    replay.replay_rooms(spark, ev, runs, location)
    table = sinks.read_table(spark, location, ROOMS_SCHEMA)
    # nothing that arrived after the last run can be in the table
    last = runs[-1][1]
    late = ev.where(F.col("ingested_at") > F.lit(str(last)).cast("timestamp_ntz"))
    only_late = late.select("room_id").subtract(
        ev.where(F.col("ingested_at") <= F.lit(str(last)).cast("timestamp_ntz")).select("room_id"))
    assert table.join(only_late, "room_id").count() == 0
