"""A refresh of games computes anew only games of rooms in which something has changed."""

import datetime as dt

import pytest

from playfacts.functions.clock import hourly_window
from playfacts.operators.games import games_fact
from playfacts.plans import refresh, room_days, sinks
from playfacts.plans.storage import fresh_location
from playfacts.schemas import GAMES_SCHEMA
from tests.events import event, frame

JOIN, FINISH = "tournamentJoined", "tournamentFinished"
FIRST, SECOND = "2024-01-12 12:05:00", "2024-01-12 13:05:00"


@pytest.fixture()
def ev(spark):
    old = [event(day * 10 + p, f"2024-01-{day:02} 09:00:00", JOIN, p, 100, day, tournament=1, fee=5) for day in range(1, 12) for p in (1, 2)]
    return frame(spark, old + [
        event(200, "2024-01-11 23:00:00", JOIN, 1, 100, None, tournament=1, fee=5),
        event(201, "2024-01-12 11:30:00", JOIN, 3, 100, 11, tournament=1, fee=5),
        # after the first run: a score in the room of the 11th, and a room-less event that changes no game
        event(202, "2024-01-12 12:30:00", FINISH, 1, None, 11, tournament=1, score=7),
        event(203, "2024-01-12 12:40:00", "purchase", 1, 50, None),
        # late: belongs to a room that no window touches any more
        event(204, "2024-01-05 10:00:00", FINISH, 1, None, 5, tournament=1, score=9, arrived="2024-01-12 12:50:00"),
    ])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def start(spark, ev):
    location = fresh_location(spark, "games")
    refresh.refresh_games(spark, ev.where("event_id <= 201"), location, FIRST)
    return location


def test_only_changed_rooms_and_their_days_are_read(spark, ev):
    location = start(spark, ev)
    index_at = room_days.index_location(location)
    room_days.add_arrivals(ev, index_at, SECOND, room_days.last_run(spark, index_at))
    touched = refresh.touched_rooms(hourly_window(ev, SECOND))
    found = room_days.outdated(spark, index_at, touched)
    days = [dt.date(2024, 1, 11), dt.date(2024, 1, 12)]
    assert [r.room_id for r in found.rooms.collect()] == [11]
    assert sorted(found.write) == sorted(found.read) == days


def test_refresh_brings_affected_days_up_to_date(spark, ev):
    location = start(spark, ev)
    refresh.refresh_games(spark, ev, location, SECOND)
    affected = "date_utc >= '2024-01-11'"
    stored = sinks.read_table(spark, location, GAMES_SCHEMA)
    assert rows(stored.where(affected)) == rows(games_fact(ev).where(affected))
    assert rows(stored.where(f"not {affected}")) == rows(games_fact(ev.where("event_id <= 201")).where(f"not {affected}"))
    # a later event touches room 5, whose late score is then taken in too
    again = ev.union(frame(spark, [event(205, "2024-01-12 13:30:00", FINISH, 2, None, 5, tournament=1, score=1)]))
    refresh.refresh_games(spark, again, location, "2024-01-12 14:05:00")
    assert rows(sinks.read_table(spark, location, GAMES_SCHEMA)) == rows(games_fact(again))


def test_a_day_lost_by_a_stopped_run_is_computed_in_full(spark, ev, monkeypatch):
    location = start(spark, ev)

    def stop_halfway(df, place, partition_by, cluster_by):
        sinks.overwrite_partitions(df.where("room_id = -1 or player_id = 3"), place, partition_by, cluster_by)
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "overwrite_partitions", stop_halfway)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_games(spark, ev, location, SECOND)
    monkeypatch.undo()
    refresh.refresh_games(spark, ev, location, SECOND)
    stored = sinks.read_table(spark, location, GAMES_SCHEMA).where("date_utc >= '2024-01-11'")
    assert rows(stored) == rows(games_fact(ev).where("date_utc >= '2024-01-11'"))
