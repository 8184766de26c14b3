"""Results do not depend on the session time zone: timestamps are stored
without zone and every clock is computed from calendar fields."""

import pytest
from playfacts.operators.rooms import rooms_fact
from tests.events import event, frame

ZONE_SENSITIVE = ["hourly_window", "games_fact_as_written", "room_opens", "streak_groups",
                  "daily_player_fact", "late_events_report", "ingest_event_csv",
                  "rooms_hourly_refresh", "games_schedule_replay"]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    # a zone with a daylight-saving jump inside the data's span (8 March 2026)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_room_open_across_the_skipped_hour(new_york):
    rows = [event(1, "2026-03-08 02:50:00", "tournamentJoined", 5, 10, 7),
            event(2, "2026-03-08 03:10:00", "tournamentRoomClosed", 5, 10, 7)]
    assert [r.room_open_duration for r in rooms_fact(frame(new_york, rows)).collect()] == [20.0]
