"""Room rows from merged states equal those from all events."""

import os

from pyspark.sql import functions as F

from playfacts.functions.clock import arrived_by, ntz
from playfacts.operators import rooms
from playfacts.plans import refresh, sinks
from playfacts.plans.storage import fresh_location
from playfacts.schemas import ROOMS_SCHEMA
from playfacts.sources.events import read_events
from tests.compare import rows_of


def _rows(df):
    return sorted(rows_of([r.asDict() for r in df.collect()], df.columns), key=str)


def test_states_of_parts_give_the_rows_of_all_events(spark, odd):
    ev = read_events(spark, os.path.join(odd, "game_events.parquet"))
    parts = [rooms.room_state(ev.where(F.col("event_id") % 3 == k)) for k in range(3)]
    merged = rooms.merge_room_states(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert _rows(rooms.rooms_from_state(merged)) == _rows(rooms.rooms_fact(ev))
    assert rooms.rooms_from_state(rooms.merge_room_states(rooms.room_state(ev.where("false")))).collect() == []


def test_a_refresh_needs_no_old_events(spark, odd):
    ev = read_events(spark, os.path.join(odd, "game_events.parquet"))
    first, second = "2026-04-10 11:05:00", "2026-04-10 12:05:00"
    whole, recent = fresh_location(spark, "rooms"), fresh_location(spark, "rooms")
    window = refresh.hourly_window(ev, second)
    new = ev.where((F.col("ingested_at") > ntz(first)) | (F.col("timestamp_utc") >= ntz("2026-04-10 10:00:00")))
    for location, later in ((whole, ev), (recent, new)):
        refresh.refresh_rooms(spark, arrived_by(ev, first), location, first)
        for _ in range(2):  # once more changes nothing
            refresh.refresh_rooms(spark, arrived_by(later, second), location, second)
    assert _rows(sinks.read_table(spark, recent, ROOMS_SCHEMA)) == _rows(sinks.read_table(spark, whole, ROOMS_SCHEMA))
    touched = {r.room_id for r in arrived_by(window, second).select("room_id").distinct().collect()}
    wanted = [r for r in _rows(rooms.rooms_fact(arrived_by(ev, second))) if r[0] in touched]
    assert [r for r in _rows(sinks.read_table(spark, whole, ROOMS_SCHEMA)) if r[0] in touched] == wanted
