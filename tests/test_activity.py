"""Player activity, set-up from uploads and repair of stored tables, on hand-worked rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from playfacts.functions.joins import join_on
from playfacts.operators import activity, quality
from playfacts.operators.games import games_fact
from playfacts.operators.players import daily_player_fact
from playfacts.operators.rooms import rooms_fact
from playfacts.plans import repair, setup, sinks
from playfacts.plans.storage import fresh_location, materialize
from playfacts.schemas import GAMES_LAYOUT, GAMES_SCHEMA, PLAYER_DAYS_LAYOUT, PLAYER_DAYS_SCHEMA, ROOMS_SCHEMA
from tests.events import event, frame, ts


def test_sessions_break_after_more_than_thirty_minutes(spark):
    rows = [
        event(1, "2026-03-01 23:50:00", "sessionStarted", 1),
        event(2, "2026-03-02 00:20:00", "tournamentJoined", 1, room=5, spent=10),
        event(3, "2026-03-02 00:20:00", "tournamentJoined", 1, room=5, spent=10),
        event(4, "2026-03-02 00:40:00", "tournamentRoomClosed", 1, room=5),
        event(5, "2026-03-02 00:50:00.000001", "purchase", 1, coins=100, price="1.99"),
        event(6, "2026-03-02 00:50:00.000001", "purchase", None, coins=100, price="1.99"),
    ]
    got = sorted(map(tuple, activity.player_sessions(frame(spark, rows)).collect()))
    assert got == [
        (1, ts("2026-03-01 23:50:00"), ts("2026-03-02 00:20:00"), 1800, 3, 1, 20, 0, Decimal("0.00")),
        (1, ts("2026-03-02 00:50:00.000001"), ts("2026-03-02 00:50:00.000001"), 0, 1, 0, 0, 100, Decimal("1.99")),
    ]


def test_ledger_finds_gaps_and_ignores_copies(spark):
    rows = [
        event(1, "2026-03-01 10:00:00", "tournamentJoined", 1, 100, 5, spent=30),
        event(1, "2026-03-01 10:00:00", "tournamentJoined", 1, 100, 5, spent=30),
        event(2, "2026-03-01 10:00:30", "adWatched", 1, 75),
        event(3, "2026-03-01 12:00:00", "purchase", 1, None, coins=50),
        event(4, "2026-03-03 10:00:00", "adWatched", 1, 115),
        event(5, "2026-03-01 10:00:00", "adWatched", 2),
    ]
    (row,) = activity.coin_ledger_audit(frame(spark, rows)).collect()
    assert tuple(row) == (1, 3, 2, 5, 10, ts("2026-03-01 10:00:30"))


def test_cohorts_count_returning_players(spark):
    rows = [
        event(1, "2026-03-01 10:00:00", "adWatched", 1), event(2, "2026-03-01 10:00:00", "purchase", 2, price="2.00"),
        event(3, "2026-03-03 10:00:00", "purchase", 1, price="3.00"), event(4, "2026-03-03 10:00:00", "adWatched", 3),
    ]
    got = sorted(map(tuple, activity.player_cohorts(frame(spark, rows)).collect()))
    first, third = dt.date(2026, 3, 1), dt.date(2026, 3, 3)
    assert got == [
        (first, 0, 2, 2, 1.0, Decimal("2.00"), Decimal("2.00"), 1.0),
        (first, 2, 2, 1, 0.5, Decimal("3.00"), Decimal("5.00"), 2.5),
        (third, 0, 1, 1, 1.0, Decimal("0.00"), Decimal("0.00"), 0.0),
    ]


def test_pairs_of_a_longer_log_are_summed_up_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(activity, "ROWS_A_TASK", 2, raising=False)
    rows = [event(room * 10 + player, "2026-03-01 10:00:00", "tournamentJoined", player, room=room) for room in (1, 2) for player in range(8)]
    got = activity.repeat_opponents(frame(spark, rows))
    assert got.rdd.getNumPartitions() == 28  # two rooms of 28 pairs each
    assert got.count() == 28 and {r.rooms_together for r in got.collect()} == {2}


def test_opponents_meet_in_two_rooms(spark):
    rows = [event(10 * room + p, "2026-03-01 10:00:00", "tournamentJoined", p, room=room) for room in (1, 2) for p in (1, 2)]
    rows += [event(50, "2026-03-01 10:00:00", "tournamentJoined", 3, room=1)]
    rows += [event(60 + p, "2026-03-01 11:00:00", "tournamentRoomClosed", p, room=1, position=p) for p in (1, 2)]
    assert [tuple(r) for r in activity.repeat_opponents(frame(spark, rows)).collect()] == [(1, 2, 2, 1, 0)]


def test_only_the_last_upload_of_a_file_counts(spark):
    lines = spark.createDataFrame([(1, "a", 1, "old"), (2, "a", 1, "new"), (1, "b", 1, "other")], "upload_id long, file_name string, line_no long, line string")
    assert sorted(r.line for r in setup.latest_uploads(lines).collect()) == ["new", "other"]


def test_repair_mends_stored_tables_once(spark):
    """Tables built before the last events arrived differ on their days; after the repair nothing does."""
    rows = [event(10 * day + p, f"2026-03-0{day} 10:00:00", "tournamentJoined", p, 100, day, tournament=1, fee=5, spent=5, capacity=2) for day in (1, 2) for p in (1, 2)]
    late = [event(90, "2026-03-02 11:00:00", "tournamentFinished", 1, 95, 2, tournament=1, duration=60, score=7),
            event(91, "2026-03-03 11:00:00", "tournamentJoined", 1, 95, 3, tournament=1, fee=5, spent=5, capacity=2)]
    early, ev = frame(spark, rows), frame(spark, rows + late)
    at = {name: fresh_location(spark, f"repair-{name}") for name in ("games", "rooms", "player_days")}
    sinks.write_clustered(games_fact(early), at["games"], *GAMES_LAYOUT)
    sinks.write_clustered(daily_player_fact(early), at["player_days"], *PLAYER_DAYS_LAYOUT)
    sinks.write_keyed(rooms_fact(early), at["rooms"], ["room_id"])
    found = sorted(map(tuple, repair.repair_tables(spark, ev, at).collect()))
    second, third = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    assert found == [
        ("games", second, 2, 0, 1), ("games", third, 1, 1, 0),
        ("player_days", second, 2, 0, 1), ("player_days", third, 1, 1, 0),
        ("rooms", second, 1, 0, 1), ("rooms", third, 1, 1, 0),
    ]
    assert repair.repair_tables(spark, ev, at).count() == 0
    stored = sinks.read_table(spark, at["rooms"], ROOMS_SCHEMA)
    assert join_on(rooms_fact(ev), stored, ["room_id"], "left_anti", null_safe=True).count() == 0


def test_differences_tell_swapped_nulls_and_repeated_or_unexplained_rows(spark):
    columns = "room int, low int, high int, mean double, date_utc date"
    day = dt.date(2026, 3, 1)
    full = spark.createDataFrame([(None, 1, 1, 1.0, day), (1, None, 5, 1.0, day), (2, 1, 1, 3.0, day), (3, 1, 1, None, day), (4, 1, 1, 0.0, day), (5, 1, 1, 1.0, day)], columns)
    stored = spark.createDataFrame([(None, 1, 1, 1.0, day), (1, 5, None, 1.0, day), (2, 1, 1, 3.0 + 1e-12, day), (3, 1, 1, 2.0, day), (4, 1, 1, 0.0, day), (4, 1, 1, 0.0, day), (6, 1, 1, 1.0, day)], columns)
    found = {r.room: (r.state, r.repeated) for r in repair.differences(full, stored, ["room"]).collect()}
    assert found == {None: ("same", False), 1: ("changed", False), 2: ("same", False), 3: ("changed", False),
                     4: ("same", True), 5: ("missing", False), 6: ("extra", False)}


def test_comparing_tables_takes_one_shuffle_of_narrow_rows(spark, capsys):
    ev = frame(spark, [event(1, "2026-03-01 10:00:00", "tournamentJoined", 1, 100, 5, tournament=1)])
    games = materialize(games_fact(ev))
    repair.differences(games, games, ["date_utc", "player_id", "tournament_id", "room_id"]).explain(mode="formatted")
    text = capsys.readouterr().out
    assert text.count(") Exchange\n") == 1 and "Join" not in text


def test_checks_count_a_duplicate_planted_in_a_stored_table(spark):
    ev = frame(spark, [event(1, "2026-03-01 10:00:00", "tournamentJoined", 1, 100, 5, tournament=1)])
    games, days, rooms = (fact(ev) for fact in (games_fact, daily_player_fact, rooms_fact))
    at = fresh_location(spark, "planted")
    sinks.write_clustered(games.select(*GAMES_SCHEMA.fieldNames()).union(games.select(*GAMES_SCHEMA.fieldNames())), at, *GAMES_LAYOUT)
    report = quality.quality_report(spark, sinks.read_table(spark, at, GAMES_SCHEMA), rooms, days.select(*PLAYER_DAYS_SCHEMA.fieldNames()), "2026-03-01 12:00:00")
    assert {r.check_name: r.violations for r in report.collect() if r.violations} == {"games_key_unique": 1}
