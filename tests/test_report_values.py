"""Reports on one small made-up log, against values worked out by hand.

Players 1 and 2 fill room 3, which closes; player 1 claims the prize a day later and
enters room 4, which stays open.  Player 3's join is misspelt and counts as no join.
"""

import datetime as dt
from decimal import Decimal

import pytest

from playfacts.operators import games, players, quality, reports, rooms
from playfacts.plans import replay
from playfacts.sources.events import split_quarantine
from tests.events import event, frame, ts

J, FIN, C, R = "tournamentJoined", "tournamentFinished", "tournamentRoomClosed", "tournamentRewardClaimed"
D1, D2 = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
T = {"tournament": 7}
LOG = [
    event(1, "2026-04-01 09:00:00", J, 1, 100, 3, fee=10, spent=10, capacity=2, **T),
    event(2, "2026-04-01 09:01:00", J, 2, 50, 3, fee=10, spent=0, capacity=2, **T),
    event(3, "2026-04-01 09:05:00", FIN, 1, 90, 3, duration=60, score=8, **T),
    event(4, "2026-04-01 09:10:00", C, 1, 90, 3, position=0, reward=18, **T),
    event(5, "2026-04-01 09:10:00", C, 2, 50, 3, position=1, reward=5, **T),
    event(6, "2026-04-02 08:00:00", R, 1, 90, 3, coins=18, **T),
    event(7, "2026-04-02 09:00:00", J, 1, 108, 4, fee=10, spent=10, capacity=2, **T),
    event(8, "2026-04-02 10:00:00", "purchase", 2, 50, coins=100, price="1.99"),
    event(9, "2026-04-02 11:00:00", "TournamentJoined ", 3, 20, 4, fee=10, spent=10, capacity=2, **T),
]


@pytest.fixture(scope="module")
def log(spark):
    return frame(spark, LOG)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tournament_and_economy_days(log):
    assert rows(reports.tournament_daily_summary(log)) == [(7, D1, 1, 2, 2, 10, 0), (7, D2, 1, 1, 1, 10, 18)]
    assert rows(reports.coin_economy_daily(log)) == [
        (D1, 2, 0, 10, 0, 0, -10, Decimal("0.00")), (D2, 3, 1, 10, 18, 100, 108, Decimal("1.99"))]


def test_rewards_funnel_and_stale_rooms(log):
    assert rows(reports.unclaimed_rewards(log)) == [(2, 3, 7, 5, ts("2026-04-01 09:10:00"))]
    assert rows(reports.tournament_funnel(log)) == [(7, 3, 1, 2, 1)]
    assert rows(reports.stale_open_rooms(log, "2026-04-03 09:00:00")) == [(4, 7, ts("2026-04-02 09:00:00"), 1)]
    assert rows(reports.stale_open_rooms(log, "2026-04-03 08:59:00")) == []


def test_names_and_quarantine(log):
    profile = {r.event_name: tuple(r)[1:] for r in reports.event_name_profile(log).collect()}
    assert profile["TournamentJoined "] == (1, 1, J, False)
    assert profile[J] == (3, 2, J, True)
    clean, bad = split_quarantine(log)
    assert clean.count() == 8 and [(r.event_id, r.reason) for r in bad.collect()] == [(9, "misspelt_name")]


def test_player_lifetimes_and_room_rollup(log):
    assert rows(reports.player_lifetime(log)) == [
        (1, D1, D2, 2, 2, 0, Decimal("0.00"), -2), (2, D1, D2, 2, 1, 1, Decimal("1.99"), 100),
        (3, D2, D2, 1, 0, 0, Decimal("0.00"), 0)]
    (row,) = reports.tournament_room_summary(rooms.rooms_fact(log)).collect()
    assert (row.rooms, row.closed_rooms, row.full_rooms, row.coins_sink, row.coins_rewards, row.house_margin) == (2, 1, 1, 20, 18, 2)


def test_what_a_run_missed(spark):
    late = event(10, "2026-04-01 09:30:00", J, 4, 20, 5, spent=1, arrived="2026-04-01 12:00:00", **T)
    runs = spark.createDataFrame([(1, "hourly", "success", ts("2026-04-01 10:05:00")), (2, "hourly", "failed", ts("2026-04-01 12:05:00"))],
                                 "run_id long, selector string, status string, started_at timestamp_ntz")
    ev = frame(spark, [*LOG, late])
    assert rows(replay.late_events_report(ev, runs)) == [(D1, 6, 1, 1), (D2, 4, 4, 1)]
    assert rows(replay.run_window_coverage(ev, runs)) == [(1, ts("2026-04-01 10:05:00"), 6, 5, 1, 1)]


def test_checks_report_rows_planted_in_stored_tables(spark, log):
    g, r, p = games.games_fact(log), rooms.rooms_fact(log), players.daily_player_fact(log)
    count = lambda *tables: sorted(x.violations for x in quality.quality_report(spark, *tables, "2026-04-02 12:05:00").collect())
    assert count(g, r, p) == [0] * 6
    assert count(g, r.union(r), p.union(p.where("player_id = 3"))) == [0, 0, 0, 0, 1, 2]
