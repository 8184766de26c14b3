"""A small hand-worked case: two rooms, three players, a game crossing
midnight, a claim and a purchase.  Expected values were worked out by hand
from the definitions of the facts in both modes."""

import datetime as dt
from decimal import Decimal

import pytest

from playfacts.functions.clock import arrived_by
from playfacts.operators import games, players, rooms
from playfacts.plans import refresh, sinks
from playfacts.plans.storage import fresh_location
from playfacts.schemas import GAMES_SCHEMA, ROOMS_SCHEMA
from tests.events import event, frame, ts

J, F_, C, R, P = ("tournamentJoined", "tournamentFinished", "tournamentRoomClosed",
                  "tournamentRewardClaimed", "purchase")


def golden_rows():
    t = dict(tournament=7)
    return [
        event(1, "2024-01-15 10:00:00", J, 1, 100, 10, fee=10, spent=10, capacity=2, **t),
        event(2, "2024-01-15 10:01:00", J, 2, 50, 10, fee=10, spent=10, capacity=2, **t),
        event(3, "2024-01-15 10:03:00", F_, 1, 90, 10, duration=180, score=900, **t),
        event(4, "2024-01-15 10:05:00", F_, 2, 40, 10, duration=240, score=400, **t),
        event(5, "2024-01-15 10:06:30", C, 1, 90, 10, score=900, position=0, reward=18, **t),
        event(6, "2024-01-15 10:06:30", C, 2, 40, 10, score=400, position=1, reward=0, **t),
        event(7, "2024-01-15 12:30:00", R, 1, 90, 10, score=900, position=0, reward=18, coins=18, **t),
        event(8, "2024-01-15 13:00:00", P, 1, 108, coins=500, price="4.99"),
        event(9, "2024-01-15 23:50:00", J, 3, 30, 11, fee=10, spent=10, capacity=3, **t),
        event(10, "2024-01-16 00:05:00", J, 2, 40, 11, fee=10, spent=10, capacity=3, **t),
        event(11, "2024-01-16 00:20:00", C, 3, 20, 11, score=700, position=0, reward=15, **t),
    ]


@pytest.fixture(scope="module")
def ev(spark):
    return frame(spark, golden_rows())


def by_key(df, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r.asDict() for r in df.collect()}
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


D15, D16 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)


def test_games_both_modes(ev):
    cor = by_key(games.games_fact(ev), "date_utc", "player_id", "room_id")
    old = by_key(games.games_fact(ev, "as_written", as_of="2024-01-16 01:05:00"),
                 "date_utc", "player_id", "room_id")
    assert len(cor) == len(old) == 4
    g = cor[(D15, 1, 10)]
    assert (g["room_close_time"], g["play_duration"], g["balance_after_claim"], g["score"],
            g["position"], g["reward"], g["did_claim_reward"]) == (
        ts("2024-01-15 10:06:30"), 180, 108, 900, 0, 18, 1)
    assert cor[(D15, 2, 10)]["balance_after_claim"] is None
    assert cor[(D15, 2, 10)]["play_duration"] == 240
    for key in [(D15, 1, 10), (D15, 2, 10)]:
        assert cor[key]["actual_players_in_room"] == 2
        assert old[key]["actual_players_in_room"] == 0
    crossing = cor[(D15, 3, 11)]
    assert (crossing["room_close_time"], crossing["score"], crossing["position"],
            crossing["reward"], crossing["actual_players_in_room"]) == (
        ts("2024-01-16 00:20:00"), 700, 0, 15, 2)
    cut = old[(D15, 3, 11)]
    assert (cut["room_close_time"], cut["score"], cut["position"], cut["reward"],
            cut["actual_players_in_room"]) == (None, None, None, None, 1)
    assert cor[(D16, 2, 11)]["actual_players_in_room"] == 2
    assert old[(D16, 2, 11)]["actual_players_in_room"] == 1
    assert cor[(D16, 2, 11)]["room_close_time"] is None


def test_rooms_both_modes(ev):
    cor = by_key(rooms.rooms_fact(ev), "room_id")
    old = by_key(rooms.rooms_fact(ev, "as_written"), "room_id")
    r10 = cor[10]
    assert (r10["room_open_time"], r10["actual_players"], r10["total_coins_sink"],
            r10["total_coins_rewards"], r10["avg_play_duration"], r10["room_open_duration"],
            r10["is_closed"], r10["is_full"]) == (
        ts("2024-01-15 10:00:00"), 2, 20, 18, 210.0, 6.5, 1, 1)
    assert old[10] == r10
    r11, o11 = cor[11], old[11]
    assert (r11["room_open_time"], r11["actual_players"], r11["total_coins_sink"]) == (
        ts("2024-01-15 23:50:00"), 2, 20)
    assert (o11["room_open_time"], o11["actual_players"], o11["total_coins_sink"]) == (
        ts("2024-01-16 00:05:00"), 4, 40)
    for r in (r11, o11):
        assert (r["total_coins_rewards"], r["avg_play_duration"], r["room_open_duration"],
                r["is_closed"], r["is_full"], r["players_capacity"]) == (0, 0.0, 30.0, 1, 0, 3)


def test_player_days_both_modes(ev):
    cor = by_key(players.daily_player_fact(ev), "player_id", "date_utc")
    old = by_key(players.daily_player_fact(ev, "as_written"), "player_id", "date_utc")
    assert len(cor) == 5
    p1 = cor[(1, D15)]
    assert (p1["balance_day_start"], p1["balance_day_end"], p1["matches_played"],
            p1["total_matches_duration"], p1["matches_won_reward"], p1["matches_claimed"],
            p1["coins_sink_tournaments"], p1["coins_source_tournaments"], p1["max_score"],
            p1["avg_score"], p1["max_position"], p1["avg_position"],
            p1["max_reward_won_streak"], p1["max_losing_streak"], p1["revenue"],
            p1["coins_source_purchases"]) == (
        100, 108, 1, 180, 1, 1, 10, 18, 900, 900.0, 0, 0.0, 1, 0, Decimal("4.99"), 500)
    o1 = old[(1, D15)]
    assert (o1["matches_played"], o1["total_matches_duration"], o1["matches_won_reward"],
            o1["matches_claimed"], o1["coins_sink_tournaments"], o1["coins_source_tournaments"],
            o1["revenue"], o1["coins_source_purchases"]) == (
        25, 4500, 25, 25, 250, 450, Decimal("124.75"), 12500)
    p2 = cor[(2, D15)]
    assert (p2["balance_day_start"], p2["balance_day_end"], p2["matches_played"],
            p2["total_matches_duration"], p2["coins_sink_tournaments"], p2["max_score"],
            p2["max_position"], p2["max_reward_won_streak"], p2["max_losing_streak"]) == (
        50, 40, 1, 240, 10, 400, 1, 0, 1)
    assert (old[(2, D15)]["matches_played"], old[(2, D15)]["total_matches_duration"],
            old[(2, D15)]["coins_sink_tournaments"]) == (9, 2160, 90)
    p3 = cor[(3, D16)]
    assert (p3["matches_played"], p3["matches_won_reward"], p3["max_score"],
            p3["max_reward_won_streak"], p3["balance_day_start"]) == (1, 1, 700, 1, 20)
    assert cor[(3, D15)]["coins_sink_tournaments"] == 10
    assert cor[(2, D16)]["matches_played"] == 0


def _start(spark, ev, name, build, schema):
    location = fresh_location(spark, name)
    build(spark, arrived_by(ev.where("event_id <= 6"), "2024-01-15 11:05:00"), location,
          "2024-01-15 11:05:00")
    return location


def test_room_refresh_keeps_or_loses_a_late_claim(spark, ev):
    for mode, rewards in [("corrected", 18), ("as_written", 0)]:
        def build(s, e, loc, t, mode=mode):
            refresh.refresh_rooms(s, e, loc, t, mode)
        location = _start(spark, ev, "rooms", build, ROOMS_SCHEMA)
        refresh.refresh_rooms(spark, ev.where("event_id <= 8"), location, "2024-01-15 13:05:00", mode)
        table = by_key(sinks.read_table(spark, location, ROOMS_SCHEMA), "room_id")
        assert table[10]["total_coins_rewards"] == rewards, mode


def test_game_refresh_rebuilds_or_truncates_a_day(spark, ev):
    for mode, expected in [("corrected", {(1, 10), (2, 10), (3, 11)}), ("as_written", {(3, 11)})]:
        def build(s, e, loc, t, mode=mode):
            refresh.refresh_games(s, e, loc, t, mode)
        location = _start(spark, ev, "games", build, GAMES_SCHEMA)
        refresh.refresh_games(spark, ev.where("event_id <= 9"), location, "2024-01-16 00:05:00", mode)
        rows = sinks.read_table(spark, location, GAMES_SCHEMA).where("date_utc = '2024-01-15'")
        assert {(r.player_id, r.room_id) for r in rows.collect()} == expected, mode
        # re-running the same refresh changes nothing
        before = sorted(map(tuple, sinks.read_table(spark, location, GAMES_SCHEMA).collect()), key=str)
        refresh.refresh_games(spark, ev.where("event_id <= 9"), location, "2024-01-16 00:05:00", mode)
        after = sorted(map(tuple, sinks.read_table(spark, location, GAMES_SCHEMA).collect()), key=str)
        assert before == after
