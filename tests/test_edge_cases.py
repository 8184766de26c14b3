"""Edge cases on rows built by the test, one behaviour each."""

import datetime as dt

from pyspark.sql import functions as F

from playfacts.functions.clock import hourly_window
from playfacts.operators import games, players, quality, rooms
from playfacts.sources.events import EVENT_SCHEMA
from tests.events import event, frame

J, FIN, C, R = "tournamentJoined", "tournamentFinished", "tournamentRoomClosed", "tournamentRewardClaimed"


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_first_event_with_null_balance_opens_the_day_at_null(spark):
    ev = frame(spark, [event(1, "2026-04-01 09:00:00", "levelUp", 5, None),
                       event(2, "2026-04-01 10:00:00", "levelUp", 5, 70)])
    row = one(players.daily_player_fact(ev))
    assert (row.balance_day_start, row.balance_day_end) == (None, 70)


def test_unknown_event_name_still_makes_a_player_day(spark):
    row = one(players.daily_player_fact(frame(spark, [event(1, "2026-04-01 09:00:00", "shopOpened", 5, 40)])))
    assert (row.balance_day_start, row.balance_day_end, row.matches_played, row.revenue,
            row.avg_score, row.max_losing_streak) == (40, 40, 0, 0, 0.0, 0)


def test_null_player_keeps_only_the_opening_balance(spark):
    ev = frame(spark, [event(1, "2026-04-01 09:00:00", J, None, 40, 3, spent=10),
                       event(2, "2026-04-01 09:05:00", C, None, 30, 3, position=0)])
    for mode in ("corrected", "as_written"):
        row = one(players.daily_player_fact(ev, mode))
        assert (row.balance_day_start, row.balance_day_end, row.coins_sink_tournaments,
                row.matches_played, row.max_reward_won_streak) == (40, None, 0, 0, 0), mode


def test_score_takes_the_best_first_non_null_over_all_choices(spark):
    ev = frame(spark, [
        event(1, "2026-04-01 09:00:00", J, 5, 100, 3, fee=10, capacity=2),
        event(2, "2026-04-01 09:01:00", FIN, 5, 90, 3, score=5),
        event(3, "2026-04-01 09:02:00", FIN, 5, 90, 3, score=None),
        event(4, "2026-04-01 09:03:00", C, 5, 90, 3, score=9, position=1, reward=0),
    ])
    assert one(games.game_score(ev)).score == 9


def test_claim_with_null_coins_counts_as_claimed(spark):
    ev = frame(spark, [event(1, "2026-04-01 09:00:00", J, 5, 100, 3, fee=10, capacity=2),
                       event(2, "2026-04-01 10:00:00", R, 5, 90, 3, coins=None)])
    row = one(games.games_fact(ev))
    assert (row.did_claim_reward, row.balance_after_claim) == (1, 90)


def test_follow_ups_without_a_join_make_no_game_or_room(spark):
    ev = frame(spark, [event(1, "2026-04-01 09:00:00", FIN, 5, 100, 3, duration=60, score=1)])
    assert games.games_fact(ev).count() == 0
    assert rooms.rooms_fact(ev).count() == 0


def test_mixed_capacities_report_the_largest_but_fill_at_the_smallest(spark):
    ev = frame(spark, [event(1, "2026-04-01 09:00:00", J, 5, 100, 3, capacity=2),
                       event(2, "2026-04-01 09:00:05", J, 6, 100, 3, capacity=3)])
    row = one(rooms.rooms_fact(ev))
    assert (row.players_capacity, row.actual_players, row.is_full) == (3, 2, 1)


def test_open_duration_counts_whole_seconds(spark):
    ev = frame(spark, [event(1, "2026-04-01 00:00:00.900000", J, 5, 100, 3, capacity=2),
                       event(2, "2026-04-01 00:01:00.100000", C, 5, 100, 3, position=0)])
    assert one(rooms.rooms_fact(ev)).room_open_duration == 59 / 60


def test_rows_on_the_window_bounds_are_included(spark):
    ev = frame(spark, [event(1, "2026-04-10 10:00:00", "levelUp", 5, 1),
                       event(2, "2026-04-10 12:00:00", "levelUp", 5, 1),
                       event(3, "2026-04-10 12:00:00.000001", "levelUp", 5, 1),
                       event(4, "2026-04-10 09:59:59.999999", "levelUp", 5, 1)])
    got = sorted(r.event_id for r in hourly_window(ev, "2026-04-10 12:05:00").collect())
    assert got == [1, 2]


def test_null_keys_repeat_like_any_other_key(spark):
    ev = frame(spark, [event(1, "2026-04-10 09:00:00", J, None, 1, 3),
                       event(2, "2026-04-10 09:00:01", J, None, 1, 3)])
    row = one(quality.check_unique(ev, ["date_utc", "player_id", "room_id"]))
    assert (row.player_id, row.cnt) == (None, 2)


def test_a_repeat_outside_the_range_fails_only_the_whole_table_check(spark):
    ev = frame(spark, [event(1, "2026-04-01 09:00:00", J, 5, 1, 3),
                       event(2, "2026-04-01 09:00:01", J, 5, 1, 3)])
    assert quality.check_unique(ev, ["date_utc", "player_id", "room_id"]).count() == 1
    assert quality.repeated_joins(ev, "2026-04-10 12:05:00").count() == 0


def test_empty_input_keeps_every_schema(spark):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    for build in (games.games_fact, rooms.rooms_fact, players.daily_player_fact):
        out = build(empty)
        assert out.count() == 0 and len(out.columns) > 10
    assert players.daily_player_fact(empty).schema["revenue"].dataType.simpleString() == "decimal(22,2)"


def test_repeated_rows_count_each_time(spark):
    row = event(1, "2026-04-01 09:00:00", J, 5, 100, 3, spent=10)
    out = one(players.daily_player_fact(frame(spark, [row, row])))
    legacy = one(players.daily_player_fact(frame(spark, [row, row]), "as_written"))
    assert (out.coins_sink_tournaments, legacy.coins_sink_tournaments) == (20, 80)


def test_fill_time_matches_a_brute_force_for_any_bucket_count(spark):
    base = dt.datetime(2026, 4, 1, 9, 0, 0)
    rows, n = [], 0

    def join(player, room, seconds, capacity):
        nonlocal n
        n += 1
        rows.append(event(n, base + dt.timedelta(seconds=seconds), J, player, 100, room, capacity=capacity))

    # Room 3: forty joiners, ties, a repeat join and a NULL player; smallest capacity 5.
    for p in range(40):
        join(p, 3, 100 - 2 * p + (p % 3), 6 if p == 0 else 5)
    join(39, 3, 1, 5)
    join(None, 3, 0, 5)
    join(7, 4, 0, None)  # no stated capacity: never fills
    join(8, 5, 0, 3)
    join(9, 5, 4, 3)  # two joiners of three seats
    join(10, 6, 2, 0)  # zero seats: full at its first join
    ev = frame(spark, rows)

    firsts = {}
    for r in ev.where(F.col("player_id").isNotNull()).collect():
        key = (r.room_id, r.player_id)
        firsts[key] = min(firsts.get(key, r.timestamp_utc), r.timestamp_utc)
    expected = {}
    for room in {3, 4, 5, 6}:
        caps = [r[10] for r in rows if r[7] == room and r[10] is not None]
        times = sorted(t for (rm, _), t in firsts.items() if rm == room)
        seat = max(min(caps), 1) if caps else None
        filled = times[seat - 1] if seat is not None and seat <= len(times) else None
        opened = min(r[1] for r in rows if r[7] == room)  # any join opens, NULL player too
        expected[room] = None if filled is None else (filled - opened).total_seconds()

    for buckets in (1, 2, 7, 64):
        got = {r.room_id: r.fill_seconds for r in rooms.room_fill_time(ev, buckets).collect()}
        assert got == expected, buckets
    assert expected[3] is not None and expected[4] is None and expected[5] is None and expected[6] == 0.0
