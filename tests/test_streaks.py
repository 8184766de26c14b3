"""Runs of wins and losses against a plain Python scan of each player-day,
including runs that cross minute boundaries, tied timestamps, repeated rows,
NULL positions and NULL keys."""

import datetime as dt
import random
from collections import defaultdict

from playfacts.operators import streaks
from tests.events import event, frame

CLOSE = "tournamentRoomClosed"


def brute_force(rows):
    days = defaultdict(list)
    for r in rows:
        days[(r[4], r[2])].append(r)  # (player_id, date_utc)
    out = {}
    for key, items in days.items():
        items.sort(key=lambda r: (r[1], r[0]))  # timestamp, event_id
        best = {1: 0, 0: 0}
        prev, run = None, 0
        for r in items:
            w = 1 if r[13] == 0 else 0  # position column
            run = run + 1 if w == prev else 1
            prev = w
            best[w] = max(best[w], run)
        out[key] = (best[1], best[0])
    return out


def random_closes(seed, n_days=40):
    rng = random.Random(seed)
    rows, next_id = [], 1
    base = dt.datetime(2026, 4, 1)
    for d in range(n_days):
        player = rng.choice([1, 2, 3, None])
        day = base + dt.timedelta(days=d % 3)
        t = day + dt.timedelta(hours=rng.randint(0, 20))
        for _ in range(rng.randint(1, 30)):
            # mostly seconds apart (same minute), sometimes minutes apart
            t += dt.timedelta(seconds=rng.choice([0, 1, 5, 30, 61, 300]))
            pos = rng.choice([0, 0, 1, 2, None])
            row = event(next_id, t, CLOSE, player, room=next_id, position=pos, date=day.date())
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)  # a re-delivered copy
            next_id += 1
    return rows


def test_example_sequence(spark):
    t0 = dt.datetime(2026, 4, 1, 10, 0)
    seq = [0, 0, 1, 1, 1, 0]  # W W L L L W
    rows = [event(i, t0 + dt.timedelta(minutes=i), CLOSE, 7, room=i, position=p)
            for i, p in enumerate(seq)]
    got = streaks.daily_streaks(frame(spark, rows)).collect()
    assert [(r.max_reward_won_streak, r.max_losing_streak) for r in got] == [(2, 3)]


def test_null_position_is_a_loss(spark):
    t0 = dt.datetime(2026, 4, 1, 10, 0)
    rows = [event(1, t0, CLOSE, 7, room=1, position=None),
            event(2, t0 + dt.timedelta(seconds=1), CLOSE, 7, room=2, position=None)]
    got = streaks.daily_streaks(frame(spark, rows)).collect()
    assert [(r.max_reward_won_streak, r.max_losing_streak) for r in got] == [(0, 2)]


def test_random_days_match_a_sequential_scan(spark):
    for seed in range(3):
        rows = random_closes(seed)
        got = {(r.player_id, r.date_utc): (r.max_reward_won_streak, r.max_losing_streak)
               for r in streaks.daily_streaks(frame(spark, rows)).collect()}
        assert got == brute_force(rows), seed


def test_groups_count_starts_across_chunks(spark):
    rows = random_closes(11)
    groups = streaks.streak_groups(frame(spark, rows)).collect()
    by_day = defaultdict(list)
    for g in groups:
        by_day[(g.player_id, g.date_utc)].append(g)
    for items in by_day.values():
        items.sort(key=lambda g: (g.timestamp_utc, g.event_id, -g.streak_start))
        running, prev = 0, None
        for g in items:
            expected_start = 1 if g.is_win == 1 and prev != 1 else 0
            assert g.streak_start == expected_start
            running += g.streak_start
            assert g.streak_group == running
            prev = g.is_win
