"""Approximate dashboards stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from playfacts.jobs import events_path
from playfacts.operators import reports
from playfacts.sources.events import read_events


def test_daily_active_players_within_five_percent(spark, sf001):
    ev = read_events(spark, events_path(sf001))
    approx = {r.date_utc: r.approx_players for r in reports.approx_daily_active_players(ev).collect()}
    exact = {r.date_utc: r.n for r in ev.where(F.col("date_utc").isNotNull())
             .groupBy("date_utc").agg(F.count_distinct("player_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


def test_score_quantiles_within_rank_tolerance(spark, sf001):
    ev = read_events(spark, events_path(sf001))
    got = {r.tournament_id: r for r in reports.approx_score_quantiles(ev).collect()}
    scores = {}
    for r in ev.where("event_name = 'tournamentFinished' AND score IS NOT NULL "
                      "AND tournament_id IS NOT NULL").select("tournament_id", "score").collect():
        scores.setdefault(r.tournament_id, []).append(r.score)
    assert got.keys() == scores.keys()
    for tid, values in scores.items():
        values.sort()
        n = len(values)
        assert got[tid].n_scores == n
        slack = max(1, int(0.01 * n))
        for q, col in [(0.5, "score_p50"), (0.9, "score_p90"), (0.99, "score_p99")]:
            target = math.ceil(q * n)
            value = got[tid][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (tid, q)
