import datetime as dt

from playfacts import jobs
from playfacts.operators.churn import churn_forecast
from playfacts.sources.events import read_events
from tests.events import event, frame


def test_forecast_beats_the_base_rate_and_ignores_the_future(spark, sf001):
    ev = read_events(spark, jobs.events_path(sf001))
    rows = jobs.churn_forecast(spark, sf001).collect()
    lost = sum(r.churned for r in rows) / len(rows)
    error = sum((r.churn_probability - r.churned) ** 2 for r in rows) / len(rows)
    assert 0.1 < lost < 0.9 and error <= 0.85 * lost * (1 - lost)
    past = churn_forecast(ev.where("date_utc < '2026-04-10' and ingested_at < '2026-04-10'"), "2026-04-10").collect()
    assert {r.player_id: round(r.churn_probability, 9) for r in past} == {r.player_id: round(r.churn_probability, 9) for r in rows}
    assert all(r.churned for r in past)


def test_new_players_alone_give_an_even_forecast(spark):
    ev = frame(spark, [
        event(1, "2024-01-09 10:00:00", "purchase", 1), event(1, "2024-01-09 10:00:00", "purchase", 1),
        event(2, "2024-01-12 10:00:00", None, 1), event(3, "2024-01-09 10:00:00", "tournamentRoomClosed", 2),
        event(4, "2024-01-08 10:00:00", "x", 3), event(5, "2024-01-17 10:00:00", "x", 3), event(6, "2024-01-08 10:00:00", "x", None)])
    got = sorted(map(tuple, churn_forecast(ev, "2024-01-10").collect()))
    assert got == [(1, dt.date(2024, 1, 9), 1, 0, 0.5), (3, dt.date(2024, 1, 8), 1, 1, 0.5)]
