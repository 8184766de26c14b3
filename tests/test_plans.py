"""The plans stay on the JVM, prune and push down, and avoid row-multiplying
or sort-based aggregates."""

import pytest
from pyspark.sql import functions as F

from playfacts.functions import clock, sizes
from playfacts.functions.joins import join_on
from playfacts.jobs import events_path
from playfacts.operators import extracts, games, players, reports, rooms, streaks
from playfacts.plans import replay, sinks
from playfacts.sources import events as event_source
from playfacts.sources.events import dedup_events, read_events
from tests.events import event, frame

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def ev(spark, sf001):
    return read_events(spark, events_path(sf001))


BUILDERS = {
    "games": games.games_fact,
    "rooms": rooms.rooms_fact,
    "player_days": players.daily_player_fact,
    "player_days_legacy": lambda e: players.daily_player_fact(e, "as_written"),
    "rooms_legacy": lambda e: rooms.rooms_fact(e, "as_written"),
    "streaks": streaks.daily_streaks,
    "funnel": reports.tournament_funnel,
    "economy": reports.coin_economy_daily,
}


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_facts_run_on_the_jvm_without_products(ev, capsys, name):
    text = plan_text(BUILDERS[name](ev), capsys)
    for node in PYTHON_NODES + PRODUCT_NODES:
        assert node not in text, node
    assert "SortAggregate" not in text


def test_player_days_have_no_expand_for_distinct_counts(ev, capsys):
    assert "Expand" not in plan_text(players.daily_player_fact(ev), capsys)
    assert "Expand" not in plan_text(reports.coin_economy_daily(ev), capsys)


def test_window_filters_reach_the_scan(ev, capsys):
    text = plan_text(clock.hourly_window(ev, "2026-04-10 12:05:00"), capsys)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "date_utc" in pushed and "timestamp_utc" in pushed


def test_extracts_read_only_their_columns(ev, capsys):
    text = plan_text(extracts.tournament_finishes(ev), capsys)
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "price_usd" not in schema and "coins_spent" not in schema
    assert "EqualTo(event_name,tournamentFinished)" in text


def test_nightly_refresh_prunes_day_partitions(spark, sf001, capsys):
    from playfacts.plans import sinks
    from playfacts.plans.storage import fresh_location
    from playfacts.operators.players import daily_player_fact

    by_day = fresh_location(spark, "events-by-day")
    sinks.write_clustered(read_events(spark, events_path(sf001)), by_day, ["date_utc"], ["player_id"])
    rebuilt = daily_player_fact(clock.daily_window(read_events(spark, by_day), "2026-04-10 00:15:00"))
    text = plan_text(rebuilt, capsys)
    filters = [line for line in text.splitlines() if "PartitionFilters" in line]
    assert filters and all("2026-04-09" in f and "2026-04-10" in f for f in filters)


def test_day_cut_offs_leave_the_log_where_it_lies(spark, ev, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cuts = replay.day_table(ev.groupBy("date_utc").agg(F.max("ingested_at").alias("_cut")))
        text = plan_text(join_on(ev, cuts, ["date_utc"], "inner", null_safe=True), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text


def test_removing_copies_needs_no_sort(ev, capsys):
    text = plan_text(dedup_events(ev), capsys)
    assert "HashAggregate" in text and "Sort" not in text


def test_dedup_tasks_grow_with_the_log(spark, monkeypatch):
    monkeypatch.setattr(event_source, "DEDUP_ROWS", 10)
    rows = [event(i % 300, "2026-04-01 10:00", "purchase", i % 300) for i in range(600)]
    found = event_source.dedup_events(frame(spark, rows))
    assert found.rdd.getNumPartitions() == 60
    assert sorted(r.event_id for r in found.collect()) == list(range(300))


def test_copies_are_dropped_in_the_shuffle_that_clusters_a_table(ev, capsys):
    text = plan_text(sinks._clustered(ev, ["date_utc"], ["player_id", "room_id"], distinct_tasks=8), capsys)
    assert text.count(") Exchange\n") == 1 and "HashAggregate" in text


def test_player_days_shuffle_the_log_once(ev, capsys):
    text = plan_text(players.daily_player_fact(ev), capsys)
    assert text.count(") Exchange\n") == 1 and "MergeJoin" not in text


def test_player_day_tasks_grow_with_the_log(spark, monkeypatch):
    monkeypatch.setattr(sizes, "TASK_ROWS", 10)
    rows = [event(i, "2026-04-01 10:00", "purchase", i % 300) for i in range(600)]
    assert players.daily_player_fact(frame(spark, rows)).rdd.getNumPartitions() == 60


def test_joins_are_dealt_out_by_room_before_they_are_grouped(spark, ev, capsys):
    """Joins, follow-ups and the two steps of the occupancy take one shuffle each, the narrow games one more."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(games.games_fact(ev), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert text.count(") Exchange\n") == 5


def test_a_log_can_be_stored_by_day_without_a_shuffle(spark, ev, tmp_path):
    at = str(tmp_path / "events")
    sinks.write_as_read(ev, at, ["date_utc"], ["player_id", "room_id"])
    stored = sinks.read_table(spark, at, event_source.EVENT_SCHEMA)
    assert stored.exceptAll(ev).count() == 0 and stored.count() == ev.count()
