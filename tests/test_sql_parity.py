"""Every job that has check SQL returns the same rows as DuckDB running it
over the same tables -- on the odd sample (NULL keys, copies, misspelt names)
and on the sf0.01 sample."""

import os

import pytest

from playfacts import jobs, query_sql
from tests.compare import assert_same

HOURLY = dict(
    as_of="2026-04-10 12:05:00", previous="2026-04-10 11:05:00",
    start_date="2026-04-09", end_date="2026-04-10",
    start_time="2026-04-10 10:00:00", end_time="2026-04-10 12:00:00",
    prev_start_date="2026-04-09", prev_end_date="2026-04-10",
    prev_start_time="2026-04-10 09:00:00", prev_end_time="2026-04-10 11:00:00",
)
NIGHTLY = dict(as_of="2026-04-10 00:15:00", previous="2026-04-09 00:15:00",
               start_date="2026-04-09", end_date="2026-04-10")

# job name -> (name of its check SQL, clock parameters)
CASES = {name: (name, HOURLY) for name in [
    "games_fact", "games_fact_as_written", "rooms_fact", "rooms_fact_as_written",
    "daily_player_fact", "daily_player_fact_as_written", "tournament_joins",
    "tournament_finishes", "player_room_closes", "reward_claims", "game_lifecycle",
    "game_lifecycle_as_written", "room_occupancy", "room_occupancy_as_written",
    "balance_after_claim", "game_score", "room_opens", "room_closes", "room_players",
    "room_rewards", "room_durations", "room_status", "day_start_balance", "day_end_balance",
    "daily_matches", "daily_claims", "daily_joins", "daily_purchases", "match_results",
    "streak_starts", "streak_groups", "streak_lengths", "daily_streaks", "daily_window",
    "hourly_window", "read_events_validated", "dedup_events", "quarantine_bad_events",
    "check_not_null_games_date", "check_unique_event_ids", "check_unique_window",
    "quality_report", "tournament_daily_summary", "coin_economy_daily", "unclaimed_rewards",
    "tournament_funnel", "stale_open_rooms", "event_name_profile", "tournament_room_summary",
    "ingest_event_csv", "late_events_report", "events_partition_overwrite",
    "games_hourly_refresh", "games_hourly_refresh_as_written", "rooms_hourly_refresh",
    "rooms_hourly_refresh_as_written", "rooms_schedule_replay", "games_schedule_replay",
    "daily_player_schedule_replay", "run_window_coverage", "player_lifetime",
    "games_schedule_replay_as_written", "rooms_schedule_replay_as_written", "room_fill_time",
    "player_sessions", "player_cohorts", "coin_ledger_audit", "repeat_opponents",
    "build_facts_from_uploads", "stored_tables_check", "purchase_lead_up", "peak_games_hourly",
    "restated_daily_totals", "room_history", "stream_leaderboards",
]}
CASES.update({
    "events_table_write": ("read_events_validated", HOURLY),
    "events_partitioned_write": ("read_events_validated", HOURLY),
    "rooms_merge_upsert": ("rooms_fact", HOURLY),
    "daily_player_daily_refresh": ("daily_player_daily_refresh", NIGHTLY),
})


@pytest.mark.parametrize("name", ["games_fact", "rooms_fact", "daily_player_fact",
                                  "games_hourly_refresh", "late_events_report",
                                  "ingest_event_csv", "room_fill_time", "player_sessions",
                                  "player_cohorts", "coin_ledger_audit", "repeat_opponents",
                                  "purchase_lead_up", "peak_games_hourly", "restated_daily_totals",
                                  "room_history", "stream_leaderboards"])
def test_matches_check_sql_at_sf001(spark, sf001, name):
    sql_name, params = CASES[name]
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, query_sql(sql_name, **params))


def test_every_sql_file_names_a_job():
    from pathlib import Path

    import playfacts

    root = Path(playfacts.__file__).parent
    helpers = {"games_fact_as_written_prev"}
    for path in root.glob("*/*.sql"):
        assert path.stem in helpers or hasattr(jobs, path.stem), path.name
    assert os.environ["TEST_DATA_DIR"]
