"""Runnable jobs: each reads the raw tables under ``source_dir`` and returns
its result as a DataFrame.

``source_dir`` holds ``game_events.parquet`` (the event log),
``event_upload_lines.parquet`` (uploaded CSV exports, line by line) and
``refresh_runs.parquet`` (the scheduler's log).  Jobs that write a table put
it in a fresh location under ``spark.checkpoint.dir`` and return it read
back, so the result shows what a reader of the stored table sees.

Jobs that depend on a run clock take ``as_of``; the defaults are the clocks of
the example runs documented in the README (the hourly run at 12:05 on
10 April 2026 and the nightly run at 00:15 that day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playfacts.functions import clock
from playfacts.operators import activity, churn, extracts, games, load, players, purchases, quality, reports, rooms, streaks
from playfacts.plans import history, refresh, repair, replay, restate, setup, sinks
from playfacts.plans.storage import fresh_location, is_folder, materialize
from playfacts.schemas import (
    GAMES_LAYOUT,
    GAMES_SCHEMA,
    PLAYER_DAYS_LAYOUT,
    PLAYER_DAYS_SCHEMA,
    ROOMS_ORDER,
    ROOMS_SCHEMA,
)
from playfacts.sources import events as event_source
from playfacts.sources import uploads
from playfacts.streaming import leaderboards, refresh_stream, uploads_stream

# Clocks of the example runs (see module notes).
HOURLY_AS_OF = "2026-04-10 12:05:00"
PREVIOUS_HOURLY_AS_OF = "2026-04-10 11:05:00"
NIGHTLY_AS_OF = "2026-04-10 00:15:00"
PREVIOUS_NIGHTLY_AS_OF = "2026-04-09 00:15:00"


def events_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/game_events.parquet"


def runs_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/refresh_runs.parquet"


def uploads_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/event_upload_lines.parquet"


def load_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_source.read_events(spark, events_path(source_dir))


# --- facts ----------------------------------------------------------------

def games_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the per-game table (corrected), stored by day and read back."""
    location = fresh_location(spark, "games")
    partition_by, cluster_by = GAMES_LAYOUT
    sinks.write_clustered(games.games_fact(load_events(spark, source_dir)), location,
                          partition_by, cluster_by)
    return sinks.read_table(spark, location, GAMES_SCHEMA)


def games_fact_as_written(spark: SparkSession, source_dir: str, as_of=HOURLY_AS_OF) -> DataFrame:
    """The per-game table with legacy matching and occupancy, stored by day."""
    location = fresh_location(spark, "games-legacy")
    partition_by, cluster_by = GAMES_LAYOUT
    fact = games.games_fact(load_events(spark, source_dir), "as_written", as_of=as_of)
    sinks.write_clustered(fact, location, partition_by, cluster_by)
    return sinks.read_table(spark, location, GAMES_SCHEMA)


def rooms_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the per-room table (corrected), stored ordered by room and read back."""
    location = fresh_location(spark, "rooms")
    sinks.write_table(rooms.rooms_fact(load_events(spark, source_dir)), location, ROOMS_ORDER)
    return sinks.read_table(spark, location, ROOMS_SCHEMA)


def rooms_fact_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-room fact with the legacy per-group multiplier."""
    return rooms.rooms_fact(load_events(spark, source_dir), "as_written")


def daily_player_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the player-day table (corrected), stored by day and read back."""
    location = fresh_location(spark, "player-days")
    partition_by, cluster_by = PLAYER_DAYS_LAYOUT
    sinks.write_clustered(players.daily_player_fact(load_events(spark, source_dir)), location,
                          partition_by, cluster_by)
    return sinks.read_table(spark, location, PLAYER_DAYS_SCHEMA)


def daily_player_fact_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The player-day fact with the legacy n-squared multiplier on its sums."""
    return players.daily_player_fact(load_events(spark, source_dir), "as_written")


# --- stages ---------------------------------------------------------------

def tournament_joins(spark, source_dir):
    return extracts.tournament_joins(load_events(spark, source_dir))


def tournament_finishes(spark, source_dir):
    return extracts.tournament_finishes(load_events(spark, source_dir))


def player_room_closes(spark, source_dir):
    return extracts.player_room_closes(load_events(spark, source_dir))


def reward_claims(spark, source_dir):
    return extracts.reward_claims(load_events(spark, source_dir))


def game_lifecycle(spark, source_dir):
    return games.game_lifecycle(load_events(spark, source_dir))


def game_lifecycle_as_written(spark, source_dir):
    return games.game_lifecycle(load_events(spark, source_dir), "as_written")


def room_occupancy(spark, source_dir):
    return games.room_occupancy(load_events(spark, source_dir))


def room_occupancy_as_written(spark, source_dir, as_of=HOURLY_AS_OF):
    return games.room_occupancy_as_written(load_events(spark, source_dir), as_of)


def balance_after_claim(spark, source_dir):
    return games.balance_after_claim(load_events(spark, source_dir))


def game_score(spark, source_dir):
    return games.game_score(load_events(spark, source_dir))


def room_opens(spark, source_dir):
    return rooms.room_opens(load_events(spark, source_dir))


def room_closes(spark, source_dir):
    return rooms.room_closes(load_events(spark, source_dir))


def room_players(spark, source_dir):
    return rooms.room_players(load_events(spark, source_dir))


def room_rewards(spark, source_dir):
    return rooms.room_rewards(load_events(spark, source_dir))


def room_durations(spark, source_dir):
    return rooms.room_durations(load_events(spark, source_dir))


def room_status(spark, source_dir):
    return rooms.room_status(load_events(spark, source_dir))


def day_start_balance(spark, source_dir):
    return players.day_start_balance(load_events(spark, source_dir))


def day_end_balance(spark, source_dir):
    return players.day_end_balance(load_events(spark, source_dir))


def daily_matches(spark, source_dir):
    return players.daily_matches(load_events(spark, source_dir))


def daily_claims(spark, source_dir):
    return players.daily_claims(load_events(spark, source_dir))


def daily_joins(spark, source_dir):
    return players.daily_joins(load_events(spark, source_dir))


def daily_purchases(spark, source_dir):
    return players.daily_purchases(load_events(spark, source_dir))


def match_results(spark, source_dir):
    return streaks.match_results(load_events(spark, source_dir))


def streak_starts(spark, source_dir):
    return streaks.streak_starts(load_events(spark, source_dir))


def streak_groups(spark, source_dir):
    return streaks.streak_groups(load_events(spark, source_dir))


def streak_lengths(spark, source_dir):
    return streaks.streak_lengths(load_events(spark, source_dir))


def daily_streaks(spark, source_dir):
    return streaks.daily_streaks(load_events(spark, source_dir))


# --- windows and raw-log jobs ----------------------------------------------

def daily_window(spark, source_dir, as_of=HOURLY_AS_OF):
    return clock.daily_window(load_events(spark, source_dir), as_of)


def hourly_window(spark, source_dir, as_of=HOURLY_AS_OF):
    return clock.hourly_window(load_events(spark, source_dir), as_of)


def read_events_validated(spark, source_dir):
    return event_source.read_events_validated(spark, events_path(source_dir))


def dedup_events(spark, source_dir):
    return event_source.dedup_events(load_events(spark, source_dir))


def quarantine_bad_events(spark, source_dir):
    """Write clean rows and quarantined rows as two tables; return the quarantine."""
    clean, bad = event_source.split_quarantine(load_events(spark, source_dir))
    clean_at = fresh_location(spark, "events-clean")
    bad_at = fresh_location(spark, "events-quarantine")
    sinks.write_clustered(clean, clean_at, ["date_utc"], ["player_id", "room_id"])
    sinks.write_table(bad, bad_at)
    return spark.read.parquet(bad_at).select(*event_source.QUARANTINE_COLUMNS)


def events_table_write(spark, source_dir):
    """Overwrite a table with the whole log (twice: the second write replaces the first)."""
    location = fresh_location(spark, "events")
    ev = load_events(spark, source_dir)
    sinks.write_table(ev, location)
    sinks.write_table(ev, location)
    return sinks.read_table(spark, location, event_source.EVENT_SCHEMA)


def events_partitioned_write(spark, source_dir):
    location = fresh_location(spark, "events-by-day")
    sinks.write_clustered(load_events(spark, source_dir), location, ["date_utc"],
                          ["player_id", "room_id"])
    return sinks.read_table(spark, location, event_source.EVENT_SCHEMA)


def events_partition_overwrite(spark, source_dir, cutoff=HOURLY_AS_OF):
    """Store the rows that arrived before ``cutoff``, then replace the days that
    the later rows touch with those rows."""
    location = fresh_location(spark, "events-by-day")
    ev = load_events(spark, source_dir)
    early = ev.where(F.col("ingested_at") < clock.ntz(cutoff))
    late = ev.where(F.col("ingested_at") >= clock.ntz(cutoff))
    sinks.write_clustered(early, location, ["date_utc"], ["player_id", "room_id"])
    sinks.overwrite_partitions(late, location, ["date_utc"], ["player_id", "room_id"])
    return sinks.read_table(spark, location, event_source.EVENT_SCHEMA)


# --- upserts and refreshes -------------------------------------------------

def rooms_merge_upsert(spark, source_dir, cutoff=HOURLY_AS_OF):
    """Store rooms over the rows before ``cutoff``, then upsert every room that a
    later row mentions, recomputed over all rows."""
    location = fresh_location(spark, "rooms")
    ev = load_events(spark, source_dir)
    early = ev.where(F.col("ingested_at") < clock.ntz(cutoff))
    sinks.write_keyed(rooms.rooms_fact(early), location, ["room_id"])
    touched = ev.where(F.col("ingested_at") >= clock.ntz(cutoff)).select("room_id").distinct()
    scope = refresh.join_on(ev, touched, ["room_id"], "left_semi", null_safe=True)
    sinks.merge_upsert(spark, rooms.rooms_fact(scope), location, ["room_id"], ROOMS_SCHEMA)
    return sinks.read_table(spark, location, ROOMS_SCHEMA)


def _two_runs(spark, source_dir, name, refresh_fn, schema, previous, as_of, mode):
    location = fresh_location(spark, name)
    ev = load_events(spark, source_dir)
    refresh_fn(spark, clock.arrived_by(ev, previous), location, previous, mode)
    refresh_fn(spark, clock.arrived_by(ev, as_of), location, as_of, mode)
    return sinks.read_table(spark, location, schema)


def games_hourly_refresh(spark, source_dir, as_of=HOURLY_AS_OF, previous=PREVIOUS_HOURLY_AS_OF):
    return _two_runs(spark, source_dir, "games", refresh.refresh_games, GAMES_SCHEMA,
                     previous, as_of, "corrected")


def games_hourly_refresh_as_written(spark, source_dir, as_of=HOURLY_AS_OF,
                                    previous=PREVIOUS_HOURLY_AS_OF):
    return _two_runs(spark, source_dir, "games-legacy", refresh.refresh_games, GAMES_SCHEMA,
                     previous, as_of, "as_written")


def rooms_hourly_refresh(spark, source_dir, as_of=HOURLY_AS_OF, previous=PREVIOUS_HOURLY_AS_OF):
    return _two_runs(spark, source_dir, "rooms", refresh.refresh_rooms, ROOMS_SCHEMA,
                     previous, as_of, "corrected")


def rooms_hourly_refresh_as_written(spark, source_dir, as_of=HOURLY_AS_OF,
                                    previous=PREVIOUS_HOURLY_AS_OF):
    return _two_runs(spark, source_dir, "rooms-legacy", refresh.refresh_rooms, ROOMS_SCHEMA,
                     previous, as_of, "as_written")


def daily_player_daily_refresh(spark, source_dir, as_of=NIGHTLY_AS_OF,
                               previous=PREVIOUS_NIGHTLY_AS_OF):
    return _two_runs(spark, source_dir, "player-days", refresh.refresh_daily_player,
                     PLAYER_DAYS_SCHEMA, previous, as_of, "corrected")


# --- data checks ----------------------------------------------------------

def check_not_null_games_date(spark, source_dir):
    """Games whose date is missing (the not-null check of the per-game table)."""
    fact = games.games_fact(load_events(spark, source_dir))
    return quality.check_not_null(fact, "date_utc").select(
        "date_utc", "player_id", "tournament_id", "room_id", "joined_time"
    )


def check_unique_event_ids(spark, source_dir):
    """Event ids delivered more than once, with how often."""
    return quality.check_unique(load_events(spark, source_dir), ["event_id"])


def check_unique_window(spark, source_dir, as_of=HOURLY_AS_OF):
    """Players joining the same room more than once a day, yesterday and today."""
    return quality.repeated_joins(load_events(spark, source_dir), as_of)


def quality_report(spark, source_dir, as_of=HOURLY_AS_OF):
    """Violation counts of the six declared checks on freshly built facts."""
    ev = load_events(spark, source_dir)
    return quality.quality_report(
        spark, games.games_fact(ev), rooms.rooms_fact(ev), players.daily_player_fact(ev), as_of
    )


# --- reports --------------------------------------------------------------

def tournament_daily_summary(spark, source_dir):
    return reports.tournament_daily_summary(load_events(spark, source_dir))


def coin_economy_daily(spark, source_dir):
    return reports.coin_economy_daily(load_events(spark, source_dir))


def unclaimed_rewards(spark, source_dir):
    return reports.unclaimed_rewards(load_events(spark, source_dir))


def tournament_funnel(spark, source_dir):
    return reports.tournament_funnel(load_events(spark, source_dir))


def stale_open_rooms(spark, source_dir, as_of=HOURLY_AS_OF):
    return reports.stale_open_rooms(load_events(spark, source_dir), as_of)


def event_name_profile(spark, source_dir):
    return reports.event_name_profile(load_events(spark, source_dir))


def tournament_room_summary(spark, source_dir):
    return reports.tournament_room_summary(rooms.rooms_fact(load_events(spark, source_dir)))


def approx_daily_active_players(spark, source_dir):
    return reports.approx_daily_active_players(load_events(spark, source_dir))


def approx_score_quantiles(spark, source_dir):
    return reports.approx_score_quantiles(load_events(spark, source_dir))


# --- uploaded CSV exports --------------------------------------------------

def ingest_event_csv(spark, source_dir):
    """Parse uploaded CSV lines into typed events; quarantine lines that fail.

    Both outputs are written: the good rows as an event table partitioned by
    day, the bad lines with their reason as a quarantine table.  Returns the
    event table read back.
    """
    lines = uploads.spread(spark.read.parquet(uploads_path(source_dir)))
    parsed = materialize(uploads.parse_upload_lines(lines))
    good, bad = uploads.split_parsed(parsed)
    events_at = fresh_location(spark, "uploaded-events")
    quarantine_at = fresh_location(spark, "upload-quarantine")
    sinks.write_clustered(good, events_at, ["date_utc"], ["player_id", "room_id"])
    sinks.write_table(bad, quarantine_at)
    return sinks.read_table(spark, events_at, uploads.PARSED_SCHEMA)


# --- schedule replays -----------------------------------------------------

def _replay_to(spark, source_dir, name, selector, replay_fn, location=None, chunk_runs=None):
    """Where the table lies that the replay has built.

    With ``chunk_runs`` the table is written after every so many runs.  A replay that was stopped
    goes on after the last of these if it is given its ``location`` again.
    """
    ev = load_events(spark, source_dir)
    runs = replay.successful_runs(spark.read.parquet(runs_path(source_dir)), selector)
    location = location or fresh_location(spark, name)
    replay_fn(spark, ev, runs, location, chunk_runs)
    return location


def _replayed(spark, source_dir, name, selector, replay_fn, reader, location, chunk_runs):
    return reader(spark, _replay_to(spark, source_dir, name, selector, replay_fn, location, chunk_runs))


def _read_games(spark, location):
    return sinks.read_table(spark, location, GAMES_SCHEMA)


def _read_rooms(spark, location):
    return sinks.read_table(spark, location, ROOMS_SCHEMA)


def _read_player_days(spark, location):
    return sinks.read_table(spark, location, PLAYER_DAYS_SCHEMA)


def rooms_schedule_replay(spark, source_dir, location=None, chunk_runs=None):
    """The room table after every logged hourly run (corrected refresh)."""
    return _replayed(spark, source_dir, "rooms-replay", "hourly", replay.replay_rooms, _read_rooms,
                     location, chunk_runs)


def games_schedule_replay(spark, source_dir, location=None, chunk_runs=None):
    """The game table after every logged hourly run (corrected refresh)."""
    return _replayed(spark, source_dir, "games-replay", "hourly", replay.replay_games, _read_games,
                     location, chunk_runs)


def daily_player_schedule_replay(spark, source_dir, location=None, chunk_runs=None):
    """The player-day table after every logged nightly run."""
    return _replayed(spark, source_dir, "player-days-replay", "daily", replay.replay_daily_player,
                     _read_player_days, location, chunk_runs)


def games_schedule_replay_as_written(spark, source_dir, location=None, chunk_runs=None):
    """The game table after every logged hourly run of the legacy refresh."""
    return _replayed(spark, source_dir, "games-legacy-replay", "hourly",
                     replay.replay_games_as_written, _read_games, location, chunk_runs)


def rooms_schedule_replay_as_written(spark, source_dir, location=None, chunk_runs=None):
    """The room table after every logged hourly run of the legacy upsert."""
    return _replayed(spark, source_dir, "rooms-legacy-replay", "hourly",
                     replay.replay_rooms_as_written, _read_rooms, location, chunk_runs)


def late_events_report(spark, source_dir):
    """Per day, the events that no logged hourly run could see."""
    return replay.late_events_report(load_events(spark, source_dir),
                                     spark.read.parquet(runs_path(source_dir)))


# --- streams --------------------------------------------------------------

def _stream_of(spark, read, path):
    """The table at ``path`` as a stream: the files in its folder, or single files named after it."""
    if is_folder(spark, path):
        return read(spark, path)
    folder, name = path.rsplit("/", 1)
    return read(spark, folder, file_glob=name.replace(".parquet", "*.parquet"))


def _streamed(spark, source_dir, table, schema):
    target = fresh_location(spark, f"stream-{table}")
    store = fresh_location(spark, "stream-event-store")
    checkpoint = fresh_location(spark, "stream-checkpoint")
    events = _stream_of(spark, refresh_stream.event_stream, events_path(source_dir))
    query = refresh_stream.run_refresh_stream(spark, events, {table: target}, store, checkpoint)
    query.awaitTermination()
    return sinks.read_table(spark, target, schema)


def stream_refresh_rooms(spark, source_dir):
    """Consume the event files as a stream, upserting every touched room."""
    return _streamed(spark, source_dir, "rooms", ROOMS_SCHEMA)


def stream_refresh_games(spark, source_dir):
    """Consume the event files as a stream, rebuilding every touched day of games."""
    return _streamed(spark, source_dir, "games", GAMES_SCHEMA)


def stream_refresh_daily_player(spark, source_dir):
    """Consume the event files as a stream, rebuilding every touched player-day date."""
    return _streamed(spark, source_dir, "player_days", PLAYER_DAYS_SCHEMA)


def stream_ingest_uploads(spark, source_dir):
    """Parse the uploaded lines as a stream; return the parsed event rows."""
    events_at = fresh_location(spark, "stream-uploaded-events")
    quarantine_at = fresh_location(spark, "stream-upload-quarantine")
    checkpoint = fresh_location(spark, "stream-checkpoint")
    lines = _stream_of(spark, uploads_stream.upload_stream, uploads_path(source_dir))
    query = uploads_stream.run_upload_stream(spark, lines, events_at, quarantine_at, checkpoint)
    query.awaitTermination()
    return uploads_stream.read_parsed(spark, events_at)


def stream_leaderboards(spark, source_dir):
    """Consume the event files as a stream that keeps each tournament's daily top ten."""
    target, checkpoint = fresh_location(spark, "leaderboards"), fresh_location(spark, "stream-checkpoint")
    events = _stream_of(spark, refresh_stream.event_stream, events_path(source_dir))
    leaderboards.run_leaderboard_stream(spark, events, target, checkpoint).awaitTermination()
    return sinks.read_table(spark, target, leaderboards.LEADERBOARD_SCHEMA)


def run_window_coverage(spark, source_dir):
    """Per logged hourly run, the share of its window it saw and what came late."""
    return replay.run_window_coverage(load_events(spark, source_dir),
                                      spark.read.parquet(runs_path(source_dir)))


def player_lifetime(spark, source_dir):
    """Per player: active span, entries, purchases, revenue and net coins."""
    return reports.player_lifetime(load_events(spark, source_dir))


def room_fill_time(spark, source_dir):
    """Per room: seconds from its first join to the join that filled it."""
    return rooms.room_fill_time(load_events(spark, source_dir))


# --- player activity --------------------------------------------------------

def player_sessions(spark, source_dir):
    """Play sessions of each player: length, rooms entered, coins moved and revenue."""
    return activity.player_sessions(load_events(spark, source_dir))


def player_cohorts(spark, source_dir):
    """Retention and revenue of players by the day they first appeared."""
    return activity.player_cohorts(load_events(spark, source_dir))


def coin_ledger_audit(spark, source_dir):
    """Per player, coins that appear or vanish between balance readings without a logged movement."""
    return activity.coin_ledger_audit(load_events(spark, source_dir))


def repeat_opponents(spark, source_dir):
    """Pairs of players who met in more than one room, to review for collusion."""
    return activity.repeat_opponents(load_events(spark, source_dir))


def purchase_lead_up(spark, source_dir):
    """What led up to each purchase: matches, losses, coins left and time since the last match."""
    return purchases.purchase_lead_up(load_events(spark, source_dir))


def churn_forecast(spark, source_dir, as_of="2026-04-10"):
    """Players who will not come back within a week, by a model learned from earlier weeks."""
    return churn.churn_forecast(load_events(spark, source_dir), as_of)


def peak_games_hourly(spark, source_dir):
    """Games in play at once in every hour, and when the load peaked, to plan server capacity."""
    return load.peak_games_hourly(load_events(spark, source_dir))


# --- set-up, checks and repair of stored tables -----------------------------

def build_facts_from_uploads(spark, source_dir, as_of=HOURLY_AS_OF):
    """Load the log and the uploaded exports into one event table, build and check all facts.

    Writes the event table, the quarantine of bad upload lines, the three facts and the report
    of the six checks.  Returns the player-day table.
    """
    at = {name: fresh_location(spark, f"setup-{name}") for name in
          ("events", "quarantine", "games", "rooms", "player-days", "checks")}
    logged = load_events(spark, source_dir)
    lines = setup.latest_uploads(spark.read.parquet(uploads_path(source_dir)))
    good, bad = uploads.split_parsed(materialize(uploads.parse_upload_lines(lines)))
    sinks.write_table(bad, at["quarantine"])
    last_id = logged.agg(F.max("event_id")).first()[0] or 0
    combined = logged.unionByName(setup.uploaded_events(good, last_id))
    sinks.write_as_read(combined, at["events"], ["date_utc"], ["player_id", "room_id"])
    ev = sinks.read_table(spark, at["events"], event_source.EVENT_SCHEMA)
    sinks.write_clustered(games.games_fact(ev), at["games"], *GAMES_LAYOUT)
    sinks.write_table(rooms.rooms_fact(ev), at["rooms"], ROOMS_ORDER)
    sinks.write_clustered(players.daily_player_fact(ev), at["player-days"], *PLAYER_DAYS_LAYOUT)
    built = _read_player_days(spark, at["player-days"])
    report = quality.quality_report(spark, _read_games(spark, at["games"]), _read_rooms(spark, at["rooms"]), built, as_of)
    sinks.write_table(report, at["checks"])
    return built


def stored_tables_check(spark, source_dir):
    """The six declared checks on the tables as the legacy hourly and the nightly runs left them."""
    runs = spark.read.parquet(runs_path(source_dir))
    last = {selector: replay.successful_runs(runs, selector)[-1][1] for selector in ("hourly", "daily")}
    return quality.quality_report(
        spark, games_schedule_replay_as_written(spark, source_dir), rooms_schedule_replay_as_written(spark, source_dir),
        daily_player_schedule_replay(spark, source_dir), last["hourly"], last["daily"])


def stored_tables_repair(spark, source_dir):
    """Dates on which the scheduled runs left wrong or missing rows; the stored tables are mended."""
    ev = load_events(spark, source_dir)
    locations = {
        "games": _replay_to(spark, source_dir, "games-replay", "hourly", replay.replay_games),
        "rooms": _replay_to(spark, source_dir, "rooms-replay", "hourly", replay.replay_rooms),
        "player_days": _replay_to(spark, source_dir, "player-days-replay", "daily", replay.replay_daily_player),
    }
    return repair.repair_tables(spark, ev, locations)


def restated_daily_totals(spark, source_dir):
    """Store a cleaned event log and the facts built from it; return how far reported daily totals were off."""
    at = {name: fresh_location(spark, f"restated-{name}") for name in ("events", "games", "rooms", "player-days")}
    delivered = load_events(spark, source_dir)
    sinks.write_clustered(restate.mended_events(delivered), at["events"], ["date_utc"], ["player_id", "room_id", "event_id"],
                          distinct_tasks=event_source.dedup_tasks(delivered))
    cleaned = sinks.read_table(spark, at["events"], event_source.EVENT_SCHEMA)
    sinks.write_clustered(games.games_fact(cleaned), at["games"], *GAMES_LAYOUT)
    sinks.write_table(rooms.rooms_fact(cleaned), at["rooms"], ROOMS_ORDER)
    sinks.write_clustered(players.daily_player_fact(cleaned), at["player-days"], *PLAYER_DAYS_LAYOUT)
    return restate.restated_daily_totals(delivered, cleaned)


def room_history(spark, source_dir):
    """What each hourly run knew about every room: one row per version with its period of validity."""
    clocks = [clock for _, clock in replay.successful_runs(spark.read.parquet(runs_path(source_dir)), "hourly")]
    location = fresh_location(spark, "room-history")
    sinks.write_table(history.room_history(load_events(spark, source_dir), clocks), location, ["room_id", "valid_from"])
    return sinks.read_table(spark, location, history.HISTORY_SCHEMA)
