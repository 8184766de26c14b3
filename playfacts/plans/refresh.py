"""One scheduled refresh of a fact table at run clock ``as_of``.

``events`` is the event log as it had arrived by the run (callers cut it with
``ingested_at <= as_of`` when replaying history).  A missing table is built in
full; otherwise:

* games, ``corrected``: every date on which a room touched by the hourly window has
  a join is brought up to date -- no game of such a day is dropped, and follow-ups on
  later dates are attached.  An index of each room's days tells which rooms have
  changed; only their games are computed anew, the others are kept as stored;
* games, ``as_written``: the fact is recomputed from the two-hour window alone
  and replaces every date it yields (so a finished day keeps only the games of
  its last window, as the legacy job does);
* rooms, ``corrected``: events that arrived since the last run are merged into
  a stored state of each room; every room touched by the window gets its row
  from its state (NULL room matching NULL);
* rooms, ``as_written``: values computed from the window alone replace the
  stored ones; a NULL room never matches and is inserted again;
* player-days: yesterday's and today's partitions are rebuilt from the daily
  range and replaced (a day with no new rows keeps its stored rows).

Re-running a corrected refresh with the same ``as_of`` and source changes
nothing.

A corrected refresh reads the events of the window and those that arrived since the last
run; one of games also the days on which changed rooms were played, and the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playfacts.functions.clock import arrived_by, as_datetime, daily_window, hourly_window, ntz, run_window
from playfacts.functions.joins import join_on
from playfacts.functions.kinds import is_join
from playfacts.operators.games import games_fact, games_fact_as_written, games_fact_scoped
from playfacts.operators.players import daily_player_fact
from playfacts.operators.rooms import merge_room_states, room_state, rooms_fact, rooms_from_state
from playfacts.plans import room_days, versions
from playfacts.plans.sinks import (
    merge_upsert,
    overwrite_partitions,
    read_table,
    write_clustered,
    write_keyed,
)
from playfacts.plans.storage import materialize, table_exists
from playfacts.schemas import (
    GAMES_LAYOUT,
    GAMES_SCHEMA,
    PLAYER_DAYS_LAYOUT,
    ROOM_STATE_SCHEMA,
    ROOMS_SCHEMA,
)


def _check_mode(mode: str) -> None:
    if mode not in ("corrected", "as_written"):
        raise ValueError(f"unknown mode {mode!r}")


def touched_rooms(window_rows: DataFrame) -> DataFrame:
    """Distinct ``room_id`` values (NULL included) of the window's rows."""
    return window_rows.select("room_id").distinct()


def affected_dates(events: DataFrame, rooms: DataFrame) -> DataFrame:
    """Distinct ``date_utc`` of joins to ``rooms`` (NULL matching NULL)."""
    joins = events.where(is_join()).select("room_id", "date_utc")
    return join_on(joins, rooms, ["room_id"], "left_semi", null_safe=True).select("date_utc").distinct()


def date_filter(dates) -> F.Column:
    """``date_utc`` in ``dates``, a ``None`` entry selecting NULL dates."""
    real = [d for d in dates if d is not None]
    cond = F.col("date_utc").isin(real) if real else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col("date_utc").isNull()
    return cond


def refresh_games(spark: SparkSession, events: DataFrame, location: str, as_of,
                  mode: str = "corrected") -> None:
    _check_mode(mode)
    partition_by, cluster_by = GAMES_LAYOUT
    if mode == "as_written":
        if not table_exists(spark, location):
            write_clustered(games_fact(events, mode, as_of=as_of), location, partition_by, cluster_by)
            return
        legacy = games_fact_as_written(hourly_window(events, as_of), run_window(as_of))
        overwrite_partitions(legacy, location, partition_by, cluster_by)
        return
    index_at, run = room_days.index_location(location), room_days.run_number(as_of)
    indexed = room_days.last_run(spark, index_at)
    if indexed is None or indexed < run:
        room_days.add_arrivals(events, index_at, as_of, indexed)
    if not table_exists(spark, location):
        write_clustered(games_fact(events), location, partition_by, cluster_by)
        room_days.write_clocks(spark, index_at, room_days.DayClocks(run))
        return
    touched = touched_rooms(hourly_window(events, as_of))
    if indexed is not None and indexed > run:  # a run of the past once more: stored games may know too much
        dates = [r.date_utc for r in affected_dates(events, touched).collect()]
        rebuilt = games_fact_scoped(events, date_filter(dates))
    else:
        outdated = room_days.outdated(spark, index_at, touched)
        dates = outdated.write if outdated else []
        rebuilt = _changed_games(spark, events, location, outdated) if outdated else None
    if not dates:
        return
    # while days are replaced their clock is unknown, so that a run after a stop computes them in full
    clocks = room_days.read_clocks(spark, index_at).at(dates, None)
    room_days.write_clocks(spark, index_at, clocks)
    overwrite_partitions(rebuilt, location, partition_by, cluster_by)
    room_days.write_clocks(spark, index_at, clocks.at(dates, run))


def _changed_games(spark: SparkSession, events: DataFrame, location: str, outdated: room_days.Outdated) -> DataFrame:
    """All games of the outdated days: those of outdated rooms computed anew, the others as stored."""
    rooms = materialize(outdated.rooms)
    scope = join_on(events.where(date_filter(outdated.read)), rooms, ["room_id"], "left_semi", null_safe=True)
    anew = games_fact(scope).where(date_filter(outdated.write))
    stored = read_table(spark, location, GAMES_SCHEMA).where(date_filter(outdated.write))
    return join_on(stored, rooms, ["room_id"], "left_anti", null_safe=True).unionByName(anew)


def merge_new_events(spark: SparkSession, new: DataFrame, state_at: str, holds: str | int) -> None:
    """Merge the events ``new`` into the stored room states, which then hold all input up to ``holds``."""
    if not table_exists(spark, state_at):
        write_keyed(room_state(new), state_at, ["room_id"], holds)
        return
    fresh = materialize(room_state(new))
    stored = join_on(read_table(spark, state_at, ROOM_STATE_SCHEMA), fresh.select("room_id"), ["room_id"], "left_semi", null_safe=True)
    merge_upsert(spark, merge_room_states(stored.unionByName(fresh)), state_at, ["room_id"], ROOM_STATE_SCHEMA, check_unique=False, holds=holds)


def upsert_rooms_from_state(spark: SparkSession, touched: DataFrame, state_at: str, location: str) -> None:
    """Give every room in ``touched`` the row that follows from its state."""
    states = join_on(read_table(spark, state_at, ROOM_STATE_SCHEMA), touched, ["room_id"], "left_semi", null_safe=True)
    merge_upsert(spark, rooms_from_state(states), location, ["room_id"], ROOMS_SCHEMA, check_unique=False)


def room_states(location: str) -> str:
    """Where the states of a room table lie: beside it."""
    return f"{location}-states"


def refresh_rooms(spark: SparkSession, events: DataFrame, location: str, as_of,
                  mode: str = "corrected") -> None:
    _check_mode(mode)
    if mode == "as_written":
        if not table_exists(spark, location):
            write_keyed(rooms_fact(events, mode), location, ["room_id"])
            return
        legacy = rooms_fact(hourly_window(events, as_of), "as_written")
        merge_upsert(spark, legacy, location, ["room_id"], ROOMS_SCHEMA, null_safe=False)
        return
    state_at, until = room_states(location), as_datetime(as_of).isoformat(" ", "microseconds")
    held = versions.current(spark, state_at).holds
    touched = touched_rooms(hourly_window(events, as_of))
    if held and held > until:  # a run of the past once more: its states are gone
        scope = join_on(events, touched, ["room_id"], "left_semi", null_safe=True)
        merge_upsert(spark, rooms_fact(scope), location, ["room_id"], ROOMS_SCHEMA)
        return
    if held != until:
        arrived = arrived_by(events, as_of)
        merge_new_events(spark, arrived.where(F.col("ingested_at") > ntz(held)) if held else arrived, state_at, until)
    if table_exists(spark, location):
        upsert_rooms_from_state(spark, touched, state_at, location)
    else:
        write_keyed(rooms_from_state(read_table(spark, state_at, ROOM_STATE_SCHEMA)), location, ["room_id"])


def refresh_daily_player(spark: SparkSession, events: DataFrame, location: str, as_of,
                         mode: str = "corrected") -> None:
    _check_mode(mode)
    partition_by, cluster_by = PLAYER_DAYS_LAYOUT
    if not table_exists(spark, location):
        write_clustered(daily_player_fact(events, mode), location, partition_by, cluster_by)
        return
    rebuilt = daily_player_fact(daily_window(events, as_of), mode)
    overwrite_partitions(rebuilt, location, partition_by, cluster_by)
