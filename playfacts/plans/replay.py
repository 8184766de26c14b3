"""Replay of the logged scheduled runs, and what those runs could not see.

A replay applies the successful runs of ``refresh_runs`` in order
(``started_at``, then ``run_id``), each at its own clock ``t`` over the events
that had arrived by then (``ingested_at <= t``).  The first run builds the
table in full; every later run refreshes it as ``plans.refresh`` does.

Running hundreds of Spark jobs one run at a time would be slow, so each chunk
of runs is applied as one declarative job that yields exactly the state the
runs would leave when applied one after the other:

* runs in one top-of-hour slot share a window and the latest of them sees
  every row an earlier one saw, so each event needs only the latest clock
  that caught it: it looks up the two or three slots whose two-hour range
  holds its ``timestamp_utc`` (``clock.window_slots``) in the slot table (a
  small table, broadcast behind a size check) -- no row is repeated per run;
* a room's or day's cut-off then follows from per-room maxima of those clocks
  and per-(room, day) earliest arrivals, so no group is paired with every run
  that touched it; cut-offs per day are broadcast behind a size check, those per
  room are joined by adaptive execution;
* corrected games: a day's rows end as ``games_fact`` over the events arrived
  by the *last* run that rebuilt the day -- so one cut-off clock per day is
  computed and the fact is built once with per-day cut-offs;
* corrected rooms: likewise one cut-off clock per touched room;
* player-days: one cut-off clock per day covered by a nightly run;
* legacy games and rooms: a day (room) ends with the rows computed from the
  window of the last run that yielded it; NULL rooms never match, so every run
  adds its own NULL room row.

Progress is recorded with every chunk, so a stopped replay resumes after its last
completed one.  Tables by day have a marker file ``_replay_progress``, and applying a chunk
to them again is harmless.  Room tables store the progress with their version, in the same
rename, so no chunk is applied twice: the legacy upsert would add its NULL rooms again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playfacts.functions.clock import hour_floor, ntz, run_catches, window_slots
from playfacts.functions.joins import broadcast_bounded, join_on
from playfacts.functions.kinds import FOLLOW_UP_NAMES, TOURNAMENT_NAMES, is_any, is_join
from playfacts.operators import games as games_ops
from playfacts.operators import players as player_ops
from playfacts.operators import rooms as room_ops
from playfacts.plans import versions
from playfacts.plans.sinks import (
    merge_upsert,
    overwrite_partitions,
    write_clustered,
    write_keyed,
)
from playfacts.plans.storage import materialize, read_text, table_exists, write_text
from playfacts.schemas import GAMES_LAYOUT, PLAYER_DAYS_LAYOUT, ROOMS_SCHEMA

# Upper bound on rows of a run schedule that may be broadcast (one run per
# hour is under 9,000 rows a year).
MAX_BROADCAST_RUNS = 1_000_000
PROGRESS_FILE = "_replay_progress"


# --- the schedule ---------------------------------------------------------

def successful_runs(runs: DataFrame, selector: str) -> list[tuple[int, object]]:
    """``(run_id, clock)`` of the successful runs of ``selector``, in run order.

    The schedule is a small control table (one row per slot of the cron
    entry), so it is brought to the driver to be cut into ordered chunks.
    """
    rows = (
        runs.where((F.col("selector") == selector) & (F.col("status") == "success"))
        .select("run_id", F.col("started_at").alias("clock"))
        .orderBy("clock", "run_id")
        .collect()
    )
    return [(r.run_id, r.clock) for r in rows]


def _runs_frame(spark: SparkSession, runs) -> DataFrame:
    return spark.createDataFrame(
        [(int(i), str(t)) for i, t in runs], "run_id bigint, clock_text string"
    ).select("run_id", F.col("clock_text").cast("timestamp_ntz").alias("clock"))


def caught_rows(ev: DataFrame, runs: DataFrame) -> DataFrame:
    """Each event row once per run that reads it in its hourly window, with
    that run's ``run_id`` and ``clock``.  A row meets at most three slots."""
    slotted = ev.withColumn("_slot", F.explode(window_slots(F.col("timestamp_utc"))))
    sched = broadcast_bounded(
        runs.select("run_id", "clock", hour_floor(F.col("clock")).alias("_slot")), MAX_BROADCAST_RUNS
    )
    return slotted.join(sched, "_slot").where(run_catches(F.col("clock"), F.col("_slot"))).drop("_slot")


def slot_table(runs: DataFrame) -> DataFrame:
    """Per top-of-hour slot, the latest clock of a run in it.

    Runs in one slot share their window; the latest also sees every row an
    earlier one saw, so it alone decides what the slot catches.
    """
    return runs.groupBy(hour_floor(F.col("clock")).alias("_slot")).agg(
        F.max("clock").alias("_latest"))


def latest_catch(ev: DataFrame, runs: DataFrame, out: str = "_caught_by") -> DataFrame:
    """``ev`` with ``out``: the latest clock of a run in ``runs`` whose hourly
    window reads the row by that clock, else NULL.

    Each row looks up its two or three slots in the (broadcast, size-checked)
    slot table; no row is repeated per run.
    """
    slots = slot_table(runs)
    small = slots.count() <= MAX_BROADCAST_RUNS
    rows = ev.withColumn("_slots", window_slots(F.col("timestamp_utc")))
    best = None
    for i in range(3):
        s = slots.select(F.col("_slot").alias(f"_s{i}"), F.col("_latest").alias(f"_t{i}"))
        rows = rows.join(F.broadcast(s) if small else s, F.get(F.col("_slots"), i) == F.col(f"_s{i}"),
                         "left")
        slot_date = F.to_date(F.col(f"_s{i}"))
        hit = F.when(
            (F.col("ingested_at") <= F.col(f"_t{i}"))
            & F.col("date_utc").between(F.date_sub(slot_date, 1), slot_date),
            F.col(f"_t{i}"),
        )
        best = hit if best is None else F.greatest(best, hit)
    drop = ["_slots"] + [f"_s{i}" for i in range(3)] + [f"_t{i}" for i in range(3)]
    return rows.withColumn(out, best).drop(*drop)


def day_table(days: DataFrame) -> DataFrame:
    """``days`` (one row per calendar day), computed once and broadcast behind a
    size check, so that a join with it leaves the log where it lies."""
    return broadcast_bounded(materialize(days), MAX_BROADCAST_RUNS)


def _arrived(cut: str = "_cut"):
    return F.col("ingested_at") <= F.col(cut)


def _chunks(items, size):
    if not size:
        yield items
        return
    for i in range(0, len(items), size):
        yield items[i:i + size]


def _progress(spark, location):
    held = versions.current(spark, location).holds
    if held is not None:
        return held
    text = read_text(spark, f"{location}/{PROGRESS_FILE}") if table_exists(spark, location) else None
    return int(text.split()[0]) if text else -1


def _mark(spark, location, index, run_id):
    write_text(spark, f"{location}/{PROGRESS_FILE}", f"{index} {run_id}\n")


def _replay(spark, runs, location, build_first, apply_chunk, chunk_runs, keyed=False):
    """Drive the ordered chunks with resume; ``apply_chunk(runs_df)`` writes.

    Replacing days can be repeated, so for tables by day a marker file written after each chunk
    will do.  An upsert can add rows each time, so a keyed table takes the number of the last run in
    (``apply_chunk(runs_df, number)``) with the version itself: a chunk is applied whole or not at all.
    """
    if not runs:
        return
    done = _progress(spark, location)
    if done < 0:
        build_first(runs[0][1])
        done = 0
        if not keyed:
            _mark(spark, location, 0, runs[0][0])
    pending = list(enumerate(runs))[done + 1:]
    for chunk in _chunks(pending, chunk_runs):
        runs_df, (last_index, (last_id, _)) = _runs_frame(spark, [r for _, r in chunk]), chunk[-1]
        if keyed:
            apply_chunk(runs_df, last_index)
        else:
            apply_chunk(runs_df)
            _mark(spark, location, last_index, last_id)


# --- corrected games ------------------------------------------------------

def games_at_cuts(ev: DataFrame, cuts: DataFrame) -> DataFrame:
    """Corrected games of each day in ``cuts`` (``date_utc``, ``_cut``), built
    from the events arrived by that day's cut-off clock."""
    joins = join_on(ev.where(is_join()), cuts, ["date_utc"], "inner", null_safe=True).where(_arrived())
    keyed = F.col("player_id").isNotNull() & F.col("room_id").isNotNull()
    pairs = joins.where(keyed).select("player_id", "room_id", "_cut").distinct()
    follow = join_on(ev.where(is_any(FOLLOW_UP_NAMES) & keyed), pairs, ["player_id", "room_id"],
                     "inner").where(_arrived())
    rooms = joins.where(F.col("room_id").isNotNull()).select("room_id", "_cut").distinct()
    occ_rows = join_on(ev.where(is_join() & F.col("room_id").isNotNull()), rooms, ["room_id"],
                       "inner").where(_arrived())
    fu_keys = ["player_id", "room_id", "_cut"]
    return games_ops.assemble_games(
        games_ops.join_groups(joins, extra=["_cut"], dealt_by=["room_id", "_cut"]),
        games_ops.follow_up_aggregates(follow, fu_keys),
        fu_keys,
        games_ops.occupancy(occ_rows, ("room_id", "_cut")),
        ["room_id", "_cut"],
    )


def _room_catch_clocks(ev: DataFrame, runs: DataFrame) -> DataFrame:
    """Per room (NULL one group): the latest clock of a run whose window
    touched it."""
    narrow = ev.select("room_id", "date_utc", "timestamp_utc", "ingested_at")
    return (
        latest_catch(narrow, runs)
        .where(F.col("_caught_by").isNotNull())
        .groupBy("room_id")
        .agg(F.max("_caught_by").alias("_touch"))
    )


def _day_cuts_games(ev: DataFrame, runs: DataFrame) -> DataFrame:
    """Per day: the clock of the last run in ``runs`` that rebuilt it.

    A run rebuilds day d if it touched a room with a join on d that had
    arrived by its clock.  For one room the latest touching run is the one to
    test (its clock is the largest), so the cut-off of d is the largest
    ``_touch`` of a room whose earliest-arrived join on d is not later than it.
    """
    arrivals = ev.where(is_join()).groupBy("room_id", "date_utc").agg(
        F.min("ingested_at").alias("_arrived"))
    hits = join_on(arrivals, _room_catch_clocks(ev, runs), ["room_id"], "inner",
                   null_safe=True).where(F.col("_arrived") <= F.col("_touch"))
    return hits.groupBy("date_utc").agg(F.max("_touch").alias("_cut"))


def replay_games(spark: SparkSession, ev: DataFrame, runs, location: str,
                 chunk_runs: int | None = None) -> None:
    partition_by, cluster_by = GAMES_LAYOUT

    def first(t):
        write_clustered(games_ops.games_fact(ev.where(F.col("ingested_at") <= ntz(t))), location,
                        partition_by, cluster_by)

    def chunk(runs_df):
        cuts = day_table(_day_cuts_games(ev, runs_df))
        overwrite_partitions(games_at_cuts(ev, cuts), location, partition_by, cluster_by)

    _replay(spark, runs, location, first, chunk, chunk_runs)


# --- corrected rooms ------------------------------------------------------

def replay_rooms(spark: SparkSession, ev: DataFrame, runs, location: str,
                 chunk_runs: int | None = None) -> None:
    tour = ev.where(is_any(TOURNAMENT_NAMES))

    def first(t):
        write_keyed(room_ops.rooms_fact(tour.where(F.col("ingested_at") <= ntz(t))), location, ["room_id"], holds=0)

    def chunk(runs_df, last_run):
        first_join = ev.where(is_join()).groupBy("room_id").agg(
            F.min("ingested_at").alias("_first_join"))
        # a touched room is rebuilt only if it has a join by the run's clock;
        # the latest touching run is the one that decides
        cuts = join_on(_room_catch_clocks(ev, runs_df), first_join, ["room_id"], "inner",
                       null_safe=True).where(F.col("_first_join") <= F.col("_touch")).select(
            "room_id", F.col("_touch").alias("_cut"))
        scoped = join_on(tour, cuts, ["room_id"], "inner", null_safe=True).where(_arrived())
        merge_upsert(spark, room_ops.rooms_fact(scoped), location, ["room_id"], ROOMS_SCHEMA,
                     null_safe=True, holds=last_run)

    _replay(spark, runs, location, first, chunk, chunk_runs, keyed=True)


# --- player-days ----------------------------------------------------------

def replay_daily_player(spark: SparkSession, ev: DataFrame, runs, location: str,
                        chunk_runs: int | None = None) -> None:
    partition_by, cluster_by = PLAYER_DAYS_LAYOUT

    def first(t):
        write_clustered(player_ops.daily_player_fact(ev.where(F.col("ingested_at") <= ntz(t))),
                        location, partition_by, cluster_by)

    def chunk(runs_df):
        arrival = ev.where(F.col("date_utc").isNotNull()).groupBy("date_utc").agg(
            F.min("ingested_at").alias("_first"))
        run_days = runs_df.select(
            "clock", F.explode(F.array(F.date_sub(F.to_date("clock"), 1), F.to_date("clock")))
            .alias("date_utc"))
        covered = join_on(arrival, run_days, ["date_utc"], "inner").where(
            F.col("_first") <= F.col("clock"))
        cuts = day_table(covered.groupBy("date_utc").agg(F.max("clock").alias("_cut")))
        rows = join_on(ev, cuts, ["date_utc"], "inner").where(_arrived()).drop("_cut")
        overwrite_partitions(player_ops.daily_player_fact(rows), location, partition_by, cluster_by)

    _replay(spark, runs, location, first, chunk, chunk_runs)


# --- legacy games and rooms -----------------------------------------------

def _last_run_rows(ev: DataFrame, runs: DataFrame, key: str) -> DataFrame:
    """For each non-null ``key`` value, the window rows (of that value) of the
    last run in ``runs`` whose window holds a join with it.

    The last such run has the largest clock; its window is recovered from the
    clock alone, so rows are matched to one run each, never exploded per run.
    """
    joins = latest_catch(ev.where(is_join() & F.col(key).isNotNull())
                         .select(key, "date_utc", "timestamp_utc", "ingested_at"), runs)
    chosen = joins.groupBy(key).agg(F.max("_caught_by").alias("_clock"))
    if key == "date_utc":
        chosen = day_table(chosen)
    rows = join_on(ev.where(F.col(key).isNotNull()), chosen, [key], "inner")
    return rows.where(run_catches(F.col("_clock"))).drop("_clock")


def replay_games_as_written(spark: SparkSession, ev: DataFrame, runs, location: str,
                            chunk_runs: int | None = None) -> None:
    partition_by, cluster_by = GAMES_LAYOUT

    def first(t):
        fact = games_ops.games_fact(ev.where(F.col("ingested_at") <= ntz(t)), "as_written", as_of=t)
        write_clustered(fact, location, partition_by, cluster_by)

    def chunk(runs_df):
        # every row of the chosen window lies in its run's time range, so the
        # legacy occupancy counts all of that day's joins in it
        rows = _last_run_rows(ev, runs_df, "date_utc")
        fact = games_ops.games_fact_as_written(rows, occupancy_filter=F.lit(True))
        overwrite_partitions(fact, location, partition_by, cluster_by)

    _replay(spark, runs, location, first, chunk, chunk_runs)


def replay_rooms_as_written(spark: SparkSession, ev: DataFrame, runs, location: str,
                            chunk_runs: int | None = None) -> None:
    tour = ev.where(is_any(TOURNAMENT_NAMES))

    def first(t):
        write_keyed(room_ops.rooms_fact(tour.where(F.col("ingested_at") <= ntz(t)), "as_written"),
                    location, ["room_id"], holds=0)

    def chunk(runs_df, last_run):
        real = _last_run_rows(tour, runs_df, "room_id")
        named = room_ops.rooms_fact_as_written(real).where(F.col("room_id").isNotNull())
        # a NULL room never matches: each run's window adds its own NULL row
        nulls = caught_rows(tour.where(F.col("room_id").isNull()), runs_df)
        null_rows = room_ops.rooms_fact_as_written(nulls, extra=["run_id"]).drop("run_id")
        merge_upsert(spark, named.unionByName(null_rows), location, ["room_id"], ROOMS_SCHEMA,
                     null_safe=False, check_unique=False, holds=last_run)

    _replay(spark, runs, location, first, chunk, chunk_runs, keyed=True)


# --- late events ----------------------------------------------------------

def late_events_report(ev: DataFrame, runs: DataFrame) -> DataFrame:
    """Per day: rows, rows no hourly run caught, and joins among them.

    A run caught a row if it had arrived by the run's clock and lay in the
    run's hourly window; ``latest_catch`` finds the latest such clock per row
    from the slot table, so a row no run caught has none.
    """
    hourly = runs.where((F.col("selector") == "hourly") & (F.col("status") == "success")).select(
        "run_id", F.col("started_at").alias("clock"))
    rows = latest_catch(ev.select("date_utc", "event_name", "timestamp_utc", "ingested_at"), hourly)
    missed = F.col("_caught_by").isNull()
    return rows.groupBy("date_utc").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(missed, F.lit(1))).alias("missed_rows"),
        F.count(F.when(missed & is_join(), F.lit(1))).alias("missed_joins"),
    )


def run_window_coverage(ev: DataFrame, runs: DataFrame) -> DataFrame:
    """Per successful hourly run: the rows its window range holds by now, how
    many it saw by its clock, and how many arrived after it (its late loss).

    Rows meet their two or three slots; each slot holds few runs (a retry at
    most), so the match multiplies rows by a small constant, never by the
    number of runs.
    """
    hourly = runs.where((F.col("selector") == "hourly") & (F.col("status") == "success")).select(
        "run_id", F.col("started_at").alias("clock"), hour_floor(F.col("started_at")).alias("_slot"))
    slotted = ev.select("date_utc", "timestamp_utc", "ingested_at", "event_name").withColumn(
        "_slot", F.explode(window_slots(F.col("timestamp_utc"))))
    sched = broadcast_bounded(hourly, MAX_BROADCAST_RUNS)
    run_date = F.to_date(F.col("clock"))
    in_range = slotted.join(sched, "_slot").where(
        F.col("date_utc").between(F.date_sub(run_date, 1), run_date))
    seen = F.col("ingested_at") <= F.col("clock")
    counts = in_range.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.count(F.when(seen, F.lit(1))).alias("seen_rows"),
        F.count(F.when(~seen & is_join(), F.lit(1))).alias("late_joins"),
    )
    return join_on(hourly.drop("_slot"), counts, ["run_id"], "left").select(
        "run_id",
        F.col("clock").alias("started_at"),
        F.coalesce(F.col("window_rows"), F.lit(0)).alias("window_rows"),
        F.coalesce(F.col("seen_rows"), F.lit(0)).alias("seen_rows"),
        (F.coalesce(F.col("window_rows"), F.lit(0)) - F.coalesce(F.col("seen_rows"), F.lit(0)))
        .alias("late_rows"),
        F.coalesce(F.col("late_joins"), F.lit(0)).alias("late_joins"),
    )
