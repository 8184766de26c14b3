"""The per-game fact: one row per player entry in a room, from join to claim.

A game is a ``(date_utc, player_id, tournament_id, room_id)`` group of joins.
Its follow-ups -- finishes, closes and claims -- are matched on the non-null
``(player_id, room_id)``; in ``as_written`` mode they must also share the
join's non-null ``date_utc``, so a game crossing midnight loses them.

The plan aggregates before it joins.  Joins are grouped by the game key,
follow-ups by their match key with conditional aggregates (one scan), and the
room occupancy by ``room_id``; two equi-joins then assemble the row.  Every
value that the legacy query took as a ``MAX`` over the product of joins,
finishes, closes and claims is rebuilt from per-side aggregates:

* ``balance_after_claim`` = max(balance_before - entry_fee) over the joins +
  max(coalesce(coins_claimed, 0)) over the claims, when a claim exists;
* ``score`` = the largest ``coalesce(finish, close, claim)`` over all choices of
  one row per kind (an absent kind contributing NULL).  With ``gap(x)`` meaning
  "no row of kind x, or one with a NULL score", that is
  ``greatest(max_f, when(gap_f, greatest(max_c, when(gap_c, max_r))))``.

Occupancy: ``corrected`` counts the distinct joiners of the room over all its
joins; ``as_written`` counts them per room and date and only among joins in a
clock-dependent two-hour range, 0 elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playfacts.functions.clock import RunWindow, in_time_range, run_window
from playfacts.functions.joins import join_on
from playfacts.functions.kinds import FOLLOW_UP_NAMES, is_any, is_claim, is_close, is_finish, is_join

GAME_KEYS = ["date_utc", "player_id", "tournament_id", "room_id"]
GAME_COLUMNS = [
    "date_utc", "player_id", "joined_time", "submit_time", "room_close_time",
    "play_duration", "balance_before", "balance_after_claim", "tournament_id", "room_id",
    "entry_fee", "players_capacity", "actual_players_in_room", "score", "position",
    "reward", "did_claim_reward", "claim_time",
]
LIFECYCLE_COLUMNS = [
    "date_utc", "player_id", "tournament_id", "room_id", "joined_time", "submit_time",
    "room_close_time", "claim_time", "did_claim_reward",
]


def _w(cond: Column, col: str) -> Column:
    return F.when(cond, F.col(col))


def join_groups(ev: DataFrame, extra=(), dealt_by=("room_id",)) -> DataFrame:
    """Joins grouped by the game key (plus ``extra`` columns).

    ``dealt_by`` names the columns of the game key that the groups are joined on next.  Few joins share
    a game, so the rows are dealt out by these at once instead of by the whole key first.
    """
    return (
        ev.where(is_join())
        .repartition(*dealt_by)
        .groupBy(*extra, *GAME_KEYS)
        .agg(
            F.min("timestamp_utc").alias("joined_time"),
            F.min("balance_before").alias("balance_before"),
            F.min("entry_fee").alias("entry_fee"),
            F.min("players_capacity").alias("players_capacity"),
            F.max(F.col("balance_before") - F.col("entry_fee")).alias("_net_max"),
        )
    )


def follow_up_aggregates(ev: DataFrame, match_keys) -> DataFrame:
    """Finishes, closes and claims aggregated per match key in one pass."""
    f, c, r = is_finish(), is_close(), is_claim()
    keyed = None
    for k in match_keys:
        part = F.col(k).isNotNull()
        keyed = part if keyed is None else keyed & part

    def gap(kind: Column) -> Column:
        # 1 when some row of the kind has a NULL score
        return F.max(F.when(kind & F.col("score").isNull(), F.lit(1)))

    return (
        ev.where(is_any(FOLLOW_UP_NAMES) & keyed)
        .groupBy(*match_keys)
        .agg(
            F.max(_w(f, "timestamp_utc")).alias("submit_time"),
            F.max(_w(c, "timestamp_utc")).alias("room_close_time"),
            F.max(_w(r, "timestamp_utc")).alias("claim_time"),
            F.max(F.when(f, F.coalesce(F.col("play_duration"), F.lit(0)))).alias("_duration"),
            F.max(_w(c, "position")).alias("position"),
            F.max(_w(c, "reward")).alias("reward"),
            F.max(F.when(r, F.lit(1))).alias("_has_claim"),
            F.max(F.when(r, F.coalesce(F.col("coins_claimed"), F.lit(0)))).alias("_coins_max"),
            F.max(F.when(f, F.lit(1))).alias("_has_f"),
            F.max(F.when(c, F.lit(1))).alias("_has_c"),
            F.max(_w(f, "score")).alias("_max_f"),
            F.max(_w(c, "score")).alias("_max_c"),
            F.max(_w(r, "score")).alias("_max_r"),
            gap(f).alias("_gap_f"),
            gap(c).alias("_gap_c"),
        )
    )


def score_expr() -> Column:
    """The largest first-non-null score over every (finish, close, claim) choice."""
    gap_f = F.col("_has_f").isNull() | (F.col("_gap_f") == 1)
    gap_c = F.col("_has_c").isNull() | (F.col("_gap_c") == 1)
    inner = F.greatest(F.col("_max_c"), F.when(gap_c, F.col("_max_r")))
    return F.greatest(F.col("_max_f"), F.when(gap_f, inner))


def occupancy(ev: DataFrame, keys=("room_id",), joins_filter: Column | None = None) -> DataFrame:
    """Distinct non-null joiners per ``keys`` (rows with a NULL key excluded)."""
    cond = is_join()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    if joins_filter is not None:
        cond = cond & joins_filter
    return (
        ev.where(cond)
        .groupBy(*keys)
        .agg(F.count_distinct("player_id").alias("actual_players_in_room"))
    )


def assemble_games(groups: DataFrame, follow: DataFrame, follow_keys,
                   occ: DataFrame | None, occ_keys, extra=()) -> DataFrame:
    """Left-join follow-ups and occupancy to the join groups; finish the columns."""
    g = groups
    if occ is not None:  # first, while the rows are narrow
        g = join_on(g, occ, occ_keys, "left")
        players = F.coalesce(F.col("actual_players_in_room"), F.lit(0)).cast("bigint")
    else:
        players = F.lit(0).cast("bigint")
    g = join_on(g, follow, follow_keys, "left")
    claimed = F.col("_has_claim") == 1
    return g.select(
        *extra,
        "date_utc",
        "player_id",
        "joined_time",
        "submit_time",
        "room_close_time",
        F.coalesce(F.col("_duration"), F.lit(0)).cast("bigint").alias("play_duration"),
        "balance_before",
        F.when(claimed, F.col("_net_max") + F.col("_coins_max")).cast("bigint").alias("balance_after_claim"),
        "tournament_id",
        "room_id",
        "entry_fee",
        "players_capacity",
        players.alias("actual_players_in_room"),
        score_expr().cast("bigint").alias("score"),
        "position",
        "reward",
        F.when(claimed, F.lit(1)).otherwise(F.lit(0)).alias("did_claim_reward"),
        "claim_time",
    )


def games_fact(ev: DataFrame, mode: str = "corrected", as_of=None) -> DataFrame:
    """One row per game.  ``as_of`` sets the occupancy clock of ``as_written``."""
    if mode == "as_written":
        if as_of is None:
            raise ValueError("as_written games need the run clock as_of")
        return games_fact_as_written(ev, run_window(as_of))
    if mode != "corrected":
        raise ValueError(f"unknown mode {mode!r}")
    keys = ["player_id", "room_id"]
    return assemble_games(
        join_groups(ev), follow_up_aggregates(ev, keys), keys, occupancy(ev), ["room_id"]
    )


def games_fact_as_written(ev: DataFrame, window: RunWindow | None = None,
                          occupancy_filter: Column | None = None) -> DataFrame:
    """Games with date-bound follow-ups and a clock-dependent occupancy.

    The occupancy counts joins whose ``timestamp_utc`` lies in ``window``'s time
    range; ``occupancy_filter`` replaces that range with any row predicate
    (replays pass each row's own run clock).
    """
    keys = ["player_id", "room_id", "date_utc"]
    if occupancy_filter is None:
        occupancy_filter = in_time_range(window)
    return assemble_games(
        join_groups(ev, dealt_by=["room_id", "date_utc"]),
        follow_up_aggregates(ev, keys),
        keys,
        occupancy(ev, ("room_id", "date_utc"), occupancy_filter),
        ["room_id", "date_utc"],
    )


# --- stages ---------------------------------------------------------------

def game_lifecycle(ev: DataFrame, mode: str = "corrected") -> DataFrame:
    """Times of each game's join, finish, close and claim, and its claimed flag."""
    keys = ["player_id", "room_id"] if mode == "corrected" else ["player_id", "room_id", "date_utc"]
    groups = join_groups(ev, dealt_by=keys)
    follow = follow_up_aggregates(ev, keys)
    g = join_on(groups, follow.select(*keys, "submit_time", "room_close_time", "claim_time", "_has_claim"), keys, "left")
    return g.select(
        *LIFECYCLE_COLUMNS[:-1],
        F.when(F.col("_has_claim") == 1, F.lit(1)).otherwise(F.lit(0)).alias("did_claim_reward"),
    )


def room_occupancy(ev: DataFrame) -> DataFrame:
    """Distinct joiners of each non-null room over all its joins."""
    return occupancy(ev).select("room_id", F.col("actual_players_in_room").cast("bigint"))


def room_occupancy_as_written(ev: DataFrame, as_of) -> DataFrame:
    """Distinct joiners per (room, date), counting only joins in the run's time range."""
    in_range = in_time_range(run_window(as_of))
    return (
        ev.where(is_join() & F.col("room_id").isNotNull() & F.col("date_utc").isNotNull())
        .groupBy("room_id", "date_utc")
        .agg(F.count_distinct(F.when(in_range, F.col("player_id"))).cast("bigint").alias("actual_players_in_room"))
    )


def _games_without_occupancy(ev: DataFrame) -> DataFrame:
    keys = ["player_id", "room_id"]
    return assemble_games(join_groups(ev, dealt_by=keys), follow_up_aggregates(ev, keys), keys, None, [])


def balance_after_claim(ev: DataFrame) -> DataFrame:
    """Join balance less entry fee plus coins claimed, for games with a claim."""
    return _games_without_occupancy(ev).select(*GAME_KEYS, "balance_after_claim")


def game_score(ev: DataFrame) -> DataFrame:
    """Score from the finish, else the close, else the claim."""
    return _games_without_occupancy(ev).select(*GAME_KEYS, "score")


# --- scoped builds for refreshes -------------------------------------------

def games_fact_scoped(ev: DataFrame, join_filter: Column) -> DataFrame:
    """Corrected games whose joins satisfy ``join_filter`` (for example, some dates).

    Follow-ups and occupancy are read only for the players and rooms of those
    joins (semi-joins), on any date, so a refresh of two days does not
    aggregate the whole history.
    """
    joins = ev.where(is_join() & join_filter)
    pairs = joins.where(F.col("player_id").isNotNull() & F.col("room_id").isNotNull()).select(
        "player_id", "room_id"
    ).distinct()
    rooms = joins.where(F.col("room_id").isNotNull()).select("room_id").distinct()
    fu = join_on(ev.where(is_any(FOLLOW_UP_NAMES)), pairs, ["player_id", "room_id"], "left_semi")
    occ_rows = join_on(ev.where(is_join()), rooms, ["room_id"], "left_semi")
    keys = ["player_id", "room_id"]
    return assemble_games(
        join_groups(joins), follow_up_aggregates(fu, keys), keys, occupancy(occ_rows), ["room_id"]
    )
