"""Per-kind extracts of the event log: one filtered projection per event kind.

Each is a narrow ``where`` + ``select``; Catalyst pushes the name filter and
the column list into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playfacts.functions.kinds import is_claim, is_close, is_finish, is_join

JOIN_COLUMNS = [
    "timestamp_utc", "date_utc", "player_id", "balance_before", "tournament_id",
    "room_id", "entry_fee", "coins_spent", "players_capacity",
]
FINISH_COLUMNS = [
    "timestamp_utc", "date_utc", "player_id", "tournament_id", "room_id",
    "play_duration", "score",
]
CLOSE_COLUMNS = [
    "timestamp_utc", "date_utc", "player_id", "tournament_id", "room_id",
    "score", "position", "reward",
]
CLAIM_COLUMNS = CLOSE_COLUMNS + ["coins_claimed"]


def tournament_joins(ev: DataFrame) -> DataFrame:
    """Join events with balance, entry fee, coins spent and room capacity."""
    return ev.where(is_join()).select(*JOIN_COLUMNS)


def tournament_finishes(ev: DataFrame) -> DataFrame:
    """Finish events with play duration and score."""
    return ev.where(is_finish()).select(*FINISH_COLUMNS)


def player_room_closes(ev: DataFrame) -> DataFrame:
    """Per-player room close events with score, final position and reward."""
    return ev.where(is_close()).select(*CLOSE_COLUMNS)


def reward_claims(ev: DataFrame) -> DataFrame:
    """Reward claim events with the coins claimed."""
    return ev.where(is_claim()).select(*CLAIM_COLUMNS)
