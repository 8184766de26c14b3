"""Output schemas of the three fact tables, used to read them back."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _TS, _DBL, _I = T.LongType(), T.DateType(), T.TimestampNTZType(), T.DoubleType(), T.IntegerType()


def _schema(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


GAMES_SCHEMA = _schema([
    ("date_utc", _D), ("player_id", _L), ("joined_time", _TS), ("submit_time", _TS),
    ("room_close_time", _TS), ("play_duration", _L), ("balance_before", _L),
    ("balance_after_claim", _L), ("tournament_id", _L), ("room_id", _L), ("entry_fee", _L),
    ("players_capacity", _L), ("actual_players_in_room", _L), ("score", _L), ("position", _L),
    ("reward", _L), ("did_claim_reward", _I), ("claim_time", _TS),
])

ROOMS_SCHEMA = _schema([
    ("room_id", _L), ("tournament_id", _L), ("players_capacity", _L), ("entry_fee", _L),
    ("room_open_time", _TS), ("room_closing_time", _TS), ("actual_players", _L),
    ("total_coins_sink", _L), ("total_coins_rewards", _L), ("avg_play_duration", _DBL),
    ("room_open_duration", _DBL), ("is_closed", _I), ("is_full", _I),
])

#: Mergeable state of a room, from which its row follows.
ROOM_STATE_SCHEMA = _schema([
    ("room_id", _L), ("joins", _L), ("tournament_id", _L), ("players_capacity", _L), ("entry_fee", _L),
    ("room_open_time", _TS), ("min_capacity", _L), ("sink", _L), ("closing_time", _TS), ("rewards", _L),
    ("play_time", _L), ("finishes", _L), ("players", T.ArrayType(_L)),
])

PLAYER_DAYS_SCHEMA = _schema([
    ("player_id", _L), ("date_utc", _D), ("balance_day_start", _L), ("balance_day_end", _L),
    ("matches_played", _L), ("total_matches_duration", _L), ("matches_won_reward", _L),
    ("matches_claimed", _L), ("coins_sink_tournaments", _L), ("coins_source_tournaments", _L),
    ("max_score", _L), ("avg_score", _DBL), ("max_position", _L), ("avg_position", _DBL),
    ("max_reward_won_streak", _L), ("max_losing_streak", _L), ("revenue", T.DecimalType(22, 2)),
    ("coins_source_purchases", _L),
])

# How each fact is laid out on storage: (partition columns, sort columns).
GAMES_LAYOUT = (["date_utc"], ["player_id", "room_id"])
PLAYER_DAYS_LAYOUT = (["date_utc"], ["player_id"])
ROOMS_ORDER = ["room_id"]
