"""Build small event tables for tests, row by row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from playfacts.sources.events import EVENT_COLUMNS, EVENT_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def event(event_id, when, name, player, balance=None, room=None, *, tournament=None, date=None,
          fee=None, spent=None, capacity=None, duration=None, score=None, position=None,
          reward=None, coins=None, price=None, arrived=None):
    when_ts = ts(when) if isinstance(when, str) else when
    row = dict(
        event_id=event_id, timestamp_utc=when_ts,
        date_utc=(date if date is not None else when_ts.date()) if date != "null" else None,
        event_name=name, player_id=player, balance_before=balance, tournament_id=tournament,
        room_id=room, entry_fee=fee, coins_spent=spent, players_capacity=capacity,
        play_duration=duration, score=score, position=position, reward=reward,
        coins_claimed=coins, price_usd=Decimal(price) if price is not None else None,
        ingested_at=ts(arrived) if isinstance(arrived, str) else (arrived or when_ts),
    )
    return tuple(row[c] for c in EVENT_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)
