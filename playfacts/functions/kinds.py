"""Event kinds and the predicates that select them.

Kinds are matched on the exact ``event_name`` (case and white space count), as
the fact tables do.  ``canonical_name`` maps a misspelt variant back to the
kind it stands for, for profiling and quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five event names the fact tables read, exactly as the event log writes them.
JOIN = "tournamentJoined"
FINISH = "tournamentFinished"
CLOSE = "tournamentRoomClosed"
CLAIM = "tournamentRewardClaimed"
PURCHASE = "purchase"

KNOWN_NAMES = (JOIN, FINISH, CLOSE, CLAIM, PURCHASE)
TOURNAMENT_NAMES = (JOIN, FINISH, CLOSE, CLAIM)
FOLLOW_UP_NAMES = (FINISH, CLOSE, CLAIM)


def is_kind(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


def is_join() -> Column:
    return is_kind(JOIN)


def is_finish() -> Column:
    return is_kind(FINISH)


def is_close() -> Column:
    return is_kind(CLOSE)


def is_claim() -> Column:
    return is_kind(CLAIM)


def is_purchase() -> Column:
    return is_kind(PURCHASE)


def is_any(names) -> Column:
    return F.col("event_name").isin(list(names))


def squeezed_name(col: Column | str = "event_name") -> Column:
    """Lower-cased name with all white space and underscores removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"[\s_]+", ""))


def canonical_name(col: Column | str = "event_name") -> Column:
    """The known name a (possibly misspelt) event name stands for, else NULL."""
    sq = squeezed_name(col)
    expr = None
    for name in KNOWN_NAMES:
        cond = sq == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
