"""Equi-joins on named keys between DataFrames that share a lineage.

Stages of one fact are all derived from the same event scan, so their key
columns carry the same attribute ids and a plain ``left[k] == right[k]`` is
ambiguous to the analyzer.  ``join_on`` renames the right side's keys first
and keeps the left side's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys, how: str = "left",
            null_safe: bool = False) -> DataFrame:
    """Join on equal ``keys`` (NULL matching NULL when ``null_safe``).

    The result has the left side's columns followed by the right side's
    non-key columns.  No hint is given: Spark (with adaptive execution, from
    measured sizes) picks the join strategy.
    """
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        l, r = F.col(k), F.col(f"_rk_{k}")
        part = l.eqNullSafe(r) if null_safe else l == r
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def broadcast_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    For control tables (run schedules, day lists) whose size is bounded by
    time, not by data volume; beyond the bound the join falls back to a
    shuffle join chosen by Spark.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
