"""How many tasks a shuffle should have for the rows it deals out."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

#: Rows that one task groups or compares with each other.
TASK_ROWS = 250_000


def row_tasks(df: DataFrame) -> int:
    """As many tasks as keep the rows of each bounded, and at least one for every core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / TASK_ROWS))
