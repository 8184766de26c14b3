"""Refresh windows derived from a run's clock.

A scheduled run at clock ``t`` reads two ranges, both inclusive:

* the daily range: ``date_utc`` between ``date(t) - 1 day`` and ``date(t)``;
* the hourly range: the daily range, and ``timestamp_utc`` between
  ``hour(t) - 2 hours`` and ``hour(t)``, where ``hour(t)`` is ``t`` truncated to
  the hour.

Bounds for a single run are computed in Python from an explicit ``as_of`` and
passed to Spark as ``timestamp_ntz``/``date`` literals, so results do not depend
on the session time zone.  For many runs at once (schedule replays) the same
bounds are built as column expressions from each run's ``started_at``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURLY_SPAN = dt.timedelta(hours=2)


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


@dataclass(frozen=True)
class RunWindow:
    """The daily and hourly input ranges of one run at clock ``as_of``."""

    as_of: dt.datetime

    @property
    def end_date(self) -> dt.date:
        return self.as_of.date()

    @property
    def start_date(self) -> dt.date:
        return self.end_date - dt.timedelta(days=1)

    @property
    def end_time(self) -> dt.datetime:
        return self.as_of.replace(minute=0, second=0, microsecond=0)

    @property
    def start_time(self) -> dt.datetime:
        return self.end_time - HOURLY_SPAN


def run_window(as_of) -> RunWindow:
    return RunWindow(as_datetime(as_of))


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal, free of the session time zone."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def in_daily_range(window: RunWindow) -> Column:
    return F.col("date_utc").between(date_lit(window.start_date), date_lit(window.end_date))


def in_time_range(window: RunWindow, ts: str = "timestamp_utc") -> Column:
    return F.col(ts).between(ntz(window.start_time), ntz(window.end_time))


def in_hourly_range(window: RunWindow) -> Column:
    return in_daily_range(window) & in_time_range(window)


def daily_window(ev: DataFrame, as_of) -> DataFrame:
    """Rows dated yesterday or today relative to ``as_of``; NULL dates excluded."""
    return ev.where(in_daily_range(run_window(as_of)))


def hourly_window(ev: DataFrame, as_of) -> DataFrame:
    """The daily range, further cut to the two hours ending at the top of the hour."""
    return ev.where(in_hourly_range(run_window(as_of)))


def arrived_by(ev: DataFrame, as_of) -> DataFrame:
    """Rows that had reached the loader by ``as_of`` (``ingested_at <= as_of``)."""
    return ev.where(F.col("ingested_at") <= ntz(as_of))


# --- per-row clocks -------------------------------------------------------

def hour_floor(ts: Column) -> Column:
    """``ts`` truncated to the hour, computed from its fields (no time zone)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def add_hours(ts: Column, hours: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0), F.lit(0))


def window_slots(ts: Column) -> Column:
    """The top-of-hour clocks ``h`` with ``h - 2h <= ts <= h``: two or three of them.

    A run whose truncated clock is ``h`` sees an event at ``ts`` in its time range
    exactly when ``h`` is one of these slots.
    """
    floor = hour_floor(ts)
    on_the_hour = F.array(floor, add_hours(floor, 1), add_hours(floor, 2))
    within = F.array(add_hours(floor, 1), add_hours(floor, 2))
    # a plain CASE keeps the expression inside generated code (no lambda)
    return F.when(floor == ts, on_the_hour).otherwise(within)


def run_catches(clock: Column, slot: Column | None = None) -> Column:
    """Whether the run at ``clock`` reads the current row in its hourly window.

    With ``slot`` (the run's truncated clock) given, the time-range check is
    implied by how the row was matched to the slot and only the arrival and date
    checks remain.
    """
    hour = hour_floor(clock) if slot is None else slot
    run_date = F.to_date(clock)
    cond = (F.col("ingested_at") <= clock) & F.col("date_utc").between(
        F.date_sub(run_date, 1), run_date
    )
    if slot is None:
        cond = cond & F.col("timestamp_utc").between(add_hours(hour, -2), hour)
    return cond


# --- ordering -------------------------------------------------------------

def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, from its fields.

    Built from the calendar fields so that no session time zone is involved.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with six fraction digits
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


#: Where rows without a time stand: before all others.
_NO_TIME = -(10**17)
_ID_SHIFT = 2**63
_ID_SPAN = 10**20


def order_key(ts: str = "timestamp_utc", tiebreak: str = "event_id") -> Column:
    """A ``decimal(38,0)`` that orders rows by ``ts`` (NULL first) and then ``tiebreak``.

    A single fixed-width number keeps ``min_by``/``max_by`` on Spark's hash
    aggregation path (a struct key would force a sort-based aggregate).  The
    id is shifted to be non-negative and occupies the 20 low decimal digits.
    """
    micros = F.coalesce(epoch_micros(F.col(ts)), F.lit(_NO_TIME)).cast("decimal(38,0)")
    ident = F.col(tiebreak).cast("decimal(38,0)") + F.lit(str(_ID_SHIFT)).cast("decimal(38,0)")
    return (micros * F.lit(str(_ID_SPAN)).cast("decimal(38,0)") + ident).cast("decimal(38,0)")


def whole_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero, as a double.

    Free of the session time zone, so an hour skipped by daylight saving counts as none.
    """
    return F.try_divide(epoch_micros(end) - epoch_micros(start), F.lit(1_000_000)).cast("bigint").cast("double")
