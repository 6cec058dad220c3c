"""Event-time column functions.

All bucketing is done in UTC; entry points pin the session time zone so
that minute, hour and day boundaries do not move with the cluster's zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time: date, `T` or space, hours and minutes, optional
# seconds with an optional fraction, optional `Z` or ±hh, ±hhmm, ±hh:mm offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
    r"(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; anything else becomes null.

    The shape check keeps bare numbers (`1704067200`, `2024`) and bare times
    out; `try_to_timestamp` then rejects impossible dates such as 30 February
    without raising under ANSI mode. Text without an offset is read as UTC.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def minute_of(ts: Column) -> Column:
    """The UTC minute an instant falls in."""
    return F.date_trunc("minute", ts)


def hour_of(ts: Column) -> Column:
    """The UTC hour an instant falls in."""
    return F.date_trunc("hour", ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """`later - earlier` in seconds, keeping microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def now_or(now: datetime | None) -> Column:
    """A fixed instant when one is given, else the query's processing time."""
    if now is None:
        return F.current_timestamp()
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return F.lit(now).cast("timestamp")


def last_minutes(minutes: int, now: datetime | None = None) -> tuple[datetime, datetime]:
    """The dashboard's default range: the `minutes` ending at `now`."""
    end = now or datetime.now(timezone.utc)
    return end - timedelta(minutes=minutes), end


def in_range(ts: Column, start: datetime | None, end: datetime | None) -> Column:
    """`start <= ts <= end`; an open bound (None) does not filter.

    Written as two plain comparisons against literals so the predicate is
    pushed to the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(_utc(start)))
    if end is not None:
        cond = cond & (ts <= F.lit(_utc(end)))
    return cond


def _utc(value: datetime) -> datetime:
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value
