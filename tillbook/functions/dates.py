"""Clock, date-range presets and expiry rules as Column expressions.

The clock is always an explicit ``as_of`` datetime, turned into TIMESTAMP_NTZ / DATE
literals so that Catalyst folds them and pushes the comparisons into the scan.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

# Date-range presets; any other value means all time.
RANGE_DAYS_BACK = {"week": 7, "month": 30}


def ts_lit(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal (no session time zone is involved)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(TimestampNTZType())


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast(DateType())


def midnight(as_of: datetime) -> datetime:
    return datetime.combine(as_of.date(), time())


def range_bounds(range_name: str | None, as_of: datetime,
                 open_today: bool = False) -> tuple[datetime | None, datetime | None]:
    """Half-open [low, high) bounds of a preset.

    ``today`` is as_of's calendar date, or everything from its midnight on when
    ``open_today``; ``week`` and ``month`` start at midnight 7 or 30 days back and have no
    upper bound; anything else is unbounded.
    """
    start = midnight(as_of)
    if range_name == "today":
        return start, (None if open_today else start + timedelta(days=1))
    if range_name in RANGE_DAYS_BACK:
        return start - timedelta(days=RANGE_DAYS_BACK[range_name]), None
    return None, None


def in_range(ts: Column | str, range_name: str | None, as_of: datetime,
             open_today: bool = False) -> Column:
    """Filter condition for a timestamp column under a preset (True when unbounded)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    low, high = range_bounds(range_name, as_of, open_today)
    cond = F.lit(True)
    if low is not None:
        cond = cond & (col >= ts_lit(low))
    if high is not None:
        cond = cond & (col < ts_lit(high))
    return cond


def between_dates(ts: Column | str, start: date | None, end: date | None) -> Column:
    """created_at from ``start`` 00:00:00 through ``end`` 23:59:59.999999, inclusive."""
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ts_lit(datetime.combine(start, time())))
    if end is not None:
        cond = cond & (col < ts_lit(datetime.combine(end + timedelta(days=1), time())))
    return cond


def sellable_expiry(expiry: Column | str, as_of: datetime) -> Column:
    """Checkout rule: no expiry, or the expiry date at 00:00 is not before ``as_of``.

    A lot expiring on as_of's own date stops being sellable at midnight of that date.
    """
    col = F.col(expiry) if isinstance(expiry, str) else expiry
    # expiry 00:00 >= as_of  <=>  expiry >= ceil(as_of) as a date.
    first_ok = as_of.date() if as_of == midnight(as_of) else as_of.date() + timedelta(days=1)
    return col.isNull() | (col >= date_lit(first_ok))


def writeoff_expiry(expiry: Column | str, as_of: datetime) -> Column:
    """Write-off rule: no expiry, or expiry on or after as_of's date (today still counts)."""
    col = F.col(expiry) if isinstance(expiry, str) else expiry
    return col.isNull() | (col >= date_lit(as_of.date()))
