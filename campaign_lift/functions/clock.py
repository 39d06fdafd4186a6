"""Date and time arithmetic in the shop's local time.

Timestamps are ``timestamp_ntz``. Built-ins such as ``date_trunc`` and ``unix_micros`` first convert
them to the session time zone, which shifts timestamps that fall in a daylight-saving gap. These
helpers avoid that conversion, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, lit, month, trunc, year

from campaign_lift.functions.columns import ColumnOrName, as_column

GRAINS = ("day", "week", "month", "quarter", "year")
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_sql(value: datetime) -> str:
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return expr(timestamp_ntz_sql(value))


def as_date(timestamp: ColumnOrName = "order_ts") -> Column:
    return as_column(timestamp).cast("date")


def truncate_date(day: ColumnOrName, grain: str) -> Column:
    """Truncate a date to the given grain. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return as_column(day) if grain == "day" else trunc(day, grain)


def month_offset(timestamp: ColumnOrName, origin: date) -> Column:
    """Return the number of calendar months from ``origin`` to a timestamp or date, ignoring the day."""
    return (year(timestamp) - origin.year) * 12 + month(timestamp) - origin.month


def offset_month_start(origin: date, offset: ColumnOrName) -> Column:
    """Return the first day of the month ``offset`` months after ``origin``."""
    return add_months(lit(date(origin.year, origin.month, 1)), as_column(offset))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return (seconds_between(timestamp_ntz_lit(EPOCH), timestamp) * 1_000_000).cast(
        "long"
    )
