"""Study period definitions and time range utilities."""

from __future__ import annotations

import calendar
import operator
from dataclasses import astuple, dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from campaign_lift.functions.clock import timestamp_ntz_lit, timestamp_ntz_sql
from campaign_lift.functions.columns import ColumnOrName, as_column, explode_range

ORDER_DAY = "order_day"
"""Date column derived from ``order_ts``; the sort key of the order tables this library writes."""


def add_months(start: datetime, months: int) -> datetime:
    """Add calendar months, clamping the day to the end of the target month."""
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    day = min(start.day, calendar.monthrange(year, month + 1)[1])
    return start.replace(year=year, month=month + 1, day=day)


def count_month_boundaries(start: datetime, end: datetime) -> int:
    """Return the number of month boundaries between two timestamps."""
    return (end.year - start.year) * 12 + end.month - start.month


def require_month_start(value: datetime) -> None:
    """Raise ``ValueError`` unless ``value`` is midnight on the first day of a month."""
    if value != datetime(value.year, value.month, 1):
        raise ValueError(f"{value} is not the first instant of a month")


@dataclass(frozen=True)
class Span:
    """A half-open time range ``[start, end)``. A bound of ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def months_before(cls, end: datetime, months: int) -> Span:
        return cls(add_months(end, -months), end)

    @classmethod
    def months_from(cls, start: datetime, months: int) -> Span:
        return cls(start, add_months(start, months))

    def contains(self, ts_col: str = "order_ts") -> Column:
        """Return a range predicate that compares ``ts_col`` directly with literals to allow predicate pushdown."""
        bounds = [(">=", self.start), ("<", self.end)]
        return expr(
            " AND ".join(
                f"{ts_col} {op} {timestamp_ntz_sql(bound)}"
                for op, bound in bounds
                if bound
            )
            or "true"
        )

    def touches(self, date_col: str) -> Column:
        """Return a predicate that is true when the day in ``date_col`` overlaps the range."""
        bounds = [
            (">=", self.start and self.start.date()),
            ("<=", self.end and self.last_day),
        ]
        return expr(
            " AND ".join(
                f"{date_col} {op} DATE '{bound}'" for op, bound in bounds if bound
            )
            or "true"
        )

    @property
    def last_day(self) -> date:
        return (self.end - timedelta.resolution).date()

    def each_day(self) -> Column:
        """Return a column that explodes into one row per date overlapping the range."""
        return explode_range(lit(self.start.date()), lit(self.last_day))


def filter_orders_by_spans(orders: DataFrame, *spans: Span) -> DataFrame:
    """Return the orders placed within any of the spans.

    Spark's Parquet reader skips pages by date but not by ``timestamp_ntz``, so the filter is
    also applied to ``ORDER_DAY`` when that column exists.
    """
    merged_spans = [spans[0]]
    for span in spans[1:]:
        if span.start is not None and span.start == merged_spans[-1].end:
            merged_spans[-1] = Span(merged_spans[-1].start, span.end)
        else:
            merged_spans.append(span)
    orders = orders.filter(
        reduce(operator.or_, [span.contains() for span in merged_spans])
    )
    if ORDER_DAY in orders.columns:
        orders = orders.filter(
            reduce(operator.or_, [span.touches(ORDER_DAY) for span in merged_spans])
        )
    return orders


@dataclass(frozen=True)
class Periods:
    """The period boundaries of a study, as naive datetimes in the shop's local time.

    ``post`` is the campaign period and ``pre`` is its baseline. ``lookback`` and ``older`` only
    distinguish active buyers from reactivated ones. Counts are not normalized by period length,
    so ``pre`` and ``post`` should have similar durations.
    """

    lookback_start: datetime
    pre_start: datetime
    post_start: datetime
    post_end: datetime

    def __post_init__(self) -> None:
        bounds = astuple(self)
        if not all(
            isinstance(bound, datetime) and bound.tzinfo is None for bound in bounds
        ):
            raise ValueError(
                f"period bounds must be datetimes without a time zone: {bounds}"
            )
        if not all(earlier < later for earlier, later in pairwise(bounds)):
            raise ValueError(
                f"period bounds must strictly increase: {', '.join(map(str, bounds))}"
            )

    @classmethod
    def for_month(cls, year: int, month: int) -> Periods:
        """Create periods for a one-month campaign preceded by a lookback month and a baseline month."""
        return cls(
            *(add_months(datetime(year, month, 1), offset) for offset in (-2, -1, 0, 1))
        )

    def shifted(self, months: int) -> Periods:
        return Periods(*(add_months(bound, months) for bound in astuple(self)))

    @property
    def older(self) -> Span:
        return Span(end=self.lookback_start)

    @property
    def lookback(self) -> Span:
        return Span(self.lookback_start, self.pre_start)

    @property
    def pre(self) -> Span:
        return Span(self.pre_start, self.post_start)

    @property
    def post(self) -> Span:
        return Span(self.post_start, self.post_end)

    @property
    def compared(self) -> Span:
        """The span covering both the baseline and campaign periods."""
        return Span(self.pre_start, self.post_end)

    @property
    def prior_year(self) -> Span:
        """The twelve months before the campaign starts."""
        return Span.months_before(self.post_start, 12)

    def label(self, ts_col: ColumnOrName = "order_ts") -> Column:
        """Label each timestamp with its period: older, lookback, pre, post or later."""
        ts_col = as_column(ts_col)
        return (
            when(ts_col < timestamp_ntz_lit(self.lookback_start), "older")
            .when(ts_col < timestamp_ntz_lit(self.pre_start), "lookback")
            .when(ts_col < timestamp_ntz_lit(self.post_start), "pre")
            .when(ts_col < timestamp_ntz_lit(self.post_end), "post")
            .when(ts_col.isNotNull(), "later")
        )
