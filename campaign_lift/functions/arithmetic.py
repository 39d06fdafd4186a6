"""Null-safe ratio and sum expressions.

Monetary amounts are summed as exact decimals and cast to double only for division. Dividing by
zero or null returns null, and a sum over no rows returns zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, log1p, signum, try_divide, when

from campaign_lift.functions.columns import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(28,2)"


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def to_money_total(value: ColumnOrName) -> Column:
    """Cast a monetary total to the output decimal type, replacing null with zero."""
    return zero_if_null(value).cast(MONEY_TOTAL_TYPE)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning zero for empty input."""
    return zero_if_null(F.sum(value))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def growth_pct(before: ColumnOrName, after: ColumnOrName) -> Column:
    return 100 * safe_divide(as_column(after) - as_column(before), before)


def rounded_avg_order_value(gmv: ColumnOrName, order_count: ColumnOrName) -> Column:
    """Return the average order value as a decimal rounded to the cent, with ties rounded away from zero."""
    return F.round(try_divide(gmv, order_count), 2).cast(MONEY_TOTAL_TYPE)


def log_scale_bucket(value: ColumnOrName) -> Column:
    """Assign a value to an order-preserving log-scale bucket about 0.2% wide.

    Bucket boundaries are independent of the data and handle outliers and negative values. About
    60,000 buckets cover the full range of monetary totals.
    """
    value = as_column(value).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * 512)
