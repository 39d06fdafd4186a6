"""Clean and deduplicate raw orders and campaign assignments for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, lower, nullif, trim, when

from campaign_lift.functions.clock import as_date
from campaign_lift.functions.columns import alias_columns
from campaign_lift.operators.skew import salted_join
from campaign_lift.periods import ORDER_DAY, Periods, Span, filter_orders_by_spans
from campaign_lift.sources.schemas import (
    ARRIVING_PURCHASES,
    ASSIGNMENTS,
    ORDER_COLUMNS,
    PURCHASES,
    PURCHASES_BY_CHANNEL,
)
from campaign_lift.sources.tables import ColumnMapping, conform_to_schema


def is_complete_order() -> Column:
    """Return a predicate that checks that all four order columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in ORDER_COLUMNS))


def load_purchases(raw: DataFrame, columns: ColumnMapping | None = None) -> DataFrame:
    """Return the distinct, complete (order_id, customer_id, order_ts, amount) rows of a raw table.

    An order id with conflicting values keeps one row per version. Zero and negative amounts are
    retained. Filtering by status is up to the caller.
    """
    return (
        conform_to_schema(raw, PURCHASES, columns)
        .filter(is_complete_order())
        .distinct()
    )


def sort_by_day(orders: DataFrame) -> DataFrame:
    """Add the order date and sort by it within partitions to enable data skipping on read."""
    return orders.withColumn(ORDER_DAY, as_date()).sortWithinPartitions(ORDER_DAY)


def load_orders_with_arrival_time(
    raw: DataFrame, columns: ColumnMapping | None = None
) -> DataFrame:
    """Like ``load_purchases``, with each order's earliest ``received_ts``."""
    return (
        conform_to_schema(raw, ARRIVING_PURCHASES, columns)
        .filter(is_complete_order())
        .groupBy(*ORDER_COLUMNS)
        .agg(F.min("received_ts").alias("received_ts"))
    )


def load_orders_with_channel(
    raw: DataFrame, columns: ColumnMapping | None = None
) -> DataFrame:
    """Like ``load_purchases``, with each order's ``channel`` trimmed and lowercased.

    The channel is null if none of the order's rows has one, or if duplicate rows conflict.
    """
    channel = nullif(lower(trim("channel")), lit(""))
    return (
        conform_to_schema(raw, PURCHASES_BY_CHANNEL, columns)
        .filter(is_complete_order())
        .groupBy(*ORDER_COLUMNS)
        .agg(when(F.min(channel) == F.max(channel), F.min(channel)).alias("channel"))
    )


def classify_assignments(
    raw: DataFrame, columns: ColumnMapping | None = None
) -> DataFrame:
    """Return each customer id's row count (``rows``), one assignment (``listing``) and validation ``outcome``.

    The outcome is null_id, conflict, unknown_arm or kept. Conflicts are detected by comparing each
    id's min and max assignment, which takes one shuffle regardless of the number of duplicates.
    """
    assignment = expr("struct(arm, segment, coupon_type, coupon_value)")
    outcome = """
        CASE WHEN customer_id IS NULL THEN 'null_id'
             WHEN listing <> greatest_listing THEN 'conflict'
             WHEN listing.arm IN ('test', 'control') THEN 'kept'
             ELSE 'unknown_arm' END AS outcome
    """
    return (
        conform_to_schema(raw, ASSIGNMENTS, columns)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                rows=count("*"),
                listing=F.min(assignment),
                greatest_listing=F.max(assignment),
            )
        )
        .selectExpr("customer_id", "rows", "listing", outcome)
    )


def load_assignments(raw: DataFrame, columns: ColumnMapping | None = None) -> DataFrame:
    """Return one row per customer with a consistent assignment whose arm is exactly 'test' or 'control'.

    Only the customer id and the arm are required. Customers whose rows conflict in any column are
    dropped, because the offer they received cannot be determined.
    """
    valid_assignments = classify_assignments(raw, columns).filter(
        "customer_id IS NOT NULL AND outcome = 'kept'"
    )
    return valid_assignments.select("customer_id", "listing.*")


def tag_periods(orders: DataFrame, periods: Periods) -> DataFrame:
    """Return the orders placed before the campaign ended, labelled with their ``period``."""
    return (
        filter_orders_by_spans(orders, Span(end=periods.post_end))
        .drop(ORDER_DAY)
        .withColumn("period", periods.label())
    )


def attach_arms(
    orders: DataFrame,
    assignments: DataFrame,
    keep_unassigned: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join orders to assignments on ``customer_id``.

    Pass precomputed customer keys from ``detect_hot_keys`` as ``hot`` so that ``orders`` is evaluated only once.
    """
    return salted_join(
        orders.drop(ORDER_DAY),
        assignments,
        ["customer_id"],
        "left" if keep_unassigned else "inner",
        hot,
    )
