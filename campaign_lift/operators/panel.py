"""Build the customer panel: one row per assigned customer, used by almost every comparison.

Orders are aggregated per customer before being joined to the assignments. A customer with millions
of orders therefore contributes one row to the join, and non-buyers stay in every denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from campaign_lift.functions.arithmetic import to_money_total
from campaign_lift.functions.columns import alias_columns, stack_rows
from campaign_lift.functions.segments import lifecycle
from campaign_lift.periods import Periods, Span, filter_orders_by_spans

COMPARED_PERIODS = ("pre", "post")
PANEL_METRICS = (
    "older_orders",
    "lookback_orders",
    "pre_orders",
    "post_orders",
    "pre_gmv",
    "post_gmv",
)


def span_aggregates(name: str, span: Span) -> dict[str, Column]:
    """Return the ``<name>_orders`` and ``<name>_gmv`` aggregate expressions for orders in ``span``."""
    in_span = span.contains()
    return {
        f"{name}_orders": count_if(in_span),
        f"{name}_gmv": to_money_total(F.sum(when(in_span, col("amount")))),
    }


def span_totals(orders: DataFrame, **spans: Span) -> DataFrame:
    """Compute ``span_aggregates`` for each named span, per customer with orders in any of them."""
    aggregates = {}
    for name, span in spans.items():
        aggregates |= span_aggregates(name, span)
    return (
        filter_orders_by_spans(orders, *spans.values())
        .groupBy("customer_id")
        .agg(*alias_columns(**aggregates))
    )


def join_with_zero_fill(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join per-customer counts and sums, filling missing values with zero."""
    metric_columns = [name for name in totals.columns if name != "customer_id"]
    return customers.join(totals, "customer_id", "left").fillna(0, metric_columns)


def with_span_totals(
    customers: DataFrame, orders: DataFrame, **spans: Span
) -> DataFrame:
    """Add ``span_totals`` to a table with one row per customer."""
    return join_with_zero_fill(customers, span_totals(orders, **spans))


def aggregate_activity(orders: DataFrame, **buckets: Column) -> DataFrame:
    """Aggregate ``orders`` and ``gmv`` per customer and time bucket.

    Rows per customer are bounded by the number of time buckets, so the result can be joined and
    windowed by customer regardless of skew in the orders.
    """
    return orders.groupBy("customer_id", *alias_columns(**buckets)).agg(
        count("*").alias("orders"), F.sum("amount").alias("gmv")
    )


def customer_panel(
    orders: DataFrame, assignments: DataFrame, periods: Periods
) -> DataFrame:
    """Enrich the assignments with ``PANEL_METRICS`` and the two history flags used to derive lifecycles.

    The long history before the baseline is joined separately from the two compared periods. That
    lets Catalyst prune it when a query uses none of its columns, and skip deduplicating it when
    a query uses only the flags.
    """
    in_lookback = periods.lookback.contains()
    history = (
        filter_orders_by_spans(orders, Span(end=periods.pre_start))
        .groupBy("customer_id")
        .agg(
            count_if(~in_lookback).alias("older_orders"),
            count_if(in_lookback).alias("lookback_orders"),
            F.max(in_lookback).alias("bought_in_lookback"),
        )
    )
    return (
        with_span_totals(assignments, orders, pre=periods.pre, post=periods.post)
        .join(history, "customer_id", "left")
        .selectExpr(
            *[f"`{name}`" for name in assignments.columns],
            *[f"coalesce({name}, 0) AS {name}" for name in PANEL_METRICS],
            "coalesce(bought_in_lookback, false) AS bought_in_lookback",
            "bought_in_lookback IS NOT NULL AS bought_before_pre",
        )
    )


def lifecycle_segments(panel: DataFrame) -> DataFrame:
    """Add ``lifecycle`` as of the campaign start.

    Campaign orders are excluded to avoid segmenting on the outcome.
    """
    state = lifecycle(
        col("pre_orders") > 0, col("bought_in_lookback"), col("bought_before_pre")
    )
    return panel.withColumn("lifecycle", state)


def frequency_change(panel: DataFrame) -> DataFrame:
    """Add ``delta``, the change in a customer's order count, and its ``direction``: up, flat or down."""
    delta = col("post_orders") - col("pre_orders")
    direction = when(delta > 0, "up").when(delta < 0, "down").otherwise("flat")
    return panel.withColumns({"delta": delta, "direction": direction})


def outcome_metrics() -> dict[str, Column]:
    """Return the standard outcome expressions. The two change metrics give difference-in-differences estimates."""
    return {
        "frequency_up": expr("int(post_orders > pre_orders)"),
        "post_orders": col("post_orders"),
        "post_gmv": col("post_gmv"),
        "order_change": expr("post_orders - pre_orders"),
        "gmv_change": expr("post_gmv - pre_gmv"),
    }


def by_period(panel: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the panel to two rows per customer, with ``id_columns``, ``period``, ``orders`` and ``gmv``."""
    rows = {
        period: {"orders": f"{period}_orders", "gmv": f"{period}_gmv"}
        for period in COMPARED_PERIODS
    }
    return panel.select(*id_columns, stack_rows("period", rows))


def buyers_by_period(panel: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return the ``by_period`` rows with at least one order."""
    return by_period(panel, id_columns).filter(col("orders") > 0)
