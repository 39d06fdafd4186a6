"""Time series aggregates per arm for comparison charts.

Joins and windows run on daily aggregates, so the number of days bounds the row count per customer or arm.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
)

from campaign_lift.functions.arithmetic import to_money_total, zero_if_null, safe_divide
from campaign_lift.functions.clock import GRAINS, truncate_date, as_date
from campaign_lift.functions.columns import alias_columns, stack_rows
from campaign_lift.operators.arms import arm_sizes
from campaign_lift.operators.panel import aggregate_activity
from campaign_lift.periods import Span, filter_orders_by_spans

SKETCH_BITS = 14
"""HyperLogLog precision: 2^14 registers use at most 16 KB and give a standard error of about 0.8%."""


def comparison_series(
    orders: DataFrame,
    assignments: DataFrame,
    span: Span,
    grains: Sequence[str] = ("day", "week", "month"),
) -> DataFrame:
    """Aggregate orders, buyers and GMV by arm and time bucket, in total and per assigned customer.

    Buckets without orders are zero-filled so that charts have no gaps.
    """
    group_keys = ["arm", "grain", "bucket"]
    buckets = _explode_time_buckets(grains)
    # Repartition by customer so that neither the join nor deduplicating buyers reshuffles these rows.
    bucket_totals = (
        aggregate_activity(filter_orders_by_spans(orders, span), day=as_date())
        .repartition("customer_id")
        .join(assignments.select("customer_id", "arm"), "customer_id")
        .select("*", buckets)
        .groupBy("customer_id", *group_keys)
        .agg(*alias_columns(orders=F.sum("orders"), gmv=F.sum("gmv")))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(orders=F.sum("orders"), buyers=count("*"), gmv=F.sum("gmv"))
        )
    )
    bucket_spine = (
        _build_arm_date_spine(assignments, span)
        .select("arm", "customers", buckets)
        .distinct()
    )
    metrics = {
        "orders": zero_if_null("orders"),
        "buyers": zero_if_null("buyers"),
        "gmv": to_money_total("gmv"),
    }
    return bucket_spine.join(bucket_totals, group_keys, "left").select(
        *group_keys,
        *alias_columns(**metrics),
        *[
            safe_divide(metric, "customers").alias(f"{name}_per_customer")
            for name, metric in metrics.items()
        ],
    )


def rolling_active_buyers(
    orders: DataFrame,
    assignments: DataFrame,
    span: Span,
    window_lengths: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Compute exact distinct buyer counts per arm and day over trailing windows of ``window_lengths`` days.

    Each day with orders starts an active interval that lasts for the window length or until the
    customer's next order day. A customer's intervals never overlap, so a running sum of starts minus
    ends counts each buyer once, at a cost independent of the window length. ``active_share`` uses
    the longest window.
    """
    max_length = max(window_lengths)
    extended_span = Span(
        datetime.combine(span.start.date(), time.min) - timedelta(days=max_length - 1),
        span.end,
    )
    next_order_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    interval_ends = {
        length: {"day": least(date_add("day", length), "next_day")}
        for length in window_lengths
    }
    start_count = count_if(col("ends") == 0)
    daily_deltas = (
        _daily_activity(filter_orders_by_spans(orders, extended_span), assignments)
        .withColumn("next_day", next_order_day)
        .select("arm", stack_rows("ends", {0: {"day": "day"}, **interval_ends}))
        .groupBy("arm", "day")
        .agg(
            *[
                (start_count - count_if(col("ends") == length)).alias(f"net_{length}")
                for length in window_lengths
            ]
        )
    )
    days = _build_arm_date_spine(assignments, extended_span).join(
        daily_deltas, ["arm", "day"], "left"
    )
    running_window = Window.partitionBy("arm").orderBy("day")
    buyers = {
        f"buyers_{length}d": zero_if_null(F.sum(f"net_{length}").over(running_window))
        for length in window_lengths
    }
    share = safe_divide(buyers[f"buyers_{max_length}d"], "customers")
    return days.select(
        "arm", "day", *alias_columns(**buyers, active_share=share)
    ).filter(col("day") >= span.start.date())


def daily_buyer_sketches(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the number of ``orders`` and a HyperLogLog ``sketch`` of buyers per arm and day."""
    return (
        _daily_activity(orders, assignments)
        .groupBy("arm", "day")
        .agg(
            *alias_columns(
                orders=F.sum("orders"),
                sketch=hll_sketch_agg("customer_id", SKETCH_BITS),
            )
        )
    )


def estimate_buyers(sketches: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Roll up ``daily_buyer_sketches`` into exact order counts and approximate distinct buyers per arm and bucket."""
    return (
        sketches.select("*", _explode_time_buckets(grains))
        .groupBy("arm", "grain", "bucket")
        .agg(
            *alias_columns(
                orders=F.sum("orders"),
                buyers=hll_sketch_estimate(hll_union_agg("sketch")),
            )
        )
    )


def _daily_activity(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    return aggregate_activity(orders, day=as_date()).join(
        assignments.select("customer_id", "arm"), "customer_id"
    )


def _build_arm_date_spine(assignments: DataFrame, span: Span) -> DataFrame:
    return arm_sizes(assignments).withColumn("day", span.each_day())


def _explode_time_buckets(grains: Sequence[str]) -> Column:
    return stack_rows(
        "grain", {grain: {"bucket": truncate_date("day", grain)} for grain in grains}
    )
