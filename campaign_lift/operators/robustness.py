"""Check the robustness of the headline results by recomputing them under alternative assumptions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    when,
)

from campaign_lift.functions.arithmetic import (
    indicator,
    to_money_total,
    zero_if_null,
    safe_divide,
    total,
)
from campaign_lift.functions.clock import (
    EPOCH,
    timestamp_ntz_lit,
    offset_month_start,
    month_offset,
)
from campaign_lift.functions.columns import explode_range, alias_columns, stack_rows
from campaign_lift.functions.segments import ARMS
from campaign_lift.operators.arms import sum_by_arm
from campaign_lift.operators.corrections import apply_order_changes
from campaign_lift.operators.headline import (
    GROWTH_RATES,
    headline_count_columns,
    headline_gap_columns,
    headline_rate,
)
from campaign_lift.operators.panel import (
    aggregate_activity,
    with_span_totals,
    join_with_zero_fill,
)
from campaign_lift.operators.skew import detect_hot_keys
from campaign_lift.periods import Periods, filter_orders_by_spans

PANEL_ROWS_PER_TASK = 500_000
"""Approximate maximum number of (customer, window) pairs aggregated by one backtest task."""

_WINDOW_BOUND_COLUMNS = ("lookback_start", "pre_start", "post_start", "post_end")


def restated_scorecard(
    orders: DataFrame, changes: DataFrame, assignments: DataFrame, periods: Periods
) -> DataFrame:
    """Compute each arm's growth rates before and after applying ``changes``, with the difference as ``revision``."""
    period_orders = filter_orders_by_spans(orders, periods.compared)
    customers = assignments.select("customer_id", "arm")

    def compute_rates(snapshot: DataFrame, name: str) -> DataFrame:
        panel = with_span_totals(
            customers, snapshot, pre=periods.pre, post=periods.post
        )
        totals = panel.groupBy("arm").agg(
            *[
                F.sum(count).alias(key)
                for key, count in headline_count_columns().items()
            ]
        )
        return totals.select(
            "arm",
            stack_rows(
                "metric", {rate: {name: headline_rate(rate)} for rate in GROWTH_RATES}
            ),
        )

    comparison = compute_rates(period_orders, "original").join(
        compute_rates(apply_order_changes(period_orders, changes), "restated"),
        ["arm", "metric"],
    )
    return comparison.withColumn("revision", col("restated") - col("original"))


def scorecard_as_known(
    received_orders: DataFrame,
    assignments: DataFrame,
    periods: Periods,
    lag_days: Sequence[int] = (0, 1, 3, 7, 14, 30, 60),
) -> DataFrame:
    """Compute each arm's point-in-time results as of each of ``lag_days`` after the campaign ended.

    ``received_orders`` holds orders with their earliest ``received_ts``. ``complete_share`` is the
    fraction of the campaign's orders received before each cutoff.
    """
    in_pre = periods.pre.contains()
    in_post = periods.post.contains()
    aggregations = {"all_post": count_if(in_post)}
    for days in lag_days:
        is_received = col("received_ts") < timestamp_ntz_lit(
            periods.post_end + timedelta(days=days)
        )
        aggregations[f"pre_{days}"] = count_if(is_received & in_pre)
        aggregations[f"post_{days}"] = count_if(is_received & in_post)
        aggregations[f"gmv_{days}"] = F.sum(when(is_received & in_post, col("amount")))
    buyers = (
        received_orders.filter(periods.compared.contains())
        .groupBy("customer_id")
        .agg(*alias_columns(**aggregations))
    )
    columns_by_lag = {
        days: {metric: f"{metric}_{days}" for metric in ("pre", "post", "gmv")}
        for days in lag_days
    }
    return (
        join_with_zero_fill(assignments.select("customer_id", "arm"), buyers)
        .select("arm", "all_post", stack_rows("days_waited", columns_by_lag))
        .groupBy("arm", "days_waited")
        .agg(
            *alias_columns(
                pre_orders=F.sum("pre"),
                post_orders=F.sum("post"),
                post_gmv=to_money_total(F.sum("gmv")),
                frequency_up_pct=100
                * safe_divide(count_if(col("post") > col("pre")), F.count("*")),
                complete_share=safe_divide(F.sum("post"), F.sum("all_post")),
            )
        )
    )


def window_backtest(
    orders: DataFrame, assignments: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compute the headline gaps for all period definitions in ``windows`` in one batch.

    A lift that also appears in months without a campaign is an artefact. Windows whose bounds are not
    strictly increasing are reported with ``valid`` set to false and null metrics.
    """
    lookback_start, pre_start, post_start, post_end = map(col, _WINDOW_BOUND_COLUMNS)
    is_increasing = (
        (lookback_start < pre_start)
        & (pre_start < post_start)
        & (post_start < post_end)
    )
    windows = windows.withColumn("valid", coalesce(is_increasing, lit(False)))
    counts = headline_count_columns()
    del counts["customers"]
    is_active = indicator((col("pre_orders") > 0) & (col("lookback_orders") > 0))
    panels = _build_window_panels(orders, assignments, windows.filter("valid"))
    totals = sum_by_arm(panels, ["window_id"], active=is_active, **counts)
    # The panels contain only buyers, so the denominators come from the assignments.
    sizes = sum_by_arm(assignments, [], customers=lit(1)).select(struct("*"))
    window_totals = (
        windows.join(totals, "window_id", "left")
        .withColumns(
            {name: zero_if_null(name) for name in totals.columns[1:]}
            | {"sizes": sizes.scalar()}
        )
        .select("*", "sizes.*")
    )
    test_active_pct, control_active_pct = (
        100 * safe_divide(f"{arm}_active", f"{arm}_customers") for arm in ARMS
    )
    gaps = headline_gap_columns() | {
        "active_gap_pp": test_active_pct - control_active_pct
    }
    metric_columns = [when(col("valid"), gap).alias(name) for name, gap in gaps.items()]
    return window_totals.select("window_id", "valid", *metric_columns)


def _build_window_panels(
    orders: DataFrame, assignments: DataFrame, windows: DataFrame
) -> DataFrame:
    """Build one panel row per window and assigned customer with orders in that window.

    Time is split into buckets at every month start and window bound. A bucket lies entirely inside or
    outside any period, so orders are pre-aggregated per bucket before fanning out to the windows.
    The fan-out and its aggregation run within a customer's partition, so the expanded rows are never
    shuffled. Windows are defined manually and do not grow with order volume, so they are broadcast.

    Both aggregations use a fixed partition count, as AQE would size them by their small shuffle
    input rather than their in-memory state. Assignments are co-partitioned so that the join does
    not impose their original partitioning. The first aggregation salts hot customer keys.
    """
    boundaries = (
        windows.select(explode(array(*_WINDOW_BOUND_COLUMNS)).alias("cut"))
        .groupBy(month_offset("cut", EPOCH).alias("month"))
        .agg(collect_set("cut").alias("cuts"))
    )
    latest_boundary = array_max(
        F.filter("cuts", lambda boundary: boundary <= col("order_ts"))
    )
    bucket_start = coalesce(
        latest_boundary, offset_month_start(EPOCH, "month").cast("timestamp_ntz")
    )
    orders_with_boundaries = orders.withColumn(
        "month", month_offset("order_ts", EPOCH)
    ).join(broadcast(boundaries), "month", "left")
    window_months = windows.withColumn(
        "month",
        explode_range(
            month_offset("lookback_start", EPOCH), month_offset("post_end", EPOCH)
        ),
    )

    def is_bucket_between(start: str, end: str) -> Column:
        return (col("piece") >= col(start)) & (col("piece") < col(end))

    period_filters = dict(
        zip(
            ("lookback", "pre", "post"),
            map(is_bucket_between, _WINDOW_BOUND_COLUMNS, _WINDOW_BOUND_COLUMNS[1:]),
            strict=True,
        )
    )
    num_partitions = _estimate_panel_partitions(assignments, windows)
    hot_keys = dict(detect_hot_keys(orders, ["customer_id"]).collect())
    num_salts = min(max(hot_keys.values(), default=1), num_partitions)
    salt = when(
        col("customer_id").isin(list(hot_keys)),
        pmod(F.hash(*orders.columns), lit(num_salts)),
    )
    salted_orders = orders_with_boundaries.withColumns(
        {"piece": bucket_start, "salt": salt}
    ).repartition(num_partitions, "customer_id", "piece", "salt")
    return (
        aggregate_activity(
            salted_orders, month=col("month"), piece=col("piece"), salt=col("salt")
        )
        .repartition(num_partitions, "customer_id")
        .join(
            assignments.select("customer_id", "arm").repartition(
                num_partitions, "customer_id"
            ),
            "customer_id",
        )
        .join(broadcast(window_months), "month")
        .filter(is_bucket_between("lookback_start", "post_end"))
        .groupBy("customer_id", "arm", "window_id")
        .agg(
            *[
                total(when(in_period, col(metric))).alias(f"{period}_{metric}")
                for period, in_period in period_filters.items()
                for metric in ("orders", "gmv")
            ]
        )
    )


def _estimate_panel_partitions(assignments: DataFrame, windows: DataFrame) -> int:
    """Return enough partitions to stay within ``PANEL_ROWS_PER_TASK`` even if every customer orders in every window."""
    required_partitions = math.ceil(
        assignments.count() * windows.count() / PANEL_ROWS_PER_TASK
    )
    return max(
        required_partitions,
        int(assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
