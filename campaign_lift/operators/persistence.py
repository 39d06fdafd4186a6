"""Measure the persistence of a campaign's effect and its long-term value.

Window functions here run over weekly or monthly aggregates, so partition size is bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    floor,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from campaign_lift.functions.arithmetic import zero_if_null, safe_divide
from campaign_lift.functions.clock import (
    timestamp_ntz_lit,
    month_offset,
    seconds_between,
)
from campaign_lift.functions.columns import explode_range, alias_columns
from campaign_lift.functions.segments import ARMS
from campaign_lift.operators.arms import (
    arm_means,
    arm_sizes,
    sum_by_arm,
    contrast,
    expand_lifecycle_scopes,
    rel_diff,
    std_error,
    with_empty_groups,
)
from campaign_lift.operators.panel import (
    aggregate_activity,
    with_span_totals,
    join_with_zero_fill,
)
from campaign_lift.periods import (
    Periods,
    Span,
    count_month_boundaries,
    filter_orders_by_spans,
    require_month_start,
)

_WEEK = timedelta(weeks=1)
_BASELINE_WEEK = -1


def effect_by_horizon(
    orders: DataFrame,
    assignments: DataFrame,
    start: datetime,
    data_end: datetime,
    horizon_days: Sequence[int] = (30, 90, 180, 365),
) -> DataFrame:
    """Compute cumulative orders and GMV per assigned customer for each horizon from ``start``.

    Horizons that end after ``data_end`` are excluded, as incomplete data would look like a decaying effect.
    """
    spans = {
        f"first_{days}": Span(start, min(start + timedelta(days=days), data_end))
        for days in horizon_days
    }
    customers = with_span_totals(
        assignments.select("customer_id", "arm"), orders, **spans
    )
    metric_columns = [
        f"{span}_{metric}" for span in spans for metric in ("orders", "gmv")
    ]
    totals = sum_by_arm(
        customers, [], customers=lit(1), **{name: name for name in metric_columns}
    )

    def build_row(days: int, metric: str) -> Column:
        per_customer = contrast(
            lambda arm: safe_divide(f"{arm}_first_{days}_{metric}", f"{arm}_customers")
        )
        return struct(
            *alias_columns(
                horizon_days=lit(days),
                metric=lit(f"{metric}_per_customer"),
                **per_customer,
            )
        )

    rows = array(
        *[
            build_row(days, metric)
            for days in horizon_days
            for metric in ("orders", "gmv")
        ]
    )
    return totals.select(inline(rows)).filter(
        col("horizon_days") <= (data_end - start).days
    )


def retention_curve(
    orders: DataFrame,
    assignments: DataFrame,
    periods: Periods,
    data_end: datetime,
    months: int = 12,
) -> DataFrame:
    """Compute the share of each arm's baseline buyers who order in each month from the campaign start.

    Months that end after ``data_end`` are excluded.
    """
    require_month_start(periods.post_start)
    months = max(0, min(months, count_month_boundaries(periods.post_start, data_end)))
    observation_span = Span(
        periods.pre_start, Span.months_from(periods.post_start, months).end
    )
    offset = greatest(month_offset("order_ts", periods.post_start), lit(_BASELINE_WEEK))
    retained_buyers = (
        aggregate_activity(
            filter_orders_by_spans(orders, observation_span), month_offset=offset
        )
        .join(assignments.select("customer_id", "arm"), "customer_id")
        .withColumn(
            "first_offset",
            F.min("month_offset").over(Window.partitionBy("customer_id")),
        )
        .filter(col("first_offset") == _BASELINE_WEEK)
        .groupBy("arm", "month_offset")
        .agg(count("*").alias("buyers"))
    )
    month_spine = arm_sizes(assignments).withColumn(
        "month_offset", explode_range(lit(_BASELINE_WEEK), lit(months - 1))
    )
    buyers = zero_if_null("buyers")
    cohort_size = first(buyers).over(Window.partitionBy("arm").orderBy("month_offset"))
    return (
        month_spine.join(retained_buyers, ["arm", "month_offset"], "left")
        .select(
            "arm",
            "month_offset",
            *alias_columns(cohort_size=cohort_size, buyers=buyers),
        )
        .filter(col("month_offset") != _BASELINE_WEEK)
        .withColumn("retained_share", safe_divide("buyers", "cohort_size"))
    )


def weekly_event_study(
    orders: DataFrame,
    assignments: DataFrame,
    start: datetime,
    weeks_before: int = 26,
    weeks_after: int = 26,
) -> DataFrame:
    """Estimate the weekly test-control gap in orders per customer, relative to the week before ``start``.

    Effects near zero before the start support the parallel trends assumption. Only weeks with
    orders are aggregated: a customer's squared change is ``x * (x - 2b) + b * b`` for ``x`` orders
    against ``b`` in the baseline week, and the first term is zero in a week without orders.
    """
    if weeks_before < 1:
        raise ValueError("an event study needs at least one week before the start")
    span = Span(start - weeks_before * _WEEK, start + weeks_after * _WEEK)
    elapsed_seconds = seconds_between(timestamp_ntz_lit(span.start), "order_ts").cast(
        "long"
    )
    week = (floor(elapsed_seconds / _WEEK.total_seconds()) - weeks_before).cast("int")
    is_baseline = col("week") == _BASELINE_WEEK
    customer_baseline = zero_if_null(
        F.max(when(is_baseline, col("orders"))).over(Window.partitionBy("customer_id"))
    )
    decimal_orders = col("orders").cast("decimal(18,0)")
    weekly_totals = (
        aggregate_activity(filter_orders_by_spans(orders, span), week=week)
        .join(assignments.select("customer_id", "arm"), "customer_id")
        .withColumn(
            "cross_term", decimal_orders * (decimal_orders - 2 * customer_baseline)
        )
        .groupBy("arm", "week")
        .agg(*alias_columns(orders=F.sum("orders"), cross_term=F.sum("cross_term")))
    )
    weeks = range(-weeks_before, weeks_after)

    def subtract_baseline(name: str) -> Column:
        baseline_value = F.max(when(is_baseline, col(name))).over(
            Window.partitionBy("arm")
        )
        return (zero_if_null(name) - zero_if_null(baseline_value)).cast("double")

    customers = col("customers")
    change = subtract_baseline("orders")
    sum_squares = subtract_baseline("cross_term")
    variance = safe_divide(
        greatest(sum_squares - change * change / customers, lit(0.0)), customers - 1
    )
    stat_columns = alias_columns(
        mean=zero_if_null("orders") / customers,
        change=change / customers,
        error=variance / customers,
    )
    arm_stats = (
        arm_sizes(assignments)
        .withColumn("week", explode_range(lit(weeks[0]), lit(weeks[-1])))
        .join(weekly_totals, ["arm", "week"], "left")
        .select("arm", "week", *stat_columns)
    )
    pivoted = (
        with_empty_groups(arm_stats, "week", weeks)
        .groupBy("week")
        .pivot("arm", ARMS)
        .agg(*[F.max(name).alias(name) for name in ("mean", "change", "error")])
    )
    return pivoted.select(
        "week",
        *alias_columns(
            test="test_mean",
            control="control_mean",
            effect=col("test_change") - col("control_change"),
            std_error=sqrt(col("test_error") + col("control_error")),
        ),
    )


def customer_ltv(
    orders: DataFrame,
    customers: DataFrame,
    start: datetime,
    months: int = 24,
    margin: float = 1.0,
    monthly_rate: float = 0.01,
) -> DataFrame:
    """Add each customer's ``orders`` and realized, discounted lifetime value ``ltv`` from ``start`` onward.

    The value is observed, not forecast. Customers without orders get zero.
    """
    require_month_start(start)
    discounted_value = (
        col("amount")
        * margin
        / F.pow(1 + monthly_rate, month_offset("order_ts", start))
    )
    realized_ltv = (
        filter_orders_by_spans(orders, Span.months_from(start, months))
        .groupBy("customer_id")
        .agg(*alias_columns(orders=count("*"), ltv=F.sum(discounted_value)))
    )
    return join_with_zero_fill(customers, realized_ltv)


def ltv_comparison(customers: DataFrame) -> DataFrame:
    """Compare mean ``ltv`` between arms, overall and per lifecycle, with the standard error of the difference."""
    scoped = with_empty_groups(expand_lifecycle_scopes(customers), "scope", ["all"])
    return arm_means(scoped, {"ltv": "ltv"}, ["scope"], variances=True).select(
        "scope",
        "test_customers",
        "control_customers",
        "test",
        "control",
        "diff",
        rel_diff(),
        std_error().alias("std_error"),
    )
