"""Measure seasonality to separate it from campaign effects and to schedule future experiments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    dayofmonth,
    explode,
    last_day,
    lit,
    month,
    posexplode,
    sort_array,
    struct,
    var_pop,
    when,
)

from campaign_lift.functions.arithmetic import zero_if_null, safe_divide
from campaign_lift.functions.clock import truncate_date, as_date, offset_month_start
from campaign_lift.functions.columns import explode_range, alias_columns, stack_rows
from campaign_lift.functions.segments import in_arm
from campaign_lift.functions.statistics import Z_95, Z_POWER_80
from campaign_lift.operators.panel import aggregate_activity, with_span_totals
from campaign_lift.periods import Periods, Span, filter_orders_by_spans


def seasonal_index(orders: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Compute each calendar month's daily order rate relative to its year's mean, averaged across years.

    Normalizing within each year removes year-over-year growth. Years without orders are excluded.
    """
    start = datetime(first_year, 1, 1)
    num_months = 12 * (last_year - first_year + 1)
    monthly_counts = (
        filter_orders_by_spans(orders, Span.months_from(start, num_months))
        .groupBy(truncate_date(as_date(), "month").alias("first_day"))
        .agg(count("*").alias("orders"))
    )
    month_spine = orders.sparkSession.range(num_months, numPartitions=1).select(
        offset_month_start(start, col("id").cast("int")).alias("first_day")
    )
    daily_rate = zero_if_null("orders") / dayofmonth(last_day("first_day"))
    relative_rate = safe_divide(
        daily_rate, avg(daily_rate).over(Window.partitionBy(F.year("first_day")))
    )
    return (
        month_spine.join(monthly_counts, "first_day", "left")
        .select(
            *alias_columns(
                month=month("first_day"),
                orders=zero_if_null("orders"),
                relative=relative_rate,
            )
        )
        .groupBy("month")
        .agg(*alias_columns(orders=F.sum("orders"), seasonal_index=avg("relative")))
    )


def least_seasonal_windows(index: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` pairs of adjacent months whose seasonal indexes are closest to one."""
    months = index.filter(col("seasonal_index").isNotNull())
    first_months = months.select(
        *alias_columns(
            first_month="month",
            second_month=col("month") % 12 + 1,
            first_index="seasonal_index",
        )
    )
    second_months = months.select(
        *alias_columns(second_month="month", second_index="seasonal_index")
    )
    score = F.abs(col("first_index") - 1) + F.abs(col("second_index") - 1)
    pair = struct(
        "first_month",
        "second_month",
        "first_index",
        "second_index",
        score.alias("score"),
    )
    # Round scores to ignore floating-point noise, and break ties by the earlier month.
    sorted_pairs = sort_array(
        collect_list(struct(F.round(score, 9), pair.alias("pair")))
    )
    return (
        first_months.join(second_months, "second_month")
        .agg(F.slice(sorted_pairs["pair"], 1, k).alias("best"))
        .select(posexplode("best").alias("offset", "pair"))
        .select((col("offset") + 1).alias("position"), "pair.*")
    )


def seasonally_adjusted_growth(
    orders: DataFrame, assignments: DataFrame, periods: Periods
) -> DataFrame:
    """Compute each arm's growth relative to the same customers' growth over the same dates a year earlier.

    Only customers who ordered before the prior year's baseline are included, so both years cover
    the same cohort.
    """
    prior = periods.shifted(-12)
    cohort = (
        filter_orders_by_spans(orders, Span(end=prior.pre_start))
        .select("customer_id")
        .distinct()
    )
    spans = {
        "pre": periods.pre,
        "post": periods.post,
        "prior_pre": prior.pre,
        "prior_post": prior.post,
    }
    customers = with_span_totals(
        assignments.select("customer_id", "arm").join(cohort, "customer_id"),
        orders,
        **spans,
    )
    metrics = ("orders", "gmv")
    totals = customers.groupBy("arm").agg(
        count("*").alias("customers"),
        *[
            F.sum(f"{span}_{metric}").alias(f"{span}_{metric}")
            for span in spans
            for metric in metrics
        ],
    )

    def build_growth_columns(metric: str) -> dict[str, Column]:
        current_ratio = safe_divide(f"post_{metric}", f"pre_{metric}")
        prior_ratio = safe_divide(f"prior_post_{metric}", f"prior_pre_{metric}")
        return {
            "customers": col("customers"),
            "growth_pct": 100 * (current_ratio - 1),
            "prior_growth_pct": 100 * (prior_ratio - 1),
            "adjusted_growth_pct": 100 * (safe_divide(current_ratio, prior_ratio) - 1),
        }

    return totals.select(
        "arm",
        stack_rows(
            "metric", {metric: build_growth_columns(metric) for metric in metrics}
        ),
    )


def compute_sample_sizes(
    orders: DataFrame,
    assignments: DataFrame,
    year: int,
    lifts_pct: Sequence[int] = (1, 2, 5, 10),
) -> DataFrame:
    """Compute the sample size per arm needed to detect a relative lift with 80% power, by month and outcome.

    The control arm's monthly activity in ``year`` is the untreated baseline. Only customer-months
    with orders are aggregated; non-buyers' zeros are included in the variance analytically.
    """
    controls = assignments.filter(in_arm("control")).select("customer_id")
    outcomes = {"bought": lit(1), "orders": col("orders"), "gmv": col("gmv")}
    buyer_stats = (
        aggregate_activity(
            filter_orders_by_spans(orders, Span.months_from(datetime(year, 1, 1), 12)),
            month=month("order_ts"),
        )
        .join(controls, "customer_id")
        .groupBy("month")
        .agg(
            count("*").alias("buyers"),
            *[
                F.sum(value).cast("double").alias(f"{name}_sum")
                for name, value in outcomes.items()
            ],
            *[
                var_pop(value).alias(f"{name}_spread")
                for name, value in outcomes.items()
            ],
        )
    )
    month_spine = controls.agg(count("*").alias("customers")).withColumn(
        "month", explode_range(lit(1), lit(12))
    )
    num_customers = col("customers")
    num_buyers = col("buyers")

    def compute_moments(name: str) -> dict[str, Column]:
        outcome_sum = col(f"{name}_sum")
        within_sum_squares = num_buyers * col(f"{name}_spread")
        between_sum_squares = (
            outcome_sum
            * outcome_sum
            / num_buyers
            * (num_customers - num_buyers)
            / num_customers
        )
        return {
            "mean": safe_divide(zero_if_null(outcome_sum), num_customers),
            "variance": when(
                num_customers > 1,
                zero_if_null(within_sum_squares + between_sum_squares)
                / (num_customers - 1),
            ),
        }

    absolute_lift = col("mean") * col("lift_pct") / 100
    sample_size = safe_divide(
        2 * (Z_95 + Z_POWER_80) ** 2 * col("variance"), absolute_lift * absolute_lift
    )
    return (
        month_spine.join(buyer_stats, "month", "left")
        .select(
            "month",
            stack_rows("metric", {name: compute_moments(name) for name in outcomes}),
        )
        .withColumn("lift_pct", explode(lit(list(lifts_pct))))
        .select(
            "month",
            "metric",
            "lift_pct",
            "mean",
            "variance",
            sample_size.alias("customers_per_arm"),
        )
    )
