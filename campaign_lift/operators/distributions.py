"""Quantiles and boxplot statistics for order value, frequency and spend."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    least,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    when,
)

from campaign_lift.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    safe_divide,
    rounded_avg_order_value,
    total,
)
from campaign_lift.functions.clock import truncate_date, as_date
from campaign_lift.functions.columns import ColumnOrName, alias_columns, stack_rows
from campaign_lift.functions.segments import value_for_arm
from campaign_lift.functions.statistics import variance
from campaign_lift.operators.arms import contrast
from campaign_lift.operators.cleaning import attach_arms
from campaign_lift.operators.panel import (
    aggregate_activity,
    buyers_by_period,
    by_period,
)
from campaign_lift.operators.quantiles import quantiles, value_counts
from campaign_lift.operators.running import lot
from campaign_lift.operators.skew import salted_join
from campaign_lift.periods import Periods, filter_orders_by_spans
from campaign_lift.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
ORDER_VALUE_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
SKETCH_ACCURACY = 10_000
"""Accuracy for ``percentile_approx``; the relative rank error is at most ``1 / SKETCH_ACCURACY``."""

_FLOAT_FENCE_SLACK = 1e-6


def boxplot_stats(
    df: DataFrame,
    value_col: ColumnOrName,
    by: Sequence[str],
    iqr_multiplier: float = 1.5,
    fixed_groups: bool = False,
) -> DataFrame:
    """Compute exact Tukey boxplot statistics per group: ``n``, quartiles, whiskers and ``outliers``.

    The whiskers end at the most extreme values within ``iqr_multiplier`` times the IQR of the box,
    inclusive. Null values are ignored. Set ``fixed_groups`` only if the number of groups does not
    grow with the data, as it broadcasts the per-group quartiles.
    """
    counts = materialize(value_counts(df, value_col, by))
    stats = _add_whiskers(
        quantiles(counts, by, QUARTILES),
        counts,
        by,
        iqr_multiplier,
        fixed_groups=fixed_groups,
    )
    stat_cols = [*QUARTILES, "whisker_low", "whisker_high"]
    return stats.select(
        *by, "n", *[col(name).cast("double") for name in stat_cols], "outliers"
    )


def approx_boxplot_stats(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    iqr_multiplier: float = 1.5,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute boxplot statistics, min and max per group, approximating quartiles with a fixed-size sketch.

    Whiskers and outliers are exact for the quartiles returned.
    """
    values = materialize(df.select(*by, value_col).filter(col(value_col).isNotNull()))
    group_stats = values.groupBy(*by).agg(
        count("*").alias("n"),
        F.min(value_col).alias(f"min_{value_col}"),
        F.max(value_col).alias(f"max_{value_col}"),
        *_approx_quantile_columns(value_col, QUARTILES, accuracy),
    )
    return _add_whiskers(
        group_stats,
        value_counts(values, value_col, by),
        by,
        iqr_multiplier,
        _FLOAT_FENCE_SLACK,
    )


def study_boxplots(orders: DataFrame, panel: DataFrame, periods: Periods) -> DataFrame:
    """Compute boxplots by arm and period for order amounts and per-buyer orders, GMV and average order value."""
    amounts = _order_amounts(orders, panel, periods).withColumn(
        "measure", lit("amount")
    )
    measures = {
        "orders": {"value": col("orders").cast(MONEY_TOTAL_TYPE)},
        "gmv": {"value": "gmv"},
        "ticket": {"value": rounded_avg_order_value("gmv", "orders")},
    }
    per_buyer = buyers_by_period(panel, ["arm"]).select(
        "arm", "period", stack_rows("measure", measures)
    )
    return boxplot_stats(
        per_buyer.unionByName(amounts),
        "value",
        ["arm", "period", "measure"],
        fixed_groups=True,
    )


def order_value_distribution(
    orders: DataFrame,
    panel: DataFrame,
    periods: Periods,
    levels: Mapping[str, float] = ORDER_VALUE_QUANTILES,
) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quantiles of order value per arm and period.

    At the 'customer' ``grain`` each value is a buyer's average order value; at 'order' it is one order's amount.
    """
    group_cols = ["grain", "arm", "period"]
    per_order = _order_amounts(orders, panel, periods).withColumn("grain", lit("order"))
    per_buyer = buyers_by_period(panel, ["arm"]).select(
        "arm",
        "period",
        *alias_columns(grain=lit("customer"), value=safe_divide("gmv", "orders")),
    )
    values = materialize(per_buyer.unionByName(per_order))
    moments = values.groupBy(*group_cols).agg(
        *alias_columns(mean=avg("value"), stddev=sqrt(variance("value")))
    )
    group_quantiles = quantiles(
        value_counts(values, "value", group_cols), group_cols, levels
    )
    return moments.join(group_quantiles, group_cols).select(
        *group_cols, "n", "mean", "stddev", *levels
    )


def quantile_effects(
    panel: DataFrame, percentiles: Sequence[int] = (50, 60, 70, 80, 90, 95, 99)
) -> DataFrame:
    """Compare the arms' exact percentiles of GMV per assigned customer, in both periods.

    This shows which part of the distribution is affected. The baseline rows show any pre-existing
    difference between the arms.
    """
    levels = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    counts = value_counts(
        by_period(panel, ["arm"]), col("gmv").cast("double"), ["arm", "period"]
    )
    rows = stack_rows(
        "percentile",
        {percentile: {"gmv": f"p{percentile}"} for percentile in percentiles},
    )
    return (
        quantiles(counts, ["arm", "period"], levels)
        .select("arm", "period", rows)
        .groupBy("period", "percentile")
        .agg(*alias_columns(**contrast(lambda arm: value_for_arm(arm, "gmv"))))
    )


def monthly_order_value_quantiles(
    orders: DataFrame,
    assignments: DataFrame,
    levels: Mapping[str, float] = ORDER_VALUE_QUANTILES,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute approximate order value quantiles per grain, arm and month using mergeable sketches."""
    arms = assignments.select("customer_id", "arm")
    month = truncate_date(as_date(), "month")
    per_order = attach_arms(orders, arms).select(
        "arm", *alias_columns(month=month, value="amount")
    )
    per_buyer = (
        aggregate_activity(orders, month=month)
        .join(arms, "customer_id")
        .withColumn("value", safe_divide("gmv", "orders"))
    )

    def summarize(values: DataFrame, grain: str) -> DataFrame:
        summary = values.groupBy("arm", "month").agg(
            count("*").alias("n"), *_approx_quantile_columns("value", levels, accuracy)
        )
        return summary.select(lit(grain).alias("grain"), "*")

    return summarize(per_order, "order").unionByName(summarize(per_buyer, "customer"))


def chart_sample(panel: DataFrame, size: int = 200, seed: int = 42) -> DataFrame:
    """Return a deterministic, uniform sample of up to ``size`` buyers per arm and period.

    ``weight`` is the number of buyers each sampled row represents. Spark also applies the rank
    limit before the shuffle, so each task sends at most ``size`` rows per group.
    """
    group_cols = ["arm", "period"]
    buyers = materialize(buyers_by_period(panel, ["customer_id", "arm"]))
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(lot(seed), "customer_id")
    )
    sampled = buyers.withColumn("rank", rank).filter(col("rank") <= size)
    weight = safe_divide("count", least("count", lit(size)))
    return sampled.join(buyers.groupBy(*group_cols).count(), group_cols).select(
        "period",
        "customer_id",
        "arm",
        "orders",
        *alias_columns(ticket=safe_divide("gmv", "orders"), weight=weight),
    )


def _order_amounts(orders: DataFrame, panel: DataFrame, periods: Periods) -> DataFrame:
    assigned_orders = attach_arms(
        filter_orders_by_spans(orders, periods.compared),
        panel.select("customer_id", "arm"),
    )
    return assigned_orders.select(
        "arm", *alias_columns(period=periods.label(), value="amount")
    )


def _approx_quantile_columns(
    value_col: str, levels: Mapping[str, float], accuracy: int
) -> list[Column]:
    approx_quantiles = percentile_approx(
        col(value_col).cast("double"), list(levels.values()), accuracy
    )
    return [approx_quantiles[index].alias(name) for index, name in enumerate(levels)]


def _add_whiskers(
    group_stats: DataFrame,
    counts: DataFrame,
    by: Sequence[str],
    iqr_multiplier: float,
    tolerance: float = 0,
    fixed_groups: bool = False,
) -> DataFrame:
    fence_offset = (
        lit(iqr_multiplier).cast("decimal(4,2)") * (col("q3") - col("q1")) + tolerance
    )
    within_fences = col("value").between(
        col("q1") - fence_offset, col("q3") + fence_offset
    )
    join_key = struct(*by).alias("_group")
    values = counts.select(join_key, "value", "rows")
    keyed_stats = group_stats.select(join_key, "*")
    joined = (
        values.join(broadcast(keyed_stats), "_group")
        if fixed_groups
        else salted_join(values, keyed_stats, ["_group"])
    )
    return joined.groupBy(*group_stats.columns).agg(
        F.min(when(within_fences, col("value"))).alias("whisker_low"),
        F.max(when(within_fences, col("value"))).alias("whisker_high"),
        total(when(~within_fences, col("rows"))).alias("outliers"),
    )
