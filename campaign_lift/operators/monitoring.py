"""Monitor a running campaign daily without inflating the false positive rate."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from campaign_lift.functions.arithmetic import indicator, safe_divide
from campaign_lift.functions.clock import as_date
from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.segments import ARMS
from campaign_lift.operators.arms import sum_by_arm, contrast
from campaign_lift.operators.matching import habit, pool_strata
from campaign_lift.periods import Span, filter_orders_by_spans


def daily_conversion_monitor(
    orders: DataFrame, panel: DataFrame, span: Span, alpha: float = 0.05
) -> DataFrame:
    """Compute the arms' cumulative conversion rates and their difference for each day of ``span``.

    The comparison is stratified by ``habit``, with controls weighted to the test arm's distribution.
    Otherwise an imbalance in heavy buyers would show up as an effect on the first day.

    Checking an unadjusted 95% confidence interval every day inflates the false positive rate. A
    Bonferroni correction splits ``alpha`` across the days so that all intervals hold simultaneously,
    and the test can stop on the first day that ``decided`` is true.
    """
    num_days = (span.last_day - span.start.date()).days + 1
    z_critical = NormalDist().inv_cdf(1 - alpha / num_days / 2)
    first_orders = (
        filter_orders_by_spans(orders, span)
        .groupBy("customer_id")
        .agg(as_date(F.min("order_ts")).alias("since"))
    )
    cohorts = (
        panel.join(first_orders, "customer_id", "left")
        .groupBy("arm", habit(), "since")
        .count()
    )
    buyers = indicator(col("since") <= col("day")) * col("count")
    strata = sum_by_arm(
        cohorts.withColumn("day", span.each_day()),
        ["day", "habit"],
        customers="count",
        buyers=buyers,
    )
    conversion_rates = contrast(
        lambda arm: safe_divide(f"{arm}_buyers", f"{arm}_customers")
    )
    variances = {
        f"{arm}_variance": conversion_rates[arm] * (1 - conversion_rates[arm])
        for arm in ARMS
    }
    pooled = pool_strata(strata.withColumns(conversion_rates | variances), ["day"])

    date_spine = orders.sparkSession.range(1, numPartitions=1).select(
        span.each_day().alias("day")
    )
    ci_low, ci_high = (
        col("diff") + sign * z_critical * col("std_error") for sign in (-1, 1)
    )
    return date_spine.join(pooled, "day", "left").select(
        "day",
        *conversion_rates,
        *alias_columns(
            ci_low=ci_low, ci_high=ci_high, decided=(ci_low > 0) | (ci_high < 0)
        ),
    )
