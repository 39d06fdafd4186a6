"""Jobs that test the statistical significance and robustness of the measured effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.operators import inference, monitoring, resampling, robustness
from campaign_lift.operators.cleaning import load_orders_with_arrival_time
from campaign_lift.operators.panel import with_span_totals
from campaign_lift.periods import Periods
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS, Dataset
from campaign_lift.sources.schemas import (
    ARRIVING_PURCHASES,
    ORDER_CHANGES,
    STUDY_WINDOWS,
)


def effect_significance(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute standard errors and 95% confidence intervals for the differences between arms."""
    return inference.effect_significance(Dataset(spark, data_dir).panel(periods))


def daily_conversion_monitor(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute the daily difference in cumulative conversion, with confidence intervals valid for early stopping."""
    dataset = Dataset(spark, data_dir)
    return monitoring.daily_conversion_monitor(
        dataset.orders, dataset.panel(periods), periods.post
    )


def variance_reduced_effect(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Estimate the effects on orders and GMV with CUPED, using each customer's prior-year totals as covariates."""
    dataset = Dataset(spark, data_dir)
    customers = with_span_totals(
        dataset.assignments, dataset.orders, post=periods.post, prior=periods.prior_year
    )
    metrics = {name: (f"post_{name}", f"prior_{name}") for name in ("orders", "gmv")}
    return inference.variance_reduced_effect(customers, metrics)


def winsorized_gmv_effect(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compare GMV growth between arms with customer spend winsorized at several upper percentiles."""
    return inference.winsorized_gmv_effect(Dataset(spark, data_dir).panel(periods))


def ticket_distribution_test(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Test whether buyers' average order values have the same distribution in both arms."""
    return inference.ticket_distribution_test(Dataset(spark, data_dir).panel(periods))


def subgroup_effects(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Test all combinations of lifecycle, segment and market for lift, controlling the false discovery rate."""
    dataset = Dataset(spark, data_dir)
    return inference.subgroup_effects(
        dataset.with_accounts(dataset.panel(periods)),
        ["lifecycle", "segment", "market"],
    )


def bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    replicates: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Compute bootstrap confidence intervals for the headline metric differences and incremental GMV."""
    return resampling.bootstrap_intervals(
        Dataset(spark, data_dir).panel(periods), replicates, seed=seed
    )


def permutation_test(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    replicates: int = 2500,
    seed: int = 42,
) -> DataFrame:
    """Compute a permutation p-value for the difference between arms in each marketing segment."""
    return resampling.permutation_test(
        Dataset(spark, data_dir).panel(periods), replicates=replicates, seed=seed
    )


def restated_scorecard(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compare the headline rates before and after applying order cancellations and corrections."""
    dataset = Dataset(spark, data_dir)
    return robustness.restated_scorecard(
        dataset.orders, dataset.table(ORDER_CHANGES), dataset.assignments, periods
    )


def scorecard_as_known(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute point-in-time results at several post-campaign cutoffs to show how long to wait for late data."""
    dataset = Dataset(spark, data_dir)
    return robustness.scorecard_as_known(
        load_orders_with_arrival_time(dataset.table(ARRIVING_PURCHASES)),
        dataset.assignments,
        periods,
    )


def window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline metric differences for each period definition in the study windows table."""
    dataset = Dataset(spark, data_dir)
    return robustness.window_backtest(
        dataset.orders, dataset.assignments, dataset.table(STUDY_WINDOWS)
    )
