"""Jobs that reduce the full dataset to small summary tables for charts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from campaign_lift.operators import distributions, series
from campaign_lift.operators.cleaning import attach_arms
from campaign_lift.periods import Periods, Span
from campaign_lift.plans.dataset import (
    CAMPAIGN_PERIODS,
    DATA_END,
    DATA_START,
    Dataset,
    resolve_output_dir,
)
from campaign_lift.sources.store import StoredTable


def boxplot_stats(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute exact boxplot statistics for order value, frequency, spend and average order value per arm and period."""
    dataset = Dataset(spark, data_dir)
    return distributions.study_boxplots(dataset.orders, dataset.panel(periods), periods)


def ticket_distribution(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute the exact order value distribution per arm and period, at customer and order grain."""
    dataset = Dataset(spark, data_dir)
    return distributions.order_value_distribution(
        dataset.orders, dataset.panel(periods), periods
    )


def quantile_effects(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute the difference between arms at several percentiles of GMV per customer, in both periods."""
    return distributions.quantile_effects(Dataset(spark, data_dir).panel(periods))


def comparison_series(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Aggregate daily, weekly and monthly orders, buyers and GMV per arm over the baseline and campaign."""
    dataset = Dataset(spark, data_dir)
    return series.comparison_series(
        dataset.orders, dataset.assignments, periods.compared
    )


def rolling_active_buyers(
    spark: SparkSession,
    data_dir: str,
    data_start: datetime = DATA_START,
    data_end: datetime = DATA_END,
) -> DataFrame:
    """Compute exact 1-day, 7-day and 28-day active buyer counts per arm and day."""
    dataset = Dataset(spark, data_dir)
    return series.rolling_active_buyers(
        dataset.orders, dataset.assignments, Span(data_start, data_end)
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value quantiles per arm and month over the full order history."""
    dataset = Dataset(spark, data_dir)
    return distributions.monthly_order_value_quantiles(
        dataset.orders, dataset.assignments
    )


def approx_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order value boxplot statistics per arm, segment and year using approximate quartiles."""
    dataset = Dataset(spark, data_dir)
    orders = attach_arms(dataset.orders, dataset.assignments).withColumn(
        "year", year("order_ts")
    )
    return distributions.approx_boxplot_stats(
        orders, "amount", ["arm", "segment", "year"]
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``buyer_sketches`` per arm and day, then merge them to estimate distinct buyers over longer periods."""
    dataset = Dataset(spark, data_dir)
    table = StoredTable(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'approx_distinct_buyers')}/buyer_sketches",
    )
    return series.estimate_buyers(
        table.replace(series.daily_buyer_sketches(dataset.orders, dataset.assignments))
    )


def chart_sample(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    size: int = 200,
    seed: int = 42,
) -> DataFrame:
    """Return a small, reproducible, weighted sample of buyers per arm and period for scatter plots."""
    return distributions.chart_sample(
        Dataset(spark, data_dir).panel(periods), size, seed
    )
