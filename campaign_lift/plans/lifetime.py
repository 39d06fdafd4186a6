"""Jobs that measure outcomes beyond the campaign month: retention, lifecycle segments and lifetime value."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.operators import lifecycle, persistence
from campaign_lift.periods import Periods, Span, add_months
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS, DATA_END, Dataset


def effect_by_horizon(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    data_end: datetime = DATA_END,
) -> DataFrame:
    """Compute the difference between arms in orders and GMV per customer after 30, 90, 180 and 365 days."""
    dataset = Dataset(spark, data_dir)
    return persistence.effect_by_horizon(
        dataset.orders, dataset.assignments, periods.post_start, data_end
    )


def weekly_event_study(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute the weekly difference between arms for six months before and after the campaign start."""
    dataset = Dataset(spark, data_dir)
    return persistence.weekly_event_study(
        dataset.orders, dataset.assignments, periods.post_start
    )


def retention_curve(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    data_end: datetime = DATA_END,
    months: int = 12,
) -> DataFrame:
    """Compute the share of each arm's baseline buyers who order in each subsequent month."""
    dataset = Dataset(spark, data_dir)
    return persistence.retention_curve(
        dataset.orders, dataset.assignments, periods, data_end, months
    )


def customer_ltv(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    months: int = 24,
    margin: float = 1.0,
    monthly_rate: float = 0.01,
) -> DataFrame:
    """Compute each assigned customer's realized, discounted lifetime value since the campaign start."""
    dataset = Dataset(spark, data_dir)
    customers = dataset.assignments.select("customer_id", "arm")
    return persistence.customer_ltv(
        dataset.orders, customers, periods.post_start, months, margin, monthly_rate
    )


def ltv_comparison(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compare mean realized lifetime value between arms, overall and per lifecycle segment."""
    dataset = Dataset(spark, data_dir)
    return persistence.ltv_comparison(
        persistence.customer_ltv(
            dataset.orders, dataset.panel(periods), periods.post_start
        )
    )


def time_to_repeat_order(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    follow_up_months: int = 2,
) -> DataFrame:
    """Estimate survival curves of the time to a repeat order for each arm's campaign buyers."""
    dataset = Dataset(spark, data_dir)
    follow_up_end = add_months(periods.post_end, follow_up_months)
    return lifecycle.time_to_repeat_order(
        dataset.orders, dataset.assignments, periods.post, follow_up_end
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, data_end: datetime = DATA_END
) -> DataFrame:
    """Compute retention and cumulative value for all buyers, in cohorts by first order month."""
    return lifecycle.cohort_retention(Dataset(spark, data_dir).orders, data_end)


def lifecycle_transitions(
    spark: SparkSession, data_dir: str, data_end: datetime = DATA_END, months: int = 24
) -> DataFrame:
    """Compute each arm's monthly transitions between lifecycle segments."""
    dataset = Dataset(spark, data_dir)
    return lifecycle.lifecycle_transitions(
        dataset.orders, dataset.assignments, Span.months_before(data_end, months)
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for all buyers in the year before the campaign."""
    return lifecycle.rfm_segments(Dataset(spark, data_dir).orders, periods.prior_year)
