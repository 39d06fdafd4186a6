"""Jobs that fit models on order history to personalise the next campaign."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.models import clusters, forecasts, uplift
from campaign_lift.models.propensity import add_propensity_scores
from campaign_lift.operators.randomised import add_held_out_scores
from campaign_lift.periods import Periods, Span, add_months
from campaign_lift.plans.dataset import (
    CAMPAIGN_PERIODS,
    DATA_END,
    RETEST_PERIODS,
    Dataset,
)
from campaign_lift.plans.policy import choose_coupons, default_budget
from campaign_lift.sources.schemas import RETEST_ASSIGNMENTS
from campaign_lift.sources.workspace import materialize

LAST_QUARTER = add_months(DATA_END, -3)
LAST_HALF_YEAR = add_months(DATA_END, -6)


def uplift_scores(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Predict a coupon's uplift in purchase probability for each assigned customer."""
    dataset = Dataset(spark, data_dir)
    return uplift.predict_uplift(dataset.orders, dataset.assignments, periods)


def uplift_gains(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute predicted and observed uplift per decile, and incremental buyers from targeting the top deciles."""
    propensities = add_propensity_scores(
        Dataset(spark, data_dir).panel(periods)
    ).select("customer_id", "propensity")
    return uplift.compute_uplift_gains(
        materialize(
            uplift_scores(spark, data_dir, periods).join(propensities, "customer_id")
        )
    )


def churn_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_QUARTER
) -> DataFrame:
    """Return each recent buyer's predicted risk of not ordering in the next quarter, with the actual outcome."""
    return forecasts.churn_risk(Dataset(spark, data_dir).orders, as_of)


def ltv_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_HALF_YEAR
) -> DataFrame:
    """Return each buyer's predicted and actual spend over the next six months."""
    return forecasts.ltv_forecast(Dataset(spark, data_dir).orders, as_of)


def daily_order_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_QUARTER, months: int = 3
) -> DataFrame:
    """Forecast daily orders from trend and seasonality as a baseline for measuring a campaign."""
    return forecasts.forecast_daily_orders(
        Dataset(spark, data_dir).orders, Span.months_from(as_of, months)
    )


def behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster buyers by recency, frequency and average order value in the year before the campaign."""
    return clusters.cluster_buyers(
        Dataset(spark, data_dir).orders, periods.prior_year, k, seed
    )


def coupon_targeting_policy(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    as_of: datetime = DATA_END,
    budget: float | None = None,
) -> DataFrame:
    """Assign at most one coupon per account to maximise incremental GMV for a campaign at ``as_of``.

    Responses are estimated from the campaign in ``periods``. ``budget`` caps the expected discounts and
    defaults to half of that campaign's discount cost. A null ``coupon_type`` means no coupon. If ``data_dir``
    contains the second, randomised campaign, each account's held-out scores from it are also included.
    """
    dataset = Dataset(spark, data_dir)
    policy = choose_coupons(
        dataset, periods, as_of, default_budget(dataset) if budget is None else budget
    )
    if not dataset.has(RETEST_ASSIGNMENTS):
        return policy
    return add_held_out_scores(
        materialize(policy), dataset.retest_outcomes(RETEST_PERIODS)
    )
