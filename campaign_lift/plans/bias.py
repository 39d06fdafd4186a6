"""Jobs that detect and correct for selection bias in arm assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from campaign_lift.models import propensity
from campaign_lift.operators import (
    balance,
    caliper,
    linkage,
    matching,
    nearest,
    raking,
    sensitivity,
)
from campaign_lift.operators.panel import with_span_totals
from campaign_lift.periods import Periods
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS, Dataset
from campaign_lift.sources.schemas import DEVICE_LOGINS
from campaign_lift.sources.workspace import materialize

_MIX = ("lifecycle", "segment", "market")
_LONG_HISTORY = ("older_orders", "lookback_orders")
"""The most expensive panel columns to compute. Jobs drop them before materializing unless they are needed."""


def baseline_balance(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Check pre-campaign covariate balance between the arms on orders, spend and lifecycle."""
    return balance.check_baseline_balance(Dataset(spark, data_dir).panel(periods))


def sample_ratio_check(
    spark: SparkSession, data_dir: str, planned_test_share: float = 0.6
) -> DataFrame:
    """Check for sample ratio mismatch, overall and by segment, market and acquisition."""
    dataset = Dataset(spark, data_dir)
    dimensions = ["segment", "market", "acquisition"]
    return balance.check_sample_ratio(
        dataset.with_accounts(dataset.assignments), dimensions, planned_test_share
    )


def match_on_history(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    gmv_band: float = 50.0,
    seed: int = 42,
) -> DataFrame:
    """Match test and control customers one-to-one within purchase history strata."""
    return matching.match_on_history(
        Dataset(spark, data_dir).panel(periods), gmv_band, seed
    )


def matched_effect(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    gmv_band: float = 50.0,
    seed: int = 42,
) -> DataFrame:
    """Estimate the treatment effect among history-matched pairs and report the test arm's match rate."""
    panel = materialize(Dataset(spark, data_dir).panel(periods).drop(*_LONG_HISTORY))
    return matching.matched_effect(
        panel, matching.match_on_history(panel, gmv_band, seed)
    )


def matched_balance(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    gmv_band: float = 50.0,
    seed: int = 42,
) -> DataFrame:
    """Check covariate balance before and after matching, including history covariates not used to match."""
    panel = materialize(Dataset(spark, data_dir).panel(periods))
    return balance.check_matched_balance(
        panel, matching.match_on_history(panel, gmv_band, seed)
    )


def hidden_bias_sensitivity(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    gmv_band: float = 50.0,
    seed: int = 42,
) -> DataFrame:
    """Assess how strong unobserved confounding would have to be to explain away the matched-pair lift."""
    panel = materialize(Dataset(spark, data_dir).panel(periods).drop(*_LONG_HISTORY))
    return sensitivity.hidden_bias_sensitivity(
        panel, matching.match_on_history(panel, gmv_band, seed)
    )


def stratified_effect(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    gmv_band: float = 50.0,
) -> DataFrame:
    """Estimate the treatment effect, weighting each purchase history stratum by its test customer count."""
    return matching.stratified_effect(Dataset(spark, data_dir).panel(periods), gmv_band)


def nearest_history_match(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    order_weight: int = 40,
) -> DataFrame:
    """Find each test customer's nearest controls by prior-year orders and spend."""
    dataset = Dataset(spark, data_dir)
    customers = with_span_totals(
        dataset.panel(periods), dataset.orders, history=periods.prior_year
    )
    return nearest.nearest_history_match(customers, order_weight)


def caliper_matching(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    max_distance: float = 25.0,
) -> DataFrame:
    """Match prior-year buyers one-to-one by closest spend, within a caliper of ``max_distance``."""
    dataset = Dataset(spark, data_dir)
    customers = with_span_totals(
        dataset.panel(periods), dataset.orders, history=periods.prior_year
    )
    buyers = customers.filter(col("history_orders") > 0).withColumnRenamed(
        "history_gmv", "spend"
    )
    return caliper.match_within_caliper(buyers, max_distance)


def raking_weights(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    sweeps: int = 20,
) -> DataFrame:
    """Compute weights that rake the control arm to the test arm's lifecycle, segment and market marginals."""
    dataset = Dataset(spark, data_dir)
    return raking.raking_weights(
        dataset.with_accounts(dataset.panel(periods)), _MIX, sweeps
    )


def raked_effect(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    sweeps: int = 20,
) -> DataFrame:
    """Estimate the treatment effect after raking the control arm to the test arm's marginals."""
    dataset = Dataset(spark, data_dir)
    panel = materialize(
        dataset.with_accounts(dataset.panel(periods)).drop(*_LONG_HISTORY)
    )
    return raking.raked_effect(panel, raking.raking_weights(panel, _MIX, sweeps))


def propensity_scores(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Estimate each customer's probability of assignment to the test arm, given their purchase history."""
    return _load_scored_panel(spark, data_dir, periods).select(
        "customer_id", "arm", "propensity"
    )


def propensity_matching(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    seed: int = 42,
) -> DataFrame:
    """Match test and control customers by propensity score."""
    return propensity.match_by_propensity(
        _load_scored_panel(spark, data_dir, periods), seed=seed
    )


def doubly_robust_effect(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Estimate the average treatment effect on orders and GMV by combining propensity and outcome models."""
    return propensity.estimate_doubly_robust_effect(
        _load_scored_panel(spark, data_dir, periods)
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared devices and flag groups where coupons can leak into the control arm."""
    dataset = Dataset(spark, data_dir)
    return linkage.linked_accounts(dataset.table(DEVICE_LOGINS), dataset.assignments)


def leakage_effect(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Estimate the treatment effect separately for customers who do and do not share devices with the other arm."""
    dataset = Dataset(spark, data_dir)
    return linkage.leakage_effect(dataset.panel(periods), dataset.table(DEVICE_LOGINS))


def _load_scored_panel(
    spark: SparkSession, data_dir: str, periods: Periods
) -> DataFrame:
    return propensity.add_propensity_scores(Dataset(spark, data_dir).panel(periods))
