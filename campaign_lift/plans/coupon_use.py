"""Jobs that analyse coupon redemption and return on investment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.operators import coupons, offers
from campaign_lift.periods import Periods
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS, Dataset
from campaign_lift.sources.schemas import COUPON_EVENTS, COUPONS


def variant_effects(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Rank coupon types and values by their effect within each marketing segment."""
    return offers.variant_effects(Dataset(spark, data_dir).panel(periods))


def coupon_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coupons issued, sent, opened and redeemed, by issue date."""
    dataset = Dataset(spark, data_dir)
    return coupons.coupon_funnel(dataset.table(COUPONS), dataset.table(COUPON_EVENTS))


def redemption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every redemption against the coupons and orders tables."""
    dataset = Dataset(spark, data_dir)
    return coupons.redemption_audit(
        dataset.table(COUPON_EVENTS), dataset.table(COUPONS), dataset.orders
    )


def coupon_payback(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compare each offer's incremental GMV with its discount cost."""
    dataset = Dataset(spark, data_dir)
    return offers.coupon_payback(
        dataset.panel(periods), dataset.table(COUPONS), dataset.table(COUPON_EVENTS)
    )


def redeemer_effect(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Estimate the treatment effect on customers who redeemed a coupon."""
    dataset = Dataset(spark, data_dir)
    return offers.redeemer_effect(
        dataset.panel(periods), dataset.table(COUPON_EVENTS), periods.post
    )


def order_attribution(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Attribute each campaign order to the last coupon message its customer opened (last-touch attribution)."""
    dataset = Dataset(spark, data_dir)
    return coupons.order_attribution(
        dataset.orders, dataset.table(COUPON_EVENTS), periods.post
    )
