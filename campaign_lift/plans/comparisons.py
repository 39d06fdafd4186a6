"""Jobs that compare test and control on frequency, orders, GMV, average order value and retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.operators import arms, consumption, headline, panel
from campaign_lift.operators.cleaning import load_orders_with_channel
from campaign_lift.periods import Periods
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS, Dataset
from campaign_lift.sources.schemas import PURCHASES_BY_CHANNEL

_PER_SEGMENT = ("scope", "segment")


def frequency_lift(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compare test and control on the primary metric: the share of customers who ordered more often."""
    return headline.frequency_lift(Dataset(spark, data_dir).panel(periods))


def frequency_change(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Classify each assigned customer's campaign order count as up, flat or down from the baseline."""
    changes = panel.frequency_change(Dataset(spark, data_dir).panel(periods))
    return changes.select(
        "customer_id", "arm", "pre_orders", "post_orders", "delta", "direction"
    )


def purchase_frequency(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute the distribution of orders per customer for each arm and period."""
    return consumption.purchase_frequency(Dataset(spark, data_dir).panel(periods))


def frequency_migration(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Count each arm's customer transitions between frequency bands from baseline to campaign."""
    return consumption.frequency_migration(Dataset(spark, data_dir).panel(periods))


def order_growth(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute each arm's growth in total orders, overall and per marketing segment."""
    return headline.order_growth(
        _overall_and_per_segment(spark, data_dir, periods), _PER_SEGMENT
    )


def channel_growth(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute each arm's order growth per sales channel."""
    dataset = Dataset(spark, data_dir)
    return consumption.order_growth_by_channel(
        load_orders_with_channel(dataset.table(PURCHASES_BY_CHANNEL)),
        dataset.assignments,
        periods,
    )


def gmv_growth(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute each arm's GMV growth and the incremental GMV from coupons, overall and per marketing segment."""
    return headline.gmv_growth(
        _overall_and_per_segment(spark, data_dir, periods), _PER_SEGMENT
    )


def retention_rate(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute the share of each arm's baseline buyers who ordered again, overall and per marketing segment."""
    return headline.retention_rate(
        _overall_and_per_segment(spark, data_dir, periods), _PER_SEGMENT
    )


def gmv_bridge(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Decompose each arm's GMV change into new, returned and lost buyers, frequency and average order value."""
    return consumption.gmv_bridge(Dataset(spark, data_dir).panel(periods))


def average_ticket(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute the average order value per arm and period, both pooled and averaged over buyers."""
    return consumption.average_order_value(Dataset(spark, data_dir).panel(periods))


def consumption_profile(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute orders and spend per customer and per buyer in each arm, overall and per lifecycle segment."""
    scoped_panel = arms.expand_lifecycle_scopes(Dataset(spark, data_dir).panel(periods))
    return consumption.consumption_profile(scoped_panel, ["scope"])


def lifecycle_segments(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Return each assigned customer's lifecycle segment at the start of the campaign."""
    return (
        Dataset(spark, data_dir)
        .panel(periods)
        .select("customer_id", "arm", "lifecycle")
    )


def compare_arms(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CAMPAIGN_PERIODS,
    metrics: arms.Metrics | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare arm means for the standard outcomes, or for custom metrics defined on panel rows."""
    return arms.compare_arms(Dataset(spark, data_dir).panel(periods), metrics, by)


def lifecycle_comparison(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compare arm means for the standard outcomes within each lifecycle segment."""
    return arms.compare_arms_by_lifecycle(Dataset(spark, data_dir).panel(periods))


def _overall_and_per_segment(
    spark: SparkSession, data_dir: str, periods: Periods
) -> DataFrame:
    return arms.expand_scopes(Dataset(spark, data_dir).panel(periods), "segment")
