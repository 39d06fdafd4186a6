"""Jobs that measure seasonality and help design the next experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.operators import matching, seasonality
from campaign_lift.operators.panel import customer_panel
from campaign_lift.periods import Periods
from campaign_lift.plans.dataset import (
    CAMPAIGN_PERIODS,
    DATA_END,
    DATA_START,
    Dataset,
    resolve_output_dir,
)
from campaign_lift.sources.schemas import SHOPPERS
from campaign_lift.sources.store import StoredTable

FIRST_YEAR = DATA_START.year
LAST_YEAR = DATA_END.year - 1
NEXT_CAMPAIGN = Periods.for_month(DATA_END.year, DATA_END.month)


def seasonal_index(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute each calendar month's order rate relative to an average month."""
    return seasonality.seasonal_index(
        Dataset(spark, data_dir).orders, first_year, last_year
    )


def least_seasonal_windows(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` least seasonal pairs of adjacent months as candidate baseline and campaign months."""
    return seasonality.least_seasonal_windows(
        seasonal_index(spark, data_dir, first_year, last_year), k
    )


def seasonally_adjusted_growth(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Compute each arm's growth, adjusted for the same customers' growth a year earlier."""
    dataset = Dataset(spark, data_dir)
    return seasonality.seasonally_adjusted_growth(
        dataset.orders, dataset.assignments, periods
    )


def next_test_sample_size(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Compute the required sample size per arm by month, metric and minimum detectable effect."""
    dataset = Dataset(spark, data_dir)
    return seasonality.compute_sample_sizes(dataset.orders, dataset.assignments, year)


def paired_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = NEXT_CAMPAIGN,
    gmv_band: float = 50.0,
    seed: int = 42,
) -> DataFrame:
    """Write ``next_assignments``, balancing the arms by pairing accounts with similar order history."""
    dataset = Dataset(spark, data_dir)
    panel = customer_panel(
        dataset.orders, dataset.table(SHOPPERS).select("customer_id"), periods
    )
    table = StoredTable(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'paired_assignment')}/next_assignments",
    )
    return table.replace(matching.paired_assignment(panel, gmv_band, seed))
