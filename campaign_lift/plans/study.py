"""End-to-end study pipeline, from raw input tables to stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.operators import headline, sql_views
from campaign_lift.operators.balance import check_baseline_balance
from campaign_lift.operators.distributions import study_boxplots
from campaign_lift.operators.panel import PANEL_METRICS
from campaign_lift.operators.series import comparison_series
from campaign_lift.periods import Periods, filter_orders_by_spans
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS, Dataset, resolve_output_dir
from campaign_lift.sources.store import StoredTable
from campaign_lift.sources.workspace import materialize


def campaign_impact_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = CAMPAIGN_PERIODS,
) -> DataFrame:
    """Run the study and write the ``panel``, ``boxplots``, ``series``, ``balance`` and ``findings`` tables.

    Returns the findings. A rerun overwrites each table atomically.
    """
    dataset = Dataset(spark, data_dir)
    job_dir = resolve_output_dir(spark, output_dir, "campaign_impact_study")

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{job_dir}/{name}").replace(df)

    panel = write_table("panel", dataset.panel(periods))
    comparison_orders = materialize(
        filter_orders_by_spans(dataset.orders, periods.compared)
    )
    write_table("boxplots", study_boxplots(comparison_orders, panel, periods))
    write_table("series", comparison_series(comparison_orders, panel, periods.compared))
    write_table("balance", check_baseline_balance(panel))
    return write_table("findings", headline.findings(panel))


def customer_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = CAMPAIGN_PERIODS,
) -> DataFrame:
    """Write the ``panel`` table with each assigned customer's orders and spend before and during the campaign."""
    dataset = Dataset(spark, data_dir)
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir, 'customer_panel')}/panel"
    )
    return table.replace(dataset.panel(periods)).select(
        *dataset.assignments.columns, *PANEL_METRICS
    )


def sql_scorecard(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Register the study's tables as SQL views and compute the three headline rates over them."""
    dataset = Dataset(spark, data_dir)
    return sql_views.sql_scorecard(dataset.orders, dataset.assignments, periods)
