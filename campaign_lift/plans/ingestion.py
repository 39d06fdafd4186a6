"""Jobs that load, validate and enrich the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.maintenance.feed_import import FeedImporter
from campaign_lift.operators import cleaning, order_history, quality
from campaign_lift.periods import Periods
from campaign_lift.plans.dataset import (
    CAMPAIGN_PERIODS,
    CLEAN_ASSIGNMENTS,
    CLEAN_ORDERS,
    Dataset,
    resolve_output_dir,
)
from campaign_lift.sources.schemas import (
    ARRIVING_PURCHASES,
    ASSIGNMENTS,
    ORDER_COLUMNS,
    ORDER_FEED,
    PURCHASES,
)
from campaign_lift.sources.store import StoredTable
from campaign_lift.sources.tables import ColumnMapping, read_table


def load_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: ColumnMapping | None = None,
) -> DataFrame:
    """Write ``clean_orders`` and an ``order_report`` of dropped row counts by reason."""
    version = Dataset(spark, data_dir).version(PURCHASES)
    raw_df = read_table(spark, data_dir, PURCHASES, columns)
    resolved_dir = resolve_output_dir(spark, output_dir, "load_purchases")
    clean_df = cleaning.sort_by_day(cleaning.load_purchases(raw_df))
    orders = (
        StoredTable(spark, f"{resolved_dir}/{CLEAN_ORDERS}")
        .replace(clean_df, note=version)
        .select(*ORDER_COLUMNS)
    )
    StoredTable(spark, f"{resolved_dir}/order_report").replace(
        quality.order_drop_report(raw_df, orders)
    )
    return orders


def load_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: ColumnMapping | None = None,
) -> DataFrame:
    """Write ``clean_assignments`` and an ``assignment_report`` of dropped records by reason."""
    version = Dataset(spark, data_dir).version(ASSIGNMENTS)
    raw_df = read_table(spark, data_dir, ASSIGNMENTS, columns)
    resolved_dir = resolve_output_dir(spark, output_dir, "load_assignments")
    clean_df = cleaning.load_assignments(raw_df)
    assignments = StoredTable(spark, f"{resolved_dir}/{CLEAN_ASSIGNMENTS}").replace(
        clean_df, note=version
    )
    StoredTable(spark, f"{resolved_dir}/assignment_report").replace(
        quality.assignment_drop_report(raw_df)
    )
    return assignments


def import_order_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a reseller's JSON order feed, quarantine invalid lines, and return each line's status."""
    feed = Dataset(spark, data_dir).table(ORDER_FEED)
    importer = FeedImporter(
        spark, resolve_output_dir(spark, output_dir, "import_order_feed")
    )
    importer.add(feed)
    return importer.statuses()


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each data quality rule in the raw orders and assignments."""
    dataset = Dataset(spark, data_dir)
    return quality.quality_report(
        dataset.table(ARRIVING_PURCHASES), dataset.table(ASSIGNMENTS)
    )


def tag_periods(
    spark: SparkSession, data_dir: str, periods: Periods = CAMPAIGN_PERIODS
) -> DataFrame:
    """Label each order up to the end of the campaign as older, lookback, pre or post."""
    return cleaning.tag_periods(Dataset(spark, data_dir).orders, periods)


def attach_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each assigned customer's orders with their arm, segment and planned offer."""
    dataset = Dataset(spark, data_dir)
    return cleaning.attach_arms(dataset.orders, dataset.assignments)


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that repeat the same customer and amount within two minutes, inflating purchase frequency."""
    return order_history.double_submitted_orders(Dataset(spark, data_dir).orders)


def order_gaps(spark: SparkSession, data_dir: str, recent_days: int = 30) -> DataFrame:
    """Add each order's per-customer sequence number, time since last order, running GMV and recent order count."""
    return order_history.order_gaps(Dataset(spark, data_dir).orders, recent_days)
