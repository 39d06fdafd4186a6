"""Jobs that incrementally update stored tables.

When rerun on the same directory, they resume where they stopped and process newly arrived
orders, changes and assignments. Input changes that cannot be applied incrementally, such as
different periods or a row modified after it was processed, raise ``InputsChangedError``.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.maintenance.lifecycle_history import LifecycleHistory
from campaign_lift.maintenance.live_panel import IncrementalPanel
from campaign_lift.maintenance.merged_orders import MergedOrders
from campaign_lift.periods import Periods, Span, add_months
from campaign_lift.plans.dataset import (
    CAMPAIGN_PERIODS,
    DATA_END,
    Dataset,
    resolve_output_dir,
)
from campaign_lift.sources.provenance import checksum
from campaign_lift.sources.schemas import ARRIVING_PURCHASES, ORDER_CHANGES


def merge_order_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = CAMPAIGN_PERIODS,
) -> DataFrame:
    """Write the cleaned orders and merge change records into them in arrival order."""
    dataset = Dataset(spark, data_dir)
    merged_orders = MergedOrders(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'merge_order_changes')}/merged_orders",
    )
    merged_orders.start_from(dataset.orders)
    changes = dataset.table(ORDER_CHANGES)
    merged_orders.require_changes_in(changes)
    for batch in _iter_arrival_batches(changes, periods):
        merged_orders.merge(batch.rows, f"{batch.number}.{batch.checksum}")
    return merged_orders.read()


def incremental_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = CAMPAIGN_PERIODS,
) -> DataFrame:
    """Refresh the customer panel batch by batch, counting late-arriving and duplicate rows exactly once."""
    dataset = Dataset(spark, data_dir)
    panel = IncrementalPanel(
        spark,
        resolve_output_dir(spark, output_dir, "incremental_panel_refresh"),
        periods,
    )
    purchases = dataset.table(ARRIVING_PURCHASES).filter(periods.compared.contains())
    panel.require_orders_in(purchases)
    panel.enrol(dataset.assignments)
    for batch in _iter_arrival_batches(purchases, periods):
        panel.add(batch.rows, batch.number, revision=batch.checksum)
    return panel.read()


def lifecycle_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    data_end: datetime = DATA_END,
) -> DataFrame:
    """Add the latest month to the buyer lifecycle history, and restate the history for late-arriving orders."""
    history = LifecycleHistory(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'lifecycle_history')}/lifecycle_history",
    )
    history.update(
        Dataset(spark, data_dir).table(ARRIVING_PURCHASES), add_months(data_end, -1)
    )
    return history.read()


class _Batch(NamedTuple):
    number: int
    checksum: str
    rows: DataFrame


def _iter_arrival_batches(rows: DataFrame, periods: Periods) -> Iterator[_Batch]:
    """Yield batches 1 to 4: rows received before the baseline, during it, during the campaign, and afterwards.

    A completed batch needs reprocessing if and only if its checksum changes.
    """
    bounds = (None, periods.pre_start, periods.post_start, periods.post_end, None)
    batch_filters = [
        Span(start, end).contains("received_ts") for start, end in pairwise(bounds)
    ]
    checksums = rows.agg(
        *[checksum(rows, condition) for condition in batch_filters]
    ).first()
    for batch_number, (batch_checksum, condition) in enumerate(
        zip(checksums, batch_filters, strict=True), start=1
    ):
        if batch_checksum:
            yield _Batch(batch_number, batch_checksum, rows.filter(condition))
