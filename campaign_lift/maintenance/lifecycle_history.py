"""A slowly changing dimension (SCD Type 2) of customer lifecycle segments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from campaign_lift.functions.clock import epoch_micros
from campaign_lift.operators.cleaning import load_purchases
from campaign_lift.operators.lifecycle import (
    build_lifecycle_intervals,
    get_lifecycle_interval_updates,
)
from campaign_lift.operators.skew import salted_join
from campaign_lift.periods import Span, add_months, filter_orders_by_spans
from campaign_lift.sources.provenance import InputsChangedError, checksum
from campaign_lift.sources.store import KeyedTable, CommitMetadata
from campaign_lift.sources.workspace import materialize

_MONTH_FORMAT = "%Y-%m"


class LifecycleHistory:
    """Segment history built once from all orders, then updated monthly using only that month's orders.

    The table metadata stores a high-water mark on ``received_ts`` and a checksum of the rows up to it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["customer_id", "valid_from"])

    def last_month(self) -> datetime | None:
        """Return the start of the latest month that the table covers."""
        batch_ids = self._table.batches()
        return (
            datetime.strptime(batch_ids[-1].partition(".")[0], _MONTH_FORMAT)
            if batch_ids
            else None
        )

    def update(self, purchases: DataFrame, last_month: datetime) -> None:
        """Update the table to match a full rebuild through ``last_month``, given raw rows with ``received_ts``.

        Intervals are recomputed for customers with late-arriving orders in stored months. If rows up to the
        high-water mark were added, modified or deleted, the affected customers are unknown, so all are rebuilt.
        """
        if self._table.exists() and last_month < self.last_month():
            raise InputsChangedError(
                f"the history already covers {self.last_month():%Y-%m}; use a new folder"
            )
        stored_metadata = self._table.note() or {"latest": None, "checksum": None}
        received_micros = epoch_micros("received_ts")
        is_processed = coalesce(
            received_micros <= lit(stored_metadata["latest"]), lit(False)
        )
        high_water_mark, full_checksum, processed_checksum = purchases.agg(
            F.max(received_micros),
            checksum(purchases),
            checksum(purchases, is_processed),
        ).first()
        orders = load_purchases(purchases)
        metadata = {"latest": high_water_mark, "checksum": full_checksum}
        if processed_checksum != stored_metadata["checksum"]:
            self.build(
                orders, self.last_month() or add_months(last_month, -1), metadata
            )
        elif metadata != stored_metadata:
            self._take_in_late_orders(
                orders, load_purchases(purchases.filter(~is_processed)), metadata
            )
        self.advance_to(orders, last_month)

    def build(
        self, orders: DataFrame, last_month: datetime, metadata: CommitMetadata = None
    ) -> None:
        """Overwrite the table with the full history up to and including ``last_month``."""
        intervals = build_lifecycle_intervals(orders, add_months(last_month, 1))
        self._table.replace(intervals, last_month.strftime(_MONTH_FORMAT), metadata)

    def advance_to(self, orders: DataFrame, last_month: datetime) -> None:
        """Add each missing month through ``last_month`` by extending or closing open intervals."""
        while (month := add_months(self.last_month(), 1)) <= last_month:
            self._table.upsert(
                get_lifecycle_interval_updates(self.read(), orders, month),
                month.strftime(_MONTH_FORMAT),
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def _take_in_late_orders(
        self, orders: DataFrame, new_orders: DataFrame, metadata: CommitMetadata
    ) -> None:
        month = self.last_month()
        stored_span = Span(end=add_months(month, 1))
        customers = materialize(
            filter_orders_by_spans(new_orders, stored_span)
            .select("customer_id")
            .distinct()
        )
        intervals = build_lifecycle_intervals(
            salted_join(orders, customers, ["customer_id"], "left_semi"),
            stored_span.end,
        )
        batch_id = f"{month.strftime(_MONTH_FORMAT)}.{len(self._table.batches())}"
        self._table.upsert(
            intervals,
            batch_id,
            self.read().join(customers, "customer_id", "left_semi"),
            metadata,
        )
