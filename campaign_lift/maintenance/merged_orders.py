"""Merge corrections, cancellations and previously missed orders into the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from campaign_lift.operators.corrections import filter_valid_changes, latest_changes
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.provenance import InputsChangedError, compute_checksum
from campaign_lift.sources.schemas import ID, ORDER_COLUMNS, TIME
from campaign_lift.sources.store import BatchId, KeyedTable


class _OrdersById(KeyedTable):
    """Orders keyed by id. Uses a salted join because one id, such as a placeholder, can have many versions."""

    def _untouched(self, base: DataFrame, changed_keys: DataFrame) -> DataFrame:
        return salted_join(base, changed_keys.distinct(), self.key, "left_anti")


class MergedOrders:
    """An orders table that records the last change applied to each row and keeps tombstones for deleted ids.

    This allows stale, out-of-order changes to be detected and ignored, even after a delete.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = _OrdersById(spark, path, ["order_id"])

    def start_from(self, orders: DataFrame) -> None:
        """Write ``orders`` as the base snapshot. If the snapshot changed, already merged changes are preserved."""
        orders = orders.select(*ORDER_COLUMNS)
        checksum = compute_checksum(orders)
        if self._table.note() == checksum:
            return
        null = lit(None)
        change_defaults = {
            "deleted": lit(False),
            "changed_ts": null.cast(TIME),
            "change_id": null.cast(ID),
        }
        snapshot = orders.withColumns(change_defaults)
        if self._table.exists():
            changed = self._changed_rows()
            snapshot = salted_join(
                snapshot, changed.select("order_id"), ["order_id"], "left_anti"
            ).unionByName(changed)
        self._table.replace(snapshot, "start", checksum)

    def require_changes_in(self, changes: DataFrame) -> None:
        """Raise if a merged change was modified or removed from the change log, since merges cannot be undone."""
        change = struct("change_id", "changed_ts", *ORDER_COLUMNS, "deleted").alias(
            "change"
        )
        change_log = filter_valid_changes(changes).select(change).distinct()
        if (
            missing := self._changed_rows()
            .select(change)
            .join(change_log, "change", "left_anti")
            .first()
        ):
            raise InputsChangedError(
                f"change {missing.change.change_id} was merged but has been altered or removed"
            )

    def merge(self, changes: DataFrame, batch_id: BatchId) -> None:
        """Upsert the changes that are newer than the stored state. Idempotent per ``batch_id``."""
        version = struct("changed_ts", "change_id")
        applied_versions = self._changed_rows().select(
            "order_id", version.alias("applied")
        )
        updates = (
            latest_changes(changes)
            .join(applied_versions, "order_id", "left")
            .filter(col("applied").isNull() | (version > col("applied")))
        )
        self._table.upsert(updates.drop("applied"), batch_id)

    def read(self) -> DataFrame:
        """Return the current orders; ``changed`` flags those written by an upsert."""
        is_changed = col("change_id").isNotNull().alias("changed")
        return (
            self._table.read()
            .filter(~col("deleted"))
            .select(*ORDER_COLUMNS, is_changed)
        )

    def _changed_rows(self) -> DataFrame:
        """Read the rows written by merges. They are unique per id, so the hot-key detection scan is skipped."""
        table = self._table
        return (
            KeyedTable(table.spark, table.path, table.key)
            .read()
            .filter(col("change_id").isNotNull())
        )
