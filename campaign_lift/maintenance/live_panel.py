"""Incrementally update the customer panel as orders arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from campaign_lift.functions.arithmetic import MONEY_TOTAL_TYPE, zero_if_null
from campaign_lift.functions.columns import alias_columns
from campaign_lift.maintenance.ledger import Ledger
from campaign_lift.operators.cleaning import load_purchases
from campaign_lift.operators.panel import span_aggregates, span_totals
from campaign_lift.periods import Periods, filter_orders_by_spans
from campaign_lift.sources.provenance import (
    InputsChangedError,
    compute_checksum,
    record_or_validate_settings,
)
from campaign_lift.sources.schemas import ORDER_COLUMNS
from campaign_lift.sources.store import KeyedTable

_METRIC_TYPES = {
    "pre_orders": "long",
    "post_orders": "long",
    "pre_gmv": MONEY_TOTAL_TYPE,
    "post_gmv": MONEY_TOTAL_TYPE,
}


class IncrementalPanel:
    """A panel in which each batch upserts only the customers with new baseline or campaign orders.

    Orders are written to a ledger before the panel. If the job fails between the two writes, the
    panel catches up from the ledger, so each order is counted exactly once. Each directory is tied to
    one set of periods.
    """

    def __init__(self, spark: SparkSession, base_path: str, periods: Periods) -> None:
        record_or_validate_settings(spark, f"{base_path}/panel", periods=periods)
        self._periods = periods
        self._ledger = Ledger(spark, f"{base_path}/orders")
        self._panel = KeyedTable(spark, f"{base_path}/panel", ["customer_id"])

    def enrol(self, assignments: DataFrame) -> None:
        """Set the panel's customers, recomputing all metrics from the ledger if the assignments changed."""
        customers = assignments.select("customer_id", "arm")
        checksum = compute_checksum(customers)
        if self._panel.note() == checksum:
            return
        if self._ledger.batches():
            self._catch_up()
            metrics = span_aggregates("pre", self._periods.pre) | span_aggregates(
                "post", self._periods.post
            )
            totals = (
                self._ledger.read()
                .groupBy("customer_id")
                .agg(*alias_columns(**metrics, last_batch=F.max("batch")))
            )
            customers = customers.join(totals, "customer_id", "left")
        else:
            customers = customers.withColumns(
                dict.fromkeys([*_METRIC_TYPES, "last_batch"], lit(None).cast("int"))
            )
        metric_cols = [
            zero_if_null(name).cast(dtype).alias(name)
            for name, dtype in _METRIC_TYPES.items()
        ]
        self._panel.replace(
            customers.select("customer_id", "arm", *metric_cols, "last_batch"),
            "enrolment",
            checksum,
        )

    def add(self, purchases: DataFrame, batch_id: int, revision: str = "0") -> None:
        """Apply a batch of raw purchases, ignoring orders already counted in earlier batches.

        A committed batch is skipped. Pass a new ``revision`` to reprocess a batch that has changed.
        """
        orders = filter_orders_by_spans(
            load_purchases(purchases), self._periods.compared
        )
        self._ledger.add(
            orders,
            f"{batch_id}.{revision}",
            lambda df: df.withColumn("batch", lit(batch_id)),
        )
        self._catch_up()

    def require_orders_in(self, purchases: DataFrame) -> None:
        """Raise if a counted order is missing from ``purchases``, since the ledger is append-only."""
        if self._ledger.batches():
            missing = (
                self._ledger.read()
                .join(load_purchases(purchases), list(ORDER_COLUMNS), "left_anti")
                .first()
            )
            if missing:
                raise InputsChangedError(
                    f"order {missing.order_id} was counted but has been altered or removed"
                )

    def read(self) -> DataFrame:
        """Return one row per customer; ``last_batch`` is the latest batch that added an order for them."""
        return self._panel.read()

    def changed_by(self, batch_id: int, revision: str = "0") -> DataFrame:
        """Return the rows updated by a batch, with each metric's delta in an ``added_`` column."""
        ledger_batch_id = f"{batch_id}.{revision}"
        return self._panel.read_batch(ledger_batch_id).join(
            self._added_by(ledger_batch_id), "customer_id"
        )

    def _added_by(self, ledger_batch_id: str) -> DataFrame:
        return span_totals(
            self._ledger.added_by(ledger_batch_id),
            added_pre=self._periods.pre,
            added_post=self._periods.post,
        )

    def _catch_up(self) -> None:
        applied_batches = set(self._panel.batches())
        sums = [
            (col(name) + col(f"added_{name}")).cast(dtype).alias(name)
            for name, dtype in _METRIC_TYPES.items()
        ]
        for ledger_batch_id in self._ledger.batches():
            if ledger_batch_id not in applied_batches:
                last_batch = greatest(
                    "last_batch", lit(int(ledger_batch_id.partition(".")[0]))
                ).alias("last_batch")
                updates = self._panel.read().join(
                    self._added_by(ledger_batch_id), "customer_id"
                )
                self._panel.upsert(
                    updates.select("customer_id", "arm", *sums, last_batch),
                    ledger_batch_id,
                )
