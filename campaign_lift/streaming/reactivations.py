"""Detect customers in the order stream who reactivate after a long period of inactivity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lit, struct, unix_date

from campaign_lift.functions.clock import as_date
from campaign_lift.functions.columns import alias_columns
from campaign_lift.operators.cleaning import is_complete_order
from campaign_lift.sources.provenance import record_or_validate_settings
from campaign_lift.sources.store import KeyedTable


class Reactivations:
    """Tracks reactivations using only the first and last order per customer and time bucket of ``silent_days``.

    An inactivity gap that long cannot fit inside a bucket, so it always runs from the last order of one
    bucket to the first of a later one. State per customer is therefore bounded by the number of buckets,
    duplicate rows have no effect, and a late order within a gap updates or retracts the reactivation.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, silent_days: int = 60
    ) -> None:
        record_or_validate_settings(spark, output_dir, silent_days=silent_days)
        self._silent_days = silent_days
        self._stretches = KeyedTable(spark, f"{output_dir}/stretches", ["customer_id"])
        self._entries = KeyedTable(
            spark, f"{output_dir}/reactivations", ["customer_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket_id = floor(unix_date(as_date()) / self._silent_days)
        bucketed_orders = batch_df.filter(is_complete_order()).select(
            "customer_id",
            *alias_columns(
                stretch=bucket_id,
                first=struct("order_ts", "order_id"),
                last_ts="order_ts",
            ),
        )
        buckets = _merge_time_buckets(bucketed_orders)
        if self._stretches.exists():
            stored_buckets = self._stretches.read().join(
                buckets, "customer_id", "left_semi"
            )
            buckets = _merge_time_buckets(buckets.unionByName(stored_buckets))
        self._stretches.upsert(buckets, batch_id)

        updated_buckets = self._stretches.read_batch(batch_id)
        previous_ts = lag("last_ts").over(
            Window.partitionBy("customer_id").orderBy("stretch")
        )
        candidates = updated_buckets.select(
            "customer_id",
            *alias_columns(
                reactivated_ts="first.order_ts",
                previous_ts=previous_ts,
                order_id="first.order_id",
            ),
        )
        is_reactivation = col("reactivated_ts") - col("previous_ts") >= lit(
            timedelta(days=self._silent_days)
        )
        self._entries.upsert(
            candidates.filter(is_reactivation),
            batch_id,
            clear=updated_buckets.select("customer_id").distinct(),
        )

    def result(self) -> DataFrame:
        return self._entries.read()


def _merge_time_buckets(buckets: DataFrame) -> DataFrame:
    return buckets.groupBy("customer_id", "stretch").agg(
        *alias_columns(first=F.min("first"), last_ts=F.max("last_ts"))
    )
