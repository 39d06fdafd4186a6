"""Reconcile coupon redemptions against the order stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from campaign_lift.functions.clock import epoch_micros
from campaign_lift.functions.columns import alias_columns
from campaign_lift.maintenance.ledger import Ledger, collect_affected_days
from campaign_lift.operators.cleaning import load_purchases
from campaign_lift.operators.coupons import events_of_type
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.provenance import record_or_validate_settings
from campaign_lift.sources.store import KeyedTable, StoredTable
from campaign_lift.streaming.batches import order_days

_ORDER_VALUES = ("customer_id", "order_ts", "amount")


def union_streams(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union the event and purchase streams so that a single checkpoint tracks the progress of both."""
    return events.select(struct("*").alias("event")).unionByName(
        purchases.select(struct("*").alias("purchase")), allowMissingColumns=True
    )


class RedemptionOrders:
    """Joins each redemption to the orders with the same ``order_id`` placed within ``tolerance`` of it.

    Either side may arrive weeks late, so redemptions never expire: they stay unmatched until their
    order arrives. Each batch joins only the new rows on one side to the stored rows on the other.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        tolerance: timedelta = timedelta(minutes=15),
    ) -> None:
        record_or_validate_settings(spark, output_dir, tolerance=tolerance)
        self._tolerance = tolerance
        self._inbox = StoredTable(spark, f"{output_dir}/inbox")
        self._orders = Ledger(spark, f"{output_dir}/orders")
        self._redemptions = Ledger(
            spark, f"{output_dir}/redemptions", ["event_id"], "event_ts"
        )
        self._confirmed = StoredTable(spark, f"{output_dir}/confirmed")
        self._unmatched = KeyedTable(spark, f"{output_dir}/unmatched", ["event_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the stream returned by ``union_streams``."""
        if self._unmatched.has(batch_id):
            return
        events, days = self._set_redemptions_aside(batch_df, batch_id)
        new_orders = self._orders.add(
            load_purchases(batch_df.select("purchase.*")), batch_id, days=days["orders"]
        )
        incoming_redemptions = events_of_type(
            events, "redeemed", "order_id", "discount", "event_ts"
        )
        new_redemptions = self._redemptions.add(
            incoming_redemptions, batch_id, days=days["redemptions"]
        )

        margin_days = self._tolerance.days + 1
        candidate_orders = self._orders.on_days_of(
            new_redemptions, "event_ts", margin_days
        )
        candidate_redemptions = self._redemptions.on_days_of(
            new_orders, "order_ts", margin_days, days["orders"]
        )
        prior_redemptions = candidate_redemptions.join(
            new_redemptions, "event_id", "left_anti"
        )
        new_candidate_orders = self._orders.on_days_of(
            prior_redemptions, "event_ts", margin_days, added_by=batch_id
        )
        self._confirmed.append(
            self._matches(new_redemptions, candidate_orders).union(
                self._matches(prior_redemptions, new_candidate_orders)
            ),
            batch_id,
        )

        matched_ids = self._confirmed.read_batch(batch_id).select("event_id").distinct()
        self._unmatched.upsert(
            new_redemptions.join(matched_ids, "event_id", "left_anti"),
            batch_id,
            clear=matched_ids,
        )

    def result(self) -> DataFrame:
        """Return one row per match, plus one row with ``matched`` false per unmatched redemption."""
        confirmed = self._confirmed.read().withColumn("matched", lit(True))
        unmatched = self._unmatched.read().withColumn("matched", lit(False))
        combined = confirmed.unionByName(unmatched, allowMissingColumns=True)
        return combined.select(
            "event_id", "order_id", "discount", "matched", *_ORDER_VALUES
        )

    def _set_redemptions_aside(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, dict[str, list[int]]]:
        """Stage the batch's redemption events and collect the affected days of both streams in a single pass."""
        is_redeemed = col("event.event_type") == "redeemed"
        observation = Observation()
        day_metrics = alias_columns(
            orders=order_days(),
            redemptions=collect_affected_days(when(is_redeemed, col("event.event_ts"))),
        )
        events = (
            batch_df.select("event", "purchase.*")
            .observe(observation, *day_metrics)
            .filter(is_redeemed)
            .select("event.*")
        )
        staged_events = self._inbox.replace(events, batch_id)
        return staged_events, observation.get

    def _matches(self, redemptions: DataFrame, orders: DataFrame) -> DataFrame:
        """Join on order id and time bucket, so that a heavily reused id pairs only rows close in time.

        Salting spreads the orders over several tasks when an id is hot even within one bucket.
        """
        bucket_micros = max(self._tolerance // timedelta.resolution, 1)

        def time_bucket(ts_column: str) -> Column:
            return call_function("div", epoch_micros(ts_column), lit(bucket_micros))

        bucketed_redemptions = redemptions.withColumn(
            "slot",
            explode(sequence(time_bucket("event_ts") - 1, time_bucket("event_ts") + 1)),
        )
        return (
            salted_join(
                orders.withColumn("slot", time_bucket("order_ts")),
                bucketed_redemptions,
                ["order_id", "slot"],
            )
            .filter(F.abs(col("order_ts") - col("event_ts")) <= lit(self._tolerance))
            .select("event_id", "order_id", "discount", *_ORDER_VALUES)
        )
