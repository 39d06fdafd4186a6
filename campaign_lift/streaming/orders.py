"""Tables maintained incrementally from the order stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from campaign_lift.functions.arithmetic import to_money_total, safe_divide, total
from campaign_lift.functions.clock import as_date
from campaign_lift.functions.columns import alias_columns, stack_rows
from campaign_lift.maintenance.ledger import Ledger
from campaign_lift.maintenance.live_panel import IncrementalPanel
from campaign_lift.operators.cleaning import attach_arms, load_purchases
from campaign_lift.operators.panel import aggregate_activity, frequency_change
from campaign_lift.operators.quality import LATE_AFTER, is_late
from campaign_lift.periods import Periods
from campaign_lift.sources.provenance import (
    compute_checksum,
    record_or_validate_settings,
)
from campaign_lift.sources.store import BatchId, StoredTable
from campaign_lift.streaming.batches import collect_hot_customers_and_days, order_days

_DIRECTIONS = ("up", "flat", "down")


class LabelledOrders:
    """Appends each order exactly once, with its ``arm`` (null if unassigned) and its ``period``."""

    def __init__(
        self, output_dir: str, assignments: DataFrame, periods: Periods
    ) -> None:
        self._arms = _load_pinned_arms(output_dir, assignments, periods=periods)
        self._periods = periods
        self._ledger = Ledger(assignments.sparkSession, f"{output_dir}/orders")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in self._ledger.batches():
            return
        hot_keys, days = collect_hot_customers_and_days(batch_df)
        self._ledger.add(
            load_purchases(batch_df),
            batch_id,
            enrich=lambda orders: self._label(orders, hot_keys),
            days=days,
        )

    def result(self) -> DataFrame:
        return self._ledger.read()

    def _label(self, orders: DataFrame, hot_keys: DataFrame) -> DataFrame:
        with_arms = attach_arms(orders, self._arms, keep_unassigned=True, hot=hot_keys)
        return with_arms.withColumn("period", self._periods.label())


class DailyArmTotals:
    """Maintains orders, buyers and GMV per arm and day, and routes late rows to a separate table.

    Lateness compares a row's event and arrival times, so it does not depend on batching. Totals are updated
    incrementally. A second ledger deduplicates (customer, day) pairs to identify each day's new buyers.
    """

    def __init__(
        self,
        output_dir: str,
        assignments: DataFrame,
        late_after: timedelta = LATE_AFTER,
    ) -> None:
        spark = assignments.sparkSession
        self._arms = _load_pinned_arms(output_dir, assignments, lateness=late_after)
        self._late_after = late_after
        self._orders = Ledger(spark, f"{output_dir}/orders")
        self._buyers = Ledger(
            spark, f"{output_dir}/buyers", ["customer_id", "day"], "day"
        )
        self._totals = StoredTable(spark, f"{output_dir}/daily_totals")
        self.late_rows = StoredTable(spark, f"{output_dir}/late_rows")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._totals.has(batch_id):
            return
        late = is_late(self._late_after)
        days = self._set_aside(batch_df, late, batch_id)
        new_activity = aggregate_activity(
            self._orders.add(
                load_purchases(batch_df.filter(~late)), batch_id, days=days
            ),
            day=as_date(),
        )
        # Spark infers this filter for only one of the ledger's two joins. Making it explicit lets both share one shuffle.
        buyer_days = new_activity.select("customer_id", "day").filter(
            "customer_id IS NOT NULL AND day IS NOT NULL"
        )
        new_buyers = self._buyers.add(buyer_days, batch_id, days=days).withColumn(
            "buyers", lit(1)
        )
        changes = new_activity.unionByName(new_buyers, allowMissingColumns=True).join(
            self._arms, "customer_id"
        )
        # The size of the stored totals is bounded by the number of days.
        if self._totals.exists():
            changes = changes.drop("customer_id").unionByName(self._totals.read())
        aggregates = alias_columns(
            orders=total("orders"),
            buyers=total("buyers"),
            gmv=to_money_total(F.sum("gmv")),
        )
        self._totals.replace(changes.groupBy("arm", "day").agg(*aggregates), batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()

    def _set_aside(
        self, batch_df: DataFrame, late: Column, batch_id: int
    ) -> list[int] | None:
        """Store the late rows and return the days of on-time orders, or None if this step ran before a restart."""
        if self.late_rows.has(batch_id):
            return None
        observation = Observation()
        self.late_rows.append(
            batch_df.observe(observation, order_days(~late).alias("days")).filter(late),
            batch_id,
        )
        return observation.get["days"]


class FrequencyLift:
    """Publishes, after each batch, per-arm counts of customers whose order frequency is up, flat or down.

    Counts are updated incrementally: each affected customer adds -1 to their old direction and +1 to the new one.
    """

    def __init__(
        self, output_dir: str, assignments: DataFrame, periods: Periods
    ) -> None:
        arms = _load_pinned_arms(output_dir, assignments)
        self._panel = IncrementalPanel(assignments.sparkSession, output_dir, periods)
        self.published = StoredTable(
            assignments.sparkSession, f"{output_dir}/frequency_lift"
        )
        if not self.published.exists():
            self._panel.enrol(arms)
            self._publish(
                arms.select("arm", *alias_columns(direction=lit("flat"), moved=lit(1))),
                "start",
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.published.has(batch_id):
            return
        self._panel.add(batch_df, batch_id)
        count_columns = ("pre_orders", "post_orders")
        previous_counts = {
            name: col(name) - col(f"added_{name}") for name in count_columns
        }
        signed_states = stack_rows(
            "moved", {-1: previous_counts, 1: {name: name for name in count_columns}}
        )
        deltas = frequency_change(
            self._panel.changed_by(batch_id).select("arm", signed_states)
        )
        current_totals = stack_rows(
            "direction",
            {
                direction: {"moved": f"customers_{direction}"}
                for direction in _DIRECTIONS
            },
        )
        self._publish(
            deltas.select("arm", "direction", "moved").union(
                self.result().select("arm", current_totals)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.published.read()

    def _publish(self, deltas: DataFrame, batch_id: BatchId) -> None:
        direction_totals = {
            f"customers_{name}": total(when(col("direction") == name, col("moved")))
            for name in _DIRECTIONS
        }
        counts = deltas.groupBy("arm").agg(
            *alias_columns(customers=total("moved"), **direction_totals)
        )
        self.published.replace(
            counts.withColumn("up_share", safe_divide("customers_up", "customers")),
            batch_id,
        )


def _load_pinned_arms(
    output_dir: str, assignments: DataFrame, **settings: object
) -> DataFrame:
    """Return each customer's arm. Stored rows are not relabelled, so assignments must not change across restarts."""
    arms = assignments.select("customer_id", "arm")
    record_or_validate_settings(
        arms.sparkSession, output_dir, assignments=compute_checksum(arms), **settings
    )
    return arms
