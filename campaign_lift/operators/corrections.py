"""Apply upserts and deletes (corrections, late orders and cancellations) to the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from campaign_lift.operators.cleaning import is_complete_order
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.schemas import ORDER_COLUMNS


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep deletes and complete upserts, and add a ``deleted`` flag."""
    is_delete = col("change_type") == "delete"
    is_valid_upsert = (col("change_type") == "upsert") & is_complete_order()
    return changes.filter(is_delete | is_valid_upsert).withColumn("deleted", is_delete)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order id: the order columns, ``deleted``, ``changed_ts`` and ``change_id``.

    Only changes that pass ``filter_valid_changes`` are considered. They are ordered by timestamp and
    then change id, so out-of-order or duplicate delivery does not affect the result.
    """
    state = struct(
        "changed_ts", "change_id", "customer_id", "order_ts", "amount", "deleted"
    )
    latest = (
        filter_valid_changes(changes)
        .groupBy("order_id")
        .agg(F.max(state).alias("state"))
    )
    return latest.select("order_id", "state.*").select(
        *ORDER_COLUMNS, "deleted", "changed_ts", "change_id"
    )


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the latest changes into ``orders``. Each change replaces or deletes all rows with its order id."""
    latest = latest_changes(changes)
    unchanged_orders = salted_join(
        orders.select(*ORDER_COLUMNS),
        latest.select("order_id"),
        ["order_id"],
        "left_anti",
    )
    return unchanged_orders.unionByName(
        latest.filter(~col("deleted")).select(*ORDER_COLUMNS)
    )
