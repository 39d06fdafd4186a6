"""Order-level metrics derived from the same customer's earlier orders.

Most customers use a single window partition. Hot keys are split into equal-sized slices to limit skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from campaign_lift.functions.arithmetic import to_money_total, zero_if_null
from campaign_lift.functions.clock import epoch_micros, seconds_between
from campaign_lift.functions.columns import alias_columns
from campaign_lift.operators.running import add_running_aggregates
from campaign_lift.operators.skew import (
    SLICE_COLUMN,
    detect_hot_keys,
    add_range_slices,
    add_hot_key_slices,
)
from campaign_lift.sources.schemas import ORDER_COLUMNS


def order_gaps(orders: DataFrame, recent_days: int = 30) -> DataFrame:
    """Compute each order's sequence number, time since the previous order, running GMV and recent order count.

    Orders with the same timestamp are sorted by ID and amount, and excluded from each other's recent count.
    """
    orders = orders.select(*ORDER_COLUMNS)
    hot_keys = broadcast(detect_hot_keys(orders, ["customer_id"]))
    regular_orders, hot_key_orders = (
        orders.join(hot_keys, "customer_id", how) for how in ("left_anti", "left_semi")
    )
    lookback = timedelta(days=recent_days)
    histories = _compute_unsliced_history(regular_orders, lookback).unionByName(
        _compute_sliced_history(hot_key_orders, lookback)
    )
    return histories.select(
        *ORDER_COLUMNS,
        *alias_columns(
            order_number=col("earlier_orders") + 1,
            gap_seconds=seconds_between("previous_ts", "order_ts").cast("double"),
            running_gmv=to_money_total(zero_if_null("earlier_gmv") + col("amount")),
        ),
        col("recent").alias(f"orders_prior_{recent_days}d"),
    )


def double_submitted_orders(
    orders: DataFrame, max_gap: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Find likely duplicates: orders with the same customer and amount as one at most ``max_gap`` earlier.

    Duplicates can form a chain. ``first_order_id`` is the first order in the chain.
    """
    keys = ["customer_id", "amount"]
    sort_columns = ["order_ts", "order_id"]
    current_order = struct(*sort_columns)
    gap = col("order_ts") - col("previous.order_ts")
    is_duplicate = coalesce(gap <= lit(max_gap), lit(False))
    sliced_orders = add_hot_key_slices(
        orders.select(*ORDER_COLUMNS), keys, sort_columns
    )
    candidates = _drop_isolated_orders(sliced_orders, keys, max_gap)
    with_previous = add_running_aggregates(
        candidates, keys, sort_columns, SLICE_COLUMN, maxima={"previous": current_order}
    )
    with_chain_start = add_running_aggregates(
        with_previous,
        keys,
        sort_columns,
        SLICE_COLUMN,
        maxima={"first": when(~is_duplicate, current_order)},
    )
    return with_chain_start.filter(is_duplicate).select(
        *ORDER_COLUMNS,
        *alias_columns(
            previous_order_id="previous.order_id",
            first_order_id="first.order_id",
            gap_seconds=seconds_between("previous.order_ts", "order_ts").cast("double"),
        ),
    )


def _compute_unsliced_history(orders: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute prior-order metrics with one shuffled row per order and a single sort.

    The recent count is all earlier orders minus those older than ``lookback``. Two expanding window
    frames update incrementally, whereas a sliding frame would be recomputed for every row.
    """
    time_window = Window.partitionBy("customer_id").orderBy("micros")
    preceding_window = time_window.orderBy("micros", "order_id", "amount").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_count, expired_count = (
        count("*").over(
            time_window.rangeBetween(Window.unboundedPreceding, -1 - offset_micros)
        )
        for offset_micros in (0, lookback // timedelta.resolution)
    )
    metrics = alias_columns(
        earlier_orders=count("*").over(preceding_window),
        earlier_gmv=F.sum("amount").over(preceding_window),
        previous_ts=F.max("order_ts").over(preceding_window),
        recent=prior_count - expired_count,
    )
    return orders.withColumn("micros", epoch_micros("order_ts")).select(
        *ORDER_COLUMNS, *metrics
    )


def _compute_sliced_history(orders: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute prior-order metrics for customer histories too large for a single task.

    Each order emits two marker rows: +1 just after it is placed and -1 just after it leaves the
    lookback window. The sliding count then becomes a running sum like the other metrics.
    """
    count_delta = col("mark")
    order_ts = col("order_ts")
    timeline = orders.withColumn("mark", explode(lit([0, 1, -1]))).select(
        "customer_id",
        "order_id",
        "mark",
        (count_delta != 0).alias("is_mark"),
        when(count_delta == -1, order_ts + lookback)
        .otherwise(order_ts)
        .alias("order_ts"),
        when(count_delta == 0, col("amount")).alias("amount"),
    )
    sort_columns = ["order_ts", "is_mark", "order_id", "amount"]
    running_totals = add_running_aggregates(
        add_range_slices(timeline, ["customer_id", *sort_columns]),
        ["customer_id"],
        sort_columns,
        SLICE_COLUMN,
        sums={
            "earlier_orders": 1 - F.abs(count_delta),
            "earlier_gmv": "amount",
            "recent": count_delta,
        },
        maxima={"previous_ts": when(count_delta == 0, order_ts)},
    )
    return running_totals.filter(~col("is_mark")).drop("mark", "is_mark", SLICE_COLUMN)


def _drop_isolated_orders(
    sliced_orders: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Drop the many orders with no neighbour within ``max_gap``, which cannot be in a duplicate chain."""
    window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("order_ts", "order_id")
    is_sliced = col(SLICE_COLUMN).isNotNull()
    is_near_previous, is_near_next = (
        coalesce(
            F.abs(neighbour_ts.over(window) - col("order_ts")) <= lit(max_gap),
            is_sliced,
        )
        for neighbour_ts in (lag("order_ts"), lead("order_ts"))
    )
    return (
        sliced_orders.withColumn("has_neighbour", is_near_previous | is_near_next)
        .filter("has_neighbour")
        .drop("has_neighbour")
    )
