"""Collect micro-batch statistics without an extra scan.

Spark passes a micro-batch as an already planned scan, with no column pruning or predicate pushdown.
Every use rereads all its rows and columns, so jobs should scan it as few times as possible.

An ``Observation`` collects aggregates during an existing scan. It needs an action that actually
executes, and Spark discards its metrics if a downstream shuffle is empty.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, when

from campaign_lift.maintenance.ledger import collect_affected_days
from campaign_lift.operators.cleaning import is_complete_order, load_purchases
from campaign_lift.operators.skew import detect_hot_keys
from campaign_lift.sources.schemas import TIME


def order_days(condition: Column | None = None) -> Column:
    """Build a ``collect_affected_days`` aggregate over raw purchases, for complete orders matching ``condition``."""
    predicate = (
        is_complete_order() if condition is None else is_complete_order() & condition
    )
    return collect_affected_days(when(predicate, col("order_ts").try_cast(TIME)))


def collect_hot_customers_and_days(
    purchases: DataFrame,
) -> tuple[DataFrame, list[int] | None]:
    """Return the hot customer keys and, if Spark reports them, the ``order_days``, in a single pass.

    Both are collected to the driver: the keys are bounded by ``MAX_HOT_KEYS`` and the days by the date range.
    """
    observation = Observation()
    orders = load_purchases(purchases.observe(observation, order_days().alias("days")))
    hot_keys = purchases.sparkSession.createDataFrame(
        detect_hot_keys(orders, ["customer_id"]).toArrow()
    )
    try:
        return hot_keys, observation.get["days"] or None
    except (Py4JJavaError, KeyError):
        # The batch is so small that the hot key sample was empty, so Spark discarded the metrics.
        return hot_keys, None
