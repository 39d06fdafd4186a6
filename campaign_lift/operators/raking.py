"""Reweight the control arm to match the test arm's marginals by iterative proportional fitting.

Customers with the same value in every dimension share a weight, so the fit runs on a table of cell
counts. Customer rows are scanned twice, regardless of the number of sweeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from campaign_lift.functions.arithmetic import zero_if_null, safe_divide
from campaign_lift.functions.segments import in_arm
from campaign_lift.operators.arms import Metrics, sum_by_arm, compare_weighted_means
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.workspace import materialize

_SWEEPS_PER_WRITE = 4


def raking_weights(
    customers: DataFrame, dimensions: Sequence[str], sweeps: int = 20
) -> DataFrame:
    """Compute a ``weight`` per control customer so that each dimension's marginal totals match the test arm's.

    Each sweep adjusts the dimensions in the given order. Null is its own category, and categories
    with no test customers get zero weight. Dimensions are categorical, so the window partitions over
    the cells do not grow with the number of customers.
    """
    customers = materialize(customers.select("customer_id", "arm", *dimensions))
    cell_weights = sum_by_arm(customers, dimensions, customers=lit(1)).withColumn(
        "weight", lit(1.0)
    )
    for sweep in range(1, sweeps + 1):
        for dimension_window in map(Window.partitionBy, dimensions):
            control_total = F.sum(col("control_customers") * col("weight")).over(
                dimension_window
            )
            factor = zero_if_null(
                safe_divide(
                    F.sum("test_customers").over(dimension_window), control_total
                )
            )
            cell_weights = cell_weights.withColumn("weight", col("weight") * factor)
        if sweep % _SWEEPS_PER_WRITE == 0:
            cell_weights = materialize(cell_weights)
    cell_key = struct(*dimensions).alias("cell")
    controls = customers.filter(in_arm("control")).select("customer_id", cell_key)
    return salted_join(
        controls, cell_weights.select(cell_key, "weight"), ["cell"]
    ).select("customer_id", "cell.*", "weight")


def raked_effect(
    panel: DataFrame, weights: DataFrame, metrics: Metrics | None = None
) -> DataFrame:
    """Compare the test arm's means with the control arm's means weighted by ``raking_weights``.

    ``effective_controls`` is the effective sample size of the weighted control arm (Kish, 1965).
    A value far below the actual control count means that a few customers dominate the comparison.
    """
    weighted = panel.join(
        weights.select("customer_id", "weight"), "customer_id", "left"
    ).fillna({"weight": 1.0})
    means = compare_weighted_means(
        weighted, metrics, col("weight"), squares=F.pow("weight", 2)
    )
    effective_sample_size = safe_divide(
        F.pow("control_weight", 2), "control_squares"
    ).alias("effective_controls")
    return means.select("metric", effective_sample_size, "test", "control", "diff")
