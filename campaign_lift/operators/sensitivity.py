"""Sensitivity of matched-pair effect estimates to unobserved confounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, sqrt, when

from campaign_lift.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    log_scale_bucket,
    safe_divide,
    total,
)
from campaign_lift.functions.columns import as_column, alias_columns, stack_rows
from campaign_lift.functions.segments import in_arm
from campaign_lift.functions.statistics import Z_ONE_SIDED_95
from campaign_lift.operators.arms import Metrics, with_empty_groups
from campaign_lift.operators.panel import outcome_metrics
from campaign_lift.operators.running import add_running_aggregates
from campaign_lift.sources.workspace import materialize

GAMMAS_PCT = (100, 110, 125, 150, 200, 300)


def hidden_bias_sensitivity(
    panel: DataFrame,
    pairs: DataFrame,
    metrics: Metrics | None = None,
    gammas_pct: Sequence[int] = GAMMAS_PCT,
) -> DataFrame:
    """Compute Rosenbaum bounds (1987) for the Wilcoxon signed-rank test, per metric and ``gamma_pct``.

    Gamma bounds the within-pair odds ratio of assignment to the test arm due to an unobserved
    confounder. ``holds`` is true if the lift remains significant (one-sided, 5%) under the worst-case
    bias. Pairs with a zero difference are excluded, and ties receive their average rank.
    """
    metrics = metrics or {
        name: outcome_metrics()[name]
        for name in ("frequency_up", "post_orders", "post_gmv")
    }
    sign = when(in_arm("test"), 1).otherwise(-1)
    differences = (
        pairs.select(
            "test_id", explode(array("test_id", "control_id")).alias("customer_id")
        )
        .join(panel, "customer_id")
        .groupBy("test_id")
        .agg(
            *[
                F.sum(sign * as_column(value)).cast(MONEY_TOTAL_TYPE).alias(name)
                for name, value in metrics.items()
            ]
        )
        .select(stack_rows("metric", {name: {"difference": name} for name in metrics}))
    )
    abs_diff_counts = materialize(
        differences.filter(col("difference") != 0)
        .groupBy("metric", F.abs("difference").alias("size"))
        .agg(*alias_columns(tied=count("*"), positive=count_if(col("difference") > 0)))
        .withColumn("band", log_scale_bucket("size"))
    )
    avg_rank = col("smaller") + (col("tied") + 1) / 2
    ranked = add_running_aggregates(
        abs_diff_counts, ["metric"], ["size"], "band", sums={"smaller": "tied"}
    )
    rank_aggregates = alias_columns(
        pairs=total("tied"),
        rank_sum=total(col("positive") * avg_rank),
        ranks=F.sum(col("tied") * avg_rank),
        squares=F.sum(col("tied") * avg_rank * avg_rank),
    )
    p_upper = col("gamma_pct") / (100 + col("gamma_pct"))
    z = safe_divide(
        col("rank_sum") - p_upper * col("ranks"),
        sqrt(p_upper * (1 - p_upper) * col("squares")),
    )
    return (
        with_empty_groups(ranked, "metric", list(metrics))
        .groupBy("metric")
        .agg(*rank_aggregates)
        .withColumn("gamma_pct", explode(lit(list(gammas_pct))))
        .select(
            "metric",
            "gamma_pct",
            "pairs",
            "rank_sum",
            *alias_columns(z=z, holds=z > Z_ONE_SIDED_95),
        )
    )
