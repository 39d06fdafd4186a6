"""Compute confidence intervals and p-values by resampling customers, without assuming normality.

Each task computes partial sums per replicate with a matrix product, and Spark aggregates them.
Customer rows are never duplicated per replicate. Values are summed as integer hundredths, which
doubles represent exactly, so results are independent of summation order and reproducible.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    percentile,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from campaign_lift.functions.arithmetic import indicator, safe_divide
from campaign_lift.functions.columns import alias_columns, stack_rows
from campaign_lift.functions.random_draws import (
    CUSTOMERS_PER_BLOCK,
    draw_poisson_weights,
    draw_permutation_labels,
)
from campaign_lift.functions.segments import ARMS, in_arm
from campaign_lift.operators.arms import with_empty_groups
from campaign_lift.operators.headline import (
    headline_count_columns,
    headline_gap_columns,
    incremental_gmv,
)
from campaign_lift.operators.panel import outcome_metrics
from campaign_lift.operators.running import add_random_rank

_OBSERVED_REPLICATE = 0
"""Index of the replicate that holds the observed data, without resampling."""

_WEIGHT_BATCH_SIZE = 64
"""Number of customers per batch of bootstrap weights; small enough to fit in the CPU cache."""


def bootstrap_intervals(
    panel: DataFrame, replicates: int = 2000, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Estimate the headline gaps and incremental GMV with percentile confidence intervals.

    Uses the Poisson bootstrap: every replicate gives each customer an independent Poisson(1)
    weight. Replicates in which a metric is undefined are skipped.
    """
    counts = headline_count_columns()
    measures = {
        f"{arm}_{name}": when(in_arm(arm), counts[name]).otherwise(0)
        for arm in ARMS
        for name in (
            "customers",
            "up",
            "pre_orders",
            "post_orders",
            "pre_gmv",
            "post_gmv",
        )
    }
    gmv_lift = incremental_gmv(
        "test_pre_gmv", "test_post_gmv", "control_pre_gmv", "control_post_gmv"
    )
    metrics = headline_gap_columns() | {
        "incremental_gmv": when(col("test_customers") > 0, gmv_lift)
    }
    is_observed = col("replicate") == _OBSERVED_REPLICATE
    value = col("value")
    tail_prob = (1 - confidence) / 2
    estimate = F.max(when(is_observed, value))
    bounds = when(
        estimate.isNotNull(),
        percentile(when(~is_observed, value), [tail_prob, 1 - tail_prob]),
    )
    return (
        _bootstrap_totals(panel, measures, replicates + 1, seed)
        .select(
            "replicate",
            stack_rows(
                "metric", {name: {"value": metric} for name, metric in metrics.items()}
            ),
        )
        .groupBy("metric")
        .agg(*alias_columns(estimate=estimate, ci_low=bounds[0], ci_high=bounds[1]))
    )


def permutation_test(
    panel: DataFrame,
    by: Sequence[str] = ("segment",),
    metrics: Sequence[str] = ("order_change", "gmv_change"),
    replicates: int = 2500,
    seed: int = 42,
) -> DataFrame:
    """Run a two-sided permutation test of the difference in means for each group with both arms.

    Every permutation preserves the arm sizes exactly without loading a whole group into one task:
    groups are split into blocks, and each block independently derives its number of test labels.
    """
    outcomes = outcome_metrics()
    n_test, n_control = (col(f"{arm}_customers").cast("long") for arm in ARMS)
    # Scaling the difference in means by both arm sizes gives an integer, so ties compare exactly.
    gaps = {
        name: {"gap": col(f"test_{name}") * n_control - col(f"control_{name}") * n_test}
        for name in metrics
    }
    observed = F.max(when(col("replicate") == _OBSERVED_REPLICATE, col("gap"))).over(
        Window.partitionBy(*by, "metric")
    )
    return (
        _permutation_totals(
            panel,
            list(by),
            {name: outcomes[name] for name in metrics},
            replicates + 1,
            seed,
        )
        .filter((n_test > 0) & (n_control > 0))
        .select(*by, "replicate", n_test, n_control, stack_rows("metric", gaps))
        .withColumn("observed", observed)
        .groupBy(*by, "metric", "test_customers", "control_customers")
        .agg(
            (F.max("observed") / n_test / n_control / 100).alias("diff"),
            safe_divide(count_if(F.abs("gap") >= F.abs("observed")), count("*")).alias(
                "p_value"
            ),
        )
    )


def _bootstrap_totals(
    panel: DataFrame, measures: Mapping[str, Column], num_replicates: int, seed: int
) -> DataFrame:
    """Compute the Poisson-weighted sum of each measure per ``replicate``."""
    names = list(measures)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), num_replicates))
        for batch in batches:
            seeds = batch["seed"].to_numpy()
            values = np.stack([batch[name].to_numpy() for name in names])
            for start in range(0, batch.num_rows, _WEIGHT_BATCH_SIZE):
                chunk = slice(start, start + _WEIGHT_BATCH_SIZE)
                weights = draw_poisson_weights(seeds[chunk], num_replicates)
                weights[:, _OBSERVED_REPLICATE] = 1
                sums += values[:, chunk] @ weights
        yield pa.record_batch([np.arange(num_replicates), *sums], ["replicate", *names])

    partial_sums = (
        panel.select(
            xxhash64("customer_id", lit(seed)).alias("seed"),
            *_scale_to_hundredths(measures),
        )
        .repartition(_get_parallelism(panel), "seed")
        .mapInArrow(sum_partition, _sums_schema([], names))
    )
    replicates = with_empty_groups(
        partial_sums, "replicate", [_OBSERVED_REPLICATE]
    ).groupBy("replicate")
    return replicates.agg(*[(F.sum(name) / 100).alias(name) for name in names])


def _permutation_totals(
    panel: DataFrame,
    by: list[str],
    measures: Mapping[str, Column],
    num_replicates: int,
    seed: int,
) -> DataFrame:
    """Compute each arm's customer count and measure sums (in hundredths) per group and ``replicate``."""
    measure_names = list(measures)
    sum_columns = [
        f"{arm}_{name}" for arm in ARMS for name in ("customers", *measure_names)
    ]

    def sum_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("lot_rank")
        labels = draw_permutation_labels(
            *[
                block[name][0].as_py()
                for name in ("seed", "group_size", "tests", "block")
            ],
            num_replicates,
        )
        labels[:, _OBSERVED_REPLICATE] = block["is_test"].to_numpy()
        values = np.stack(
            [
                np.ones(block.num_rows),
                *[block[name].to_numpy() for name in measure_names],
            ]
        )
        test_sums = np.einsum("fc,cr->fr", values, labels)
        control_sums = values.sum(axis=1, keepdims=True) - test_sums
        keys = [pa.repeat(block[name][0], num_replicates) for name in by]
        return pa.table(
            [*keys, np.arange(num_replicates), *test_sums, *control_sums],
            [*by, "replicate", *sum_columns],
        )

    metadata_columns = alias_columns(
        group=struct(*by),
        seed=xxhash64(lit(seed), *by),
        is_test=indicator(in_arm("test")),
    )
    customers = panel.select(
        "customer_id", *by, *metadata_columns, *_scale_to_hundredths(measures)
    )
    return (
        add_random_rank(customers, ["group"], seed, totals={"tests": "is_test"})
        .drop("group")
        .withColumn("block", floor((col("lot_rank") - 1) / CUSTOMERS_PER_BLOCK))
        .repartition(_get_parallelism(panel), *by, "block")
        .groupBy(*by, "block")
        .applyInArrow(
            sum_block, _sums_schema([panel.schema[name] for name in by], sum_columns)
        )
        .groupBy(*by, "replicate")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )


def _scale_to_hundredths(measures: Mapping[str, Column]) -> list[Column]:
    return [
        (measure * 100).cast("double").alias(name) for name, measure in measures.items()
    ]


def _sums_schema(
    key_fields: Sequence[StructField], sum_columns: Sequence[str]
) -> StructType:
    sum_fields = [StructField(name, DoubleType()) for name in sum_columns]
    return StructType([*key_fields, StructField("replicate", LongType()), *sum_fields])


def _get_parallelism(df: DataFrame) -> int:
    """Return a fixed partition count, since AQE would coalesce these stages based on their small shuffle size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
