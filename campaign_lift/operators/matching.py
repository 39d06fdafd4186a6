"""Compare the arms using coarsened exact matching (Iacus, King and Porro, 2012).

Strata are defined by lifecycle, baseline order band and baseline spend band. They are skewed: lapsed
customers alone can make up half the table. Ranks within a stratum therefore come from
``add_random_rank``, which avoids processing a whole stratum in one task without losing any pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    shiftright,
    sqrt,
    struct,
    when,
)

from campaign_lift.functions.arithmetic import indicator, safe_divide, total
from campaign_lift.functions.columns import alias_columns, stack_rows
from campaign_lift.functions.segments import ARMS, value_for_arm
from campaign_lift.operators.arms import (
    Metrics,
    sum_by_arm,
    contrast,
    rel_diff,
    std_error,
    compare_weighted_means,
)
from campaign_lift.operators.panel import lifecycle_segments, outcome_metrics
from campaign_lift.operators.running import add_random_rank
from campaign_lift.sources.workspace import materialize

STRATUM = ("lifecycle", "order_band", "gmv_band")
TOP_ORDER_BAND = 5


def add_history_strata(panel: DataFrame, gmv_band_width: float) -> DataFrame:
    """Add the ``STRATUM`` columns, bucketing baseline spend into bands of ``gmv_band_width``."""
    if gmv_band_width <= 0:
        raise ValueError(
            f"the width of a spend band must be positive: {gmv_band_width}"
        )
    return lifecycle_segments(panel).withColumns(
        {
            "order_band": least("pre_orders", lit(TOP_ORDER_BAND)).cast("int"),
            "gmv_band": floor(col("pre_gmv") / lit(Decimal(str(gmv_band_width)))).cast(
                "long"
            ),
        }
    )


def match_on_history(
    panel: DataFrame, gmv_band_width: float, seed: int = 42
) -> DataFrame:
    """Randomly match test and control customers one to one within each stratum.

    Surplus customers in the larger arm are left unmatched.
    """
    strata = materialize(
        add_history_strata(panel, gmv_band_width).select("customer_id", "arm", *STRATUM)
    )
    return (
        add_random_rank(strata, [*STRATUM, "arm"], seed)
        .groupBy(*STRATUM, col("lot_rank").alias("pair_rank"))
        .agg(*[value_for_arm(arm, "customer_id").alias(f"{arm}_id") for arm in ARMS])
        .dropna(subset=["test_id", "control_id"])
        .select("test_id", "control_id", *STRATUM, "pair_rank")
    )


def paired_assignment(
    panel: DataFrame, gmv_band_width: float, seed: int = 42
) -> DataFrame:
    """Assign arms for a future test by forming random test/control pairs within each stratum.

    The last customer in an odd-sized stratum gets a null arm, so arm sizes are equal in every stratum.
    """
    strata = materialize(
        add_history_strata(panel, gmv_band_width).select("customer_id", *STRATUM)
    )
    rank = col("lot_rank")
    is_paired = rank + rank % 2 <= col("group_size")
    return add_random_rank(strata, STRATUM, seed).select(
        "customer_id",
        *STRATUM,
        when(is_paired, shiftright(rank + 1, 1)).alias("pair_number"),
        when(is_paired, when(rank % 2 == 1, "test").otherwise("control")).alias("arm"),
    )


def with_matched_flag(panel: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a ``matched`` flag indicating whether the customer is in one of the one-to-one ``pairs``."""
    matched_customers = pairs.dropna(subset=["test_id", "control_id"]).select(
        explode(array("test_id", "control_id")).alias("customer_id"),
        lit(True).alias("matched"),
    )
    return panel.join(matched_customers, "customer_id", "left").fillna(
        {"matched": False}
    )


def matched_effect(
    panel: DataFrame, pairs: DataFrame, metrics: Metrics | None = None
) -> DataFrame:
    """Compare the arms on matched customers only, and report the test arm's match rate."""
    flagged_panel = with_matched_flag(panel, pairs)
    coverage = alias_columns(
        pairs="test_weight", matched_share=safe_divide("test_weight", "test_customers")
    )
    means = compare_weighted_means(
        flagged_panel, metrics, indicator(col("matched")), customers=lit(1)
    )
    return means.select("metric", *coverage, "test", "control", "diff", rel_diff())


def stratified_effect(
    panel: DataFrame, gmv_band_width: float, metrics: Metrics | None = None
) -> DataFrame:
    """Estimate the average effect on the treated, weighting each stratum's controls to its test size.

    Unlike one-to-one matching, this uses every customer in strata that contain both arms.
    """
    metrics = metrics or outcome_metrics()
    sums = {f"sum_{name}": value for name, value in metrics.items()}
    strata = sum_by_arm(
        add_history_strata(panel, gmv_band_width), STRATUM, customers=lit(1), **sums
    )
    weight = safe_divide("test_customers", "control_customers")
    pooled = strata.filter(
        (col("test_customers") > 0) & (col("control_customers") > 0)
    ).agg(
        count("*").alias("strata"),
        *[total(f"{arm}_customers").alias(f"{arm}_customers") for arm in ARMS],
        *[F.sum(f"test_{name}").alias(f"test_{name}") for name in sums],
        *[
            F.sum(weight * col(f"control_{name}")).alias(f"control_{name}")
            for name in sums
        ],
    )
    count_columns = {
        name: name for name in ("strata", "test_customers", "control_customers")
    }

    def build_metric_row(name: str) -> dict[str, Column | str]:
        return count_columns | contrast(
            lambda arm: safe_divide(f"{arm}_sum_{name}", "test_customers")
        )

    return pooled.select(
        stack_rows("metric", {name: build_metric_row(name) for name in metrics})
    )


def habit() -> Column:
    """Return a coarse stratum key: lifecycle plus capped order counts for the baseline and lookback periods."""
    bands = {
        name: least(name, lit(TOP_ORDER_BAND))
        for name in ("pre_orders", "lookback_orders")
    }
    return struct("lifecycle", *alias_columns(**bands)).alias("habit")


def pool_strata(strata: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pool ``arm_means`` rows with variances, weighted by test customer count, and add ``std_error``.

    Strata missing either arm are excluded, and an arm with a single customer contributes zero variance.
    """
    test_size = col("test_customers")
    return (
        strata.filter((test_size > 0) & (col("control_customers") > 0))
        .fillna(0, [f"{arm}_variance" for arm in ARMS])
        .groupBy(*by)
        .agg(
            *[F.sum(f"{arm}_customers").alias(f"{arm}_customers") for arm in ARMS],
            *alias_columns(
                **contrast(lambda arm: F.sum(test_size * col(arm)) / F.sum(test_size))
            ),
            (sqrt(F.sum((test_size * std_error()) ** 2)) / F.sum(test_size)).alias(
                "std_error"
            ),
        )
    )
