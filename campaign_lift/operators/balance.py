"""Check whether the arms were comparable before the campaign began."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sqrt, when

from campaign_lift.functions.arithmetic import indicator, safe_divide
from campaign_lift.functions.columns import alias_columns, stack_rows
from campaign_lift.functions.segments import LIFECYCLES
from campaign_lift.operators.arms import (
    Metrics,
    arm_means,
    sum_by_arm,
    with_empty_groups,
)
from campaign_lift.operators.matching import with_matched_flag
from campaign_lift.operators.panel import lifecycle_segments

HISTORY_COVARIATES = ("pre_orders", "pre_gmv", "lookback_orders", "older_orders")

# The 0.1% critical value of chi-square with one degree of freedom.
CHI_SQUARE_CRITICAL_VALUE = 10.828


def check_baseline_balance(
    panel: DataFrame, covariates: Metrics | None = None, threshold: float = 0.1
) -> DataFrame:
    """Compute each covariate's standardized mean difference (Austin, 2009) and flag it above ``threshold``.

    The default covariates are baseline orders, baseline GMV and the lifecycle indicators. A covariate
    that is constant in both arms has a null ``smd`` and is flagged if the arms differ at all.
    """
    if covariates is None:
        panel = lifecycle_segments(panel)
        indicators = {
            f"is_{name}": indicator(col("lifecycle") == name) for name in LIFECYCLES
        }
        covariates = {"pre_orders": "pre_orders", "pre_gmv": "pre_gmv", **indicators}
    is_constant = col("test_variance") + col("control_variance") == 0
    imbalanced = when(is_constant, col("diff") != 0).otherwise(
        F.abs(_smd()) > threshold
    )
    return arm_means(panel, covariates, variances=True).select(
        *alias_columns(covariate="metric"),
        "test",
        "control",
        "diff",
        *alias_columns(smd=_smd(), imbalanced=imbalanced),
    )


def check_matched_balance(
    panel: DataFrame, pairs: DataFrame, covariates: Sequence[str] = HISTORY_COVARIATES
) -> DataFrame:
    """Report covariate balance by ``stage``: 'before' matching (all customers) and 'after' (matched pairs)."""
    stages = when(col("matched"), lit(["before", "after"])).otherwise(lit(["before"]))
    staged = with_matched_flag(panel, pairs).withColumn("stage", explode(stages))
    staged = with_empty_groups(staged, "stage", ["before", "after"])
    return arm_means(
        staged, {name: name for name in covariates}, ["stage"], variances=True
    ).select(
        "stage",
        *alias_columns(covariate="metric"),
        "test",
        "control",
        *alias_columns(
            smd=_smd(), variance_ratio=safe_divide("test_variance", "control_variance")
        ),
    )


def check_sample_ratio(
    customers: DataFrame, dimensions: Sequence[str], planned_test_share: float
) -> DataFrame:
    """Test for sample ratio mismatch (SRM), overall and for each value of each dimension."""
    if not 0 < planned_test_share < 1:
        raise ValueError(
            f"the planned test share must lie between 0 and 1: {planned_test_share}"
        )
    values = {"all": lit(None), **{name: col(name) for name in dimensions}}
    slices = stack_rows(
        "dimension",
        {name: {"slice": value.cast("string")} for name, value in values.items()},
    )
    sliced = with_empty_groups(customers.select("arm", slices), "dimension", ["all"])
    sample_size = col("test_customers") + col("control_customers")
    deviation = col("test_customers") - planned_test_share * sample_size
    chi_square = safe_divide(
        deviation * deviation,
        planned_test_share * (1 - planned_test_share) * sample_size,
    )
    return sum_by_arm(sliced, ["dimension", "slice"], customers=lit(1)).withColumns(
        {
            "test_share": safe_divide("test_customers", sample_size),
            "chi_square": chi_square,
            "mismatch": chi_square > CHI_SQUARE_CRITICAL_VALUE,
        }
    )


def _smd() -> Column:
    return safe_divide(
        "diff", sqrt((col("test_variance") + col("control_variance")) / 2)
    )
