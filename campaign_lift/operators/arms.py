"""Compare metrics between the test and control arms.

Differences are always test minus control. A missing arm has zero customers and null means.
Everything here is a plain aggregation, so it scales to arms of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from campaign_lift.functions.arithmetic import zero_if_null, safe_divide, total
from campaign_lift.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    stack_rows,
)
from campaign_lift.functions.segments import ARMS, in_arm
from campaign_lift.functions.statistics import mean, variance
from campaign_lift.operators.panel import lifecycle_segments, outcome_metrics

Metrics = Mapping[str, ColumnOrName]
"""Named numeric expressions over a customer's row."""


def with_empty_groups(
    df: DataFrame, column: str, values: Sequence[str | int]
) -> DataFrame:
    """Add a placeholder row with a null arm for each value, so that its group always appears."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def expand_scopes(panel: DataFrame, column: str) -> DataFrame:
    """Emit each customer twice: with ``scope`` 'all' and a null ``column``, and with the column name as scope."""
    scoped = panel.withColumn("scope", explode(lit(["all", column])))
    scoped = scoped.withColumn(column, when(col("scope") == column, col(column)))
    return with_empty_groups(scoped, "scope", ["all"])


def expand_lifecycle_scopes(panel: DataFrame) -> DataFrame:
    """Emit each customer twice: with ``scope`` 'all', and with their lifecycle as scope."""
    return panel.withColumn("scope", explode(array(lit("all"), "lifecycle")))


def arm_sizes(customers: DataFrame) -> DataFrame:
    """Count the ``customers`` in each non-empty arm."""
    return customers.groupBy("arm").agg(count("*").alias("customers"))


def sum_by_arm(df: DataFrame, by: Sequence[str], **values: ColumnOrName) -> DataFrame:
    """Sum each value by group and arm into ``test_<name>`` and ``control_<name>`` columns."""
    sums = [
        total(when(in_arm(arm), as_column(value))).alias(f"{arm}_{name}")
        for name, value in values.items()
        for arm in ARMS
    ]
    return df.groupBy(*by).agg(*sums)


def contrast(statistic: Callable[[str], Column]) -> dict[str, Column]:
    """Return the ``test``, ``control`` and ``diff`` columns for a per-arm statistic."""
    test, control = map(statistic, ARMS)
    return {"test": test, "control": control, "diff": test - control}


def compare_weighted_means(
    panel: DataFrame, metrics: Metrics | None, weight: Column, **values: ColumnOrName
) -> DataFrame:
    """Return the ``contrast`` of the arms' weighted means per ``metric``, defaulting to the standard outcomes.

    Every row also includes the ``sum_by_arm`` totals of ``weight`` and the other named values. A null
    metric counts as zero.
    """
    metrics = metrics or outcome_metrics()
    values = {"weight": weight, **values}
    weighted_metrics = {
        f"sum_{index}": weight * as_column(value)
        for index, value in enumerate(metrics.values())
    }

    def contrast_means(name: str) -> dict[str, Column]:
        return contrast(lambda arm: safe_divide(f"{arm}_{name}", f"{arm}_weight"))

    rows = stack_rows(
        "metric", dict(zip(metrics, map(contrast_means, weighted_metrics), strict=True))
    )
    return sum_by_arm(panel, [], **values, **weighted_metrics).select(
        rows, *[f"{arm}_{name}" for name in values for arm in ARMS]
    )


def summary_struct(value: ColumnOrName, variances: bool = False) -> Column:
    """Aggregate a metric into a struct of ``customers``, ``mean`` and, optionally, ``variance``."""
    variance_fields = alias_columns(variance=variance(value)) if variances else []
    return struct(
        *alias_columns(customers=count(value), mean=mean(value)), *variance_fields
    )


def arm_means(
    panel: DataFrame, metrics: Metrics, by: Sequence[str] = (), variances: bool = False
) -> DataFrame:
    """Compute each arm's size, mean and optional variance, and the ``diff`` in means, per group and ``metric``.

    Customers with a null metric are excluded from that metric's size and mean.
    """
    return summarize_by_arm(
        panel,
        {name: summary_struct(value, variances) for name, value in metrics.items()},
        by,
        variances,
    )


def summarize_by_arm(
    panel: DataFrame,
    summaries: Mapping[str, Column],
    by: Sequence[str] = (),
    variances: bool = False,
) -> DataFrame:
    """Like ``arm_means``, but for any aggregates with the same schema as ``summary_struct``."""
    per_arm = panel.groupBy(*by, "arm").agg(
        array(*summaries.values()).alias("_summaries")
    )
    pivoted = per_arm.groupBy(*by).agg(
        *[
            any_value(when(in_arm(arm), col("_summaries")), True).alias(f"_{arm}")
            for arm in ARMS
        ]
    )
    stats = {arm: get(f"_{arm}", "_position") for arm in ARMS}
    return pivoted.select(
        "*", posexplode(lit(list(summaries))).alias("_position", "metric")
    ).select(
        *by,
        "metric",
        *[
            zero_if_null(stats[arm]["customers"]).alias(f"{arm}_customers")
            for arm in ARMS
        ],
        *alias_columns(**contrast(lambda arm: stats[arm]["mean"])),
        *[stats[arm]["variance"].alias(f"{arm}_variance") for arm in ARMS if variances],
    )


def std_error() -> Column:
    """Return Welch's standard error of ``diff``. Requires the output of ``arm_means`` with variances."""
    return sqrt(
        safe_divide("test_variance", "test_customers")
        + safe_divide("control_variance", "control_customers")
    )


def proportion_diff_std_error(proportions: Mapping[str, Column]) -> Column:
    """Return the standard error of a difference in proportions of ``test_customers`` and ``control_customers``."""
    test, control = (
        safe_divide(proportions[arm] * (1 - proportions[arm]), f"{arm}_customers")
        for arm in ARMS
    )
    return sqrt(test + control)


def rel_diff() -> Column:
    return safe_divide("diff", "control").alias("rel_diff")


def compare_arms(
    panel: DataFrame, metrics: Metrics | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compare the arms' means of any per-customer metrics, defaulting to the standard outcomes."""
    means = arm_means(panel, metrics or outcome_metrics(), by)
    return means.select(*by, "metric", "test", "control", "diff", rel_diff())


def compare_arms_by_lifecycle(
    panel: DataFrame, metrics: Metrics | None = None
) -> DataFrame:
    """Like ``compare_arms``, but grouped by lifecycle segment and including the size of both arms."""
    means = arm_means(
        lifecycle_segments(panel), metrics or outcome_metrics(), ["lifecycle"]
    )
    return means.select("*", rel_diff())
