"""Headline campaign metrics: frequency, orders, GMV, average order value and retention.

Growth is a ratio of totals, not a mean of ratios, and is not adjusted for the length of a period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from campaign_lift.functions.arithmetic import growth_pct, to_money_total, safe_divide
from campaign_lift.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    stack_rows,
)
from campaign_lift.functions.segments import ARMS
from campaign_lift.operators.arms import (
    sum_by_arm,
    contrast,
    expand_lifecycle_scopes,
    with_empty_groups,
)
from campaign_lift.operators.quantiles import quantiles, value_counts

POPULATIONS = ("assigned", "pre_buyers")
GROWTH_RATES = ("frequency_up_pct", "order_growth_pct", "gmv_growth_pct")
HEADLINE_RATES = (*GROWTH_RATES, "retention_pct")


def headline_count_columns() -> dict[str, Column]:
    """Return the per-row expressions that are summed over the panel to compute the headline rates."""
    return {
        "customers": lit(1),
        "up": expr("int(post_orders > pre_orders)"),
        "buyers": expr("int(pre_orders > 0)"),
        "retained": expr("int(pre_orders > 0 AND post_orders > 0)"),
        "pre_orders": col("pre_orders"),
        "post_orders": col("post_orders"),
        "pre_gmv": col("pre_gmv"),
        "post_gmv": col("post_gmv"),
    }


def headline_rate(rate: str, arm: str | None = None) -> Column:
    """Compute one of ``HEADLINE_RATES`` from summed ``headline_count_columns``, optionally prefixed with ``arm``."""
    prefix = f"{arm}_" if arm else ""
    match rate:
        case "frequency_up_pct":
            return 100 * safe_divide(f"{prefix}up", f"{prefix}customers")
        case "order_growth_pct":
            return growth_pct(f"{prefix}pre_orders", f"{prefix}post_orders")
        case "gmv_growth_pct":
            return growth_pct(f"{prefix}pre_gmv", f"{prefix}post_gmv")
        case "retention_pct":
            return 100 * safe_divide(f"{prefix}retained", f"{prefix}buyers")
    raise ValueError(f"unknown rate {rate!r}; choose from {', '.join(HEADLINE_RATES)}")


def headline_gap_columns() -> dict[str, Column]:
    """Return test minus control for each growth rate, in percentage points, from per-arm totals."""
    names = ("frequency_gap_pp", "order_growth_gap_pp", "gmv_growth_gap_pp")
    return {
        name: _rate_contrast(rate)["diff"]
        for name, rate in zip(names, GROWTH_RATES, strict=True)
    }


def incremental_gmv(
    test_pre: ColumnOrName,
    test_post: ColumnOrName,
    control_pre: ColumnOrName,
    control_post: ColumnOrName,
) -> Column:
    """Return the test arm's actual GMV minus its expected GMV at the control arm's growth rate."""
    expected = as_column(test_pre).cast("double") * safe_divide(
        control_post, control_pre
    )
    return as_column(test_post).cast("double") - expected


def build_scorecard(
    panel: DataFrame, rates: Sequence[str] = HEADLINE_RATES, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per headline rate, with both arms' values and their difference."""
    totals = sum_by_arm(panel, by, **headline_count_columns())
    return totals.select(
        *by, stack_rows("metric", {rate: _rate_contrast(rate) for rate in rates})
    )


def findings(panel: DataFrame) -> DataFrame:
    """Compute all headline metrics, overall and per lifecycle, from a panel with lifecycle labels.

    ``mean_pre_orders`` shows whether the arms already differed before the campaign.
    """
    scoped = expand_lifecycle_scopes(panel)
    aov_counts = value_counts(
        scoped, safe_divide("post_gmv", "post_orders"), ["scope", "arm"]
    )
    medians = (
        quantiles(aov_counts, ["scope", "arm"], {"median": 0.5})
        .groupBy("scope")
        .pivot("arm", ARMS)
        .max("median")
    )
    totals = sum_by_arm(
        with_empty_groups(scoped, "scope", ["all"]),
        ["scope"],
        **headline_count_columns(),
    )
    rows = {
        "customers": contrast(lambda arm: col(f"{arm}_customers").cast("double")),
        **{rate: _rate_contrast(rate) for rate in HEADLINE_RATES},
        "median_ticket": contrast(col),
        "mean_pre_orders": contrast(
            lambda arm: safe_divide(f"{arm}_pre_orders", f"{arm}_customers")
        ),
    }
    return totals.join(medians, "scope", "left").select(
        "scope", stack_rows("metric", rows)
    )


def frequency_lift(
    panel: DataFrame, by: Sequence[str] = (), populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Return each arm's share of customers whose order count increased, and the lift in percentage points.

    The 'assigned' population includes all customers; 'pre_buyers' only those who ordered in the baseline.
    """
    if unknown := sorted(set(populations) - set(POPULATIONS)):
        raise ValueError(
            f"unknown population {', '.join(unknown)}; choose from {', '.join(POPULATIONS)}"
        )
    members = panel.withColumn("population", explode(lit(list(populations)))).filter(
        (col("population") == "assigned") | (col("pre_orders") > 0)
    )
    if not by:
        members = with_empty_groups(members, "population", populations)
    return _compare_arm_shares(
        members, [*by, "population"], whole="customers", part="up", gap="lift_pp"
    )


def retention_rate(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each arm's share of baseline buyers who ordered again during the campaign."""
    return _compare_arm_shares(panel, by, whole="buyers", part="retained", gap="gap_pp")


def order_growth(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each arm's pre and post order counts and growth, and the difference in percentage points."""
    return sum_by_arm(panel, by, pre="pre_orders", post="post_orders").select(
        *by, *_PERIOD_TOTALS, *_growth_columns()
    )


def gmv_growth(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like ``order_growth`` for GMV, with the ``incremental_gmv`` attributed to the campaign."""
    incremental = when(col("test_customers") > 0, incremental_gmv(*_PERIOD_TOTALS))
    return sum_by_arm(
        panel, by, customers=lit(1), pre="pre_gmv", post="post_gmv"
    ).select(
        *by,
        *[to_money_total(name).alias(name) for name in _PERIOD_TOTALS],
        *_growth_columns(),
        incremental.alias("incremental_gmv"),
    )


_PERIOD_TOTALS = ("test_pre", "test_post", "control_pre", "control_post")


def _rate_contrast(rate: str) -> dict[str, Column]:
    return contrast(lambda arm: headline_rate(rate, arm))


def _growth_columns() -> list[Column]:
    test, control = (growth_pct(f"{arm}_pre", f"{arm}_post") for arm in ARMS)
    return alias_columns(
        test_growth_pct=test, control_growth_pct=control, gap_pp=test - control
    )


def _compare_arm_shares(
    panel: DataFrame, by: Sequence[str], whole: str, part: str, gap: str
) -> DataFrame:
    counts = headline_count_columns()
    test, control = (safe_divide(f"{arm}_{part}", f"{arm}_{whole}") for arm in ARMS)
    totals = sum_by_arm(panel, by, **{whole: counts[whole], part: counts[part]})
    return totals.withColumns(
        {"test_share": test, "control_share": control, gap: 100 * (test - control)}
    )
