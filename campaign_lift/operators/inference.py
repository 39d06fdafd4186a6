"""Statistical inference for campaign effects: standard errors, variance reduction and hypothesis tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    covar_samp,
    grouping,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from campaign_lift.functions.arithmetic import (
    growth_pct,
    log_scale_bucket,
    zero_if_null,
    safe_divide,
    rounded_avg_order_value,
    total,
)
from campaign_lift.functions.columns import alias_columns, stack_rows
from campaign_lift.functions.segments import ARMS, in_arm
from campaign_lift.functions.statistics import (
    Z_95,
    mean,
    residual_variance,
    two_sided_p_value,
    variance,
)
from campaign_lift.operators.arms import (
    Metrics,
    sum_by_arm,
    contrast,
    proportion_diff_std_error,
    summarize_by_arm,
    std_error,
    summary_struct,
    with_empty_groups,
)
from campaign_lift.operators.panel import (
    COMPARED_PERIODS,
    buyers_by_period,
    outcome_metrics,
)
from campaign_lift.operators.quantiles import cut_points, value_counts
from campaign_lift.operators.running import add_running_aggregates
from campaign_lift.sources.workspace import materialize

# The 5% critical value of the two-sample Kolmogorov-Smirnov test, before scaling by sample size.
KS_CRITICAL = 1.358


def effect_significance(panel: DataFrame, metrics: Metrics | None = None) -> DataFrame:
    """Return each metric's difference between arms with its standard error and 95% confidence interval.

    ``post_ticket`` is always included. It is a ratio of totals and the unit of assignment is the
    customer, not the order, so its variance is estimated with the delta method.
    """
    summaries = {
        name: summary_struct(value, variances=True)
        for name, value in (metrics or outcome_metrics()).items()
    }
    summaries["post_ticket"] = _ratio_summary("post_gmv", "post_orders")
    ci_low, ci_high = (col("diff") + sign * Z_95 * std_error() for sign in (-1, 1))
    return summarize_by_arm(panel, summaries, variances=True).select(
        "metric",
        "diff",
        *alias_columns(
            std_error=std_error(),
            ci_low=ci_low,
            ci_high=ci_high,
            significant=(ci_low > 0) | (ci_high < 0),
        ),
    )


def variance_reduced_effect(
    customers: DataFrame, metrics: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return each outcome's difference between arms before and after covariate adjustment.

    ``metrics`` maps a name to an outcome column and a pre-campaign covariate. This is
    the CUPED estimator (Deng, Xu, Kohavi and Walker, 2013), computed in one pass from moments.
    """
    wide = customers.agg(
        *[
            _raw_and_adjusted_stats(*columns).alias(name)
            for name, columns in metrics.items()
        ]
    )
    return wide.unpivot([], list(metrics), "metric", "figures").select(
        "metric", "figures.*"
    )


def winsorized_gmv_effect(
    panel: DataFrame, permilles: Sequence[int] = (950, 990, 999, 1000)
) -> DataFrame:
    """Compute GMV growth per arm after capping each buyer's per-period spend at several quantiles.

    A difference that disappears after capping is driven by a few high-spend outliers.
    """
    buyer_gmv = materialize(buyers_by_period(panel, ["arm"]).drop("orders"))
    levels = {f"cap_{permille}": permille / 1000 for permille in permilles}
    caps = cut_points(value_counts(buyer_gmv, "gmv", []), [], levels).first()
    cap_type = buyer_gmv.schema["gmv"].dataType

    def summarize_cap(cap_name: str) -> Column:
        cap = lit(caps[cap_name] if caps else None).cast(cap_type)

        def sum_capped_gmv(arm: str, period: str) -> Column:
            return total(
                when(in_arm(arm) & (col("period") == period), least("gmv", cap))
            )

        test, control = (
            growth_pct(sum_capped_gmv(arm, "pre"), sum_capped_gmv(arm, "post"))
            for arm in ARMS
        )
        capped_count = count_if(col("gmv") > cap)
        return struct(
            *alias_columns(
                cap=cap,
                capped=capped_count,
                test_growth_pct=test,
                control_growth_pct=control,
                gap_pp=test - control,
            )
        )

    wide = buyer_gmv.agg(*[summarize_cap(name).alias(name) for name in levels])
    rows = {permille: {"figures": f"cap_{permille}"} for permille in permilles}
    return wide.select(stack_rows("cap_permille", rows)).select(
        "cap_permille", "figures.*"
    )


def ticket_distribution_test(panel: DataFrame) -> DataFrame:
    """Compare the arms' distributions of per-buyer average order value (AOV) in each period.

    ``ks_distance`` is the Kolmogorov-Smirnov statistic, ``area_distance`` the Wasserstein distance
    and ``superiority`` the probability that a test AOV exceeds a control AOV. All three are computed
    from cumulative counts over the distinct values, which avoids a cross join of buyers.
    """
    buyer_aov = buyers_by_period(panel, ["arm"]).withColumn(
        "ticket", rounded_avg_order_value("gmv", "orders")
    )
    cumulative_counts = add_running_aggregates(
        sum_by_arm(buyer_aov, ["period", "ticket"], here=lit(1)).withColumn(
            "band", log_scale_bucket("ticket")
        ),
        ["period"],
        ["ticket"],
        "band",
        sums={f"{arm}_below": f"{arm}_here" for arm in ARMS},
        maxima={"previous": "ticket"},
        totals={f"{arm}_all": f"{arm}_here" for arm in ARMS},
    )
    # Between the previous and current value, each empirical CDF equals the share of buyers below the current value.
    cdf_diff = F.abs(
        safe_divide("test_below", "test_all")
        - safe_divide("control_below", "control_all")
    )
    control_percentile_rank = safe_divide(
        col("control_below") + col("control_here") / 2, "control_all"
    )
    distances = (
        with_empty_groups(cumulative_counts, "period", COMPARED_PERIODS)
        .groupBy("period")
        .agg(
            *[total(f"{arm}_here").alias(f"{arm}_buyers") for arm in ARMS],
            *alias_columns(
                ks_distance=F.max(cdf_diff),
                area_distance=F.sum(
                    cdf_diff * (col("ticket") - coalesce("previous", "ticket"))
                ),
                superiority=F.sum(
                    safe_divide("test_here", "test_all") * control_percentile_rank
                ),
            ),
        )
    )
    scale = sqrt(
        safe_divide(lit(1), "test_buyers") + safe_divide(lit(1), "control_buyers")
    )
    return distances.withColumn("differs", col("ks_distance") > KS_CRITICAL * scale)


def subgroup_effects(
    panel: DataFrame,
    dimensions: Sequence[str],
    false_discovery_rate: float = 0.05,
    min_arm_size: int = 30,
) -> DataFrame:
    """Compute frequency lift for every combination of ``dimensions``, controlling the false discovery rate.

    Groups with at least ``min_arm_size`` customers in each arm are tested together using the
    Benjamini-Hochberg (1995) procedure. For smaller groups ``discovery`` is null.
    """
    counts = sum_by_arm(
        panel, dimensions, customers=lit(1), up=outcome_metrics()["frequency_up"]
    )
    grouping_label = concat_ws(
        "+", *[when(grouping(name) == 0, name) for name in dimensions]
    )
    groups = counts.cube(*dimensions).agg(
        when(grouping_label == "", "all").otherwise(grouping_label).alias("grouped_by"),
        *[F.sum(name).alias(name) for name in counts.columns if name not in dimensions],
    )
    shares = contrast(lambda arm: safe_divide(f"{arm}_up", f"{arm}_customers"))
    effect_cols = alias_columns(
        diff=shares["diff"],
        z=safe_divide(shares["diff"], proportion_diff_std_error(shares)),
    )
    effects = materialize(
        groups.select(
            "grouped_by",
            *dimensions,
            "test_customers",
            "control_customers",
            *effect_cols,
        )
    )
    is_testable = col("z").isNotNull() & (
        least("test_customers", "control_customers") >= min_arm_size
    )
    z_threshold = _fdr_z_threshold(effects.filter(is_testable), false_discovery_rate)
    is_significant = coalesce(F.abs("z") >= z_threshold.scalar(), lit(False))
    return effects.withColumn("discovery", when(is_testable, is_significant))


def _raw_and_adjusted_stats(outcome: str, covariate: str) -> Column:
    theta = zero_if_null(
        safe_divide(covar_samp(outcome, covariate), variance(covariate))
    )
    y, x = (
        {arm: when(in_arm(arm), col(name)) for arm in ARMS}
        for name in (outcome, covariate)
    )
    raw_variances = {arm: variance(y[arm]) for arm in ARMS}
    adjusted_variances = {
        arm: residual_variance(
            raw_variances[arm], variance(x[arm]), covar_samp(y[arm], x[arm]), theta
        )
        for arm in ARMS
    }
    raw_diff, covariate_diff = (
        mean(values["test"]) - mean(values["control"]) for values in (y, x)
    )

    def compute_std_error(variances: Mapping[str, Column]) -> Column:
        return sqrt(sum(safe_divide(variances[arm], count(y[arm])) for arm in ARMS))

    stats = alias_columns(
        theta=theta,
        raw_diff=raw_diff,
        raw_se=compute_std_error(raw_variances),
        adjusted_diff=raw_diff - theta * covariate_diff,
        adjusted_se=compute_std_error(adjusted_variances),
    )
    return struct(*stats)


def _ratio_summary(numerator: str, denominator: str) -> Column:
    ratio = safe_divide(F.sum(numerator), F.sum(denominator))
    residual_var = residual_variance(
        variance(numerator),
        variance(denominator),
        covar_samp(numerator, denominator),
        ratio,
    )
    ratio_var = safe_divide(residual_var, mean(denominator) * mean(denominator))
    return struct(*alias_columns(customers=count("*"), mean=ratio, variance=ratio_var))


def _fdr_z_threshold(tests: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the smallest absolute ``z`` whose p-value is at most its Benjamini-Hochberg critical value."""
    abs_z_scores = tests.select(
        *alias_columns(strength=F.abs("z"), band=log_scale_bucket(F.abs("z")))
    )
    ranked = add_running_aggregates(
        abs_z_scores,
        [],
        ["strength"],
        "band",
        sums={"weaker": lit(1)},
        totals={"tests": lit(1)},
    )
    critical_value = (
        false_discovery_rate * (col("tests") - col("weaker")) / col("tests")
    )
    return ranked.filter(two_sided_p_value("strength") <= critical_value).agg(
        F.min("strength")
    )
