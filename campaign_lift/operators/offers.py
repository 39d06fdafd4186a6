"""Measure the lift and discount cost of each offer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    row_number,
    struct,
    when,
)

from campaign_lift.functions.arithmetic import to_money_total, zero_if_null, safe_divide
from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.segments import in_arm, value_for_arm
from campaign_lift.functions.statistics import mean
from campaign_lift.operators.arms import Metrics, contrast, compare_weighted_means
from campaign_lift.operators.coupons import events_of_type
from campaign_lift.operators.headline import incremental_gmv
from campaign_lift.operators.panel import outcome_metrics, join_with_zero_fill
from campaign_lift.periods import Span

OFFER_COLUMNS = ("coupon_type", "coupon_value")


def variant_effects(panel: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Rank offers within each segment by GMV difference-in-differences against the segment's controls."""
    outcomes = outcome_metrics()
    variants = panel.groupBy(*by, "arm", *_test_arm_offer_columns()).agg(
        *alias_columns(
            customers=count("*"),
            orders=mean(outcomes["order_change"]),
            gmv=mean(outcomes["gmv_change"]),
        )
    )
    # Window partitions are small: each segment is already aggregated to one row per offer.
    segment_window = Window.partitionBy(*by)

    def get_control_value(name: str) -> Column:
        return value_for_arm("control", name).over(segment_window)

    effects = variants.withColumns(
        {
            "control_customers": zero_if_null(get_control_value("customers")),
            "order_effect": col("orders") - get_control_value("orders"),
            "gmv_effect": col("gmv") - get_control_value("gmv"),
        }
    )
    rank_window = segment_window.orderBy(
        F.round("gmv_effect", 6).desc_nulls_last(), *map(asc_nulls_last, OFFER_COLUMNS)
    )
    position = row_number().over(rank_window).alias("position")
    return effects.filter(in_arm("test")).select(
        *by,
        *OFFER_COLUMNS,
        "customers",
        "control_customers",
        "order_effect",
        "gmv_effect",
        position,
    )


def collect_distinct_offers(assignments: DataFrame) -> list[Row]:
    """Collect the test arm's distinct offers with no null fields. A campaign has only a few."""
    return sorted(
        assignments.filter(in_arm("test"))
        .select(*OFFER_COLUMNS)
        .dropna()
        .distinct()
        .collect()
    )


def discounts_by_owner(coupons: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate ``redemptions`` and ``discount_cost`` by coupon owner, regardless of who redeemed."""
    return (
        events_of_type(events, "redeemed", "coupon_id", "discount")
        .groupBy("coupon_id")
        .agg(*alias_columns(redemptions=count("*"), discount_cost=F.sum("discount")))
        .join(coupons.select("coupon_id", "customer_id"), "coupon_id")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                redemptions=F.sum("redemptions"),
                discount_cost=to_money_total(F.sum("discount_cost")),
            )
        )
    )


def coupon_payback(
    panel: DataFrame, coupons: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare each assigned offer's incremental GMV, net of control arm growth, with its discount cost."""
    offers = (
        join_with_zero_fill(panel, discounts_by_owner(coupons, events))
        .filter(in_arm("test"))
        .groupBy(*OFFER_COLUMNS)
        .agg(
            count("*").alias("customers"),
            *[
                F.sum(name).alias(name)
                for name in ("redemptions", "discount_cost", "pre_gmv", "post_gmv")
            ],
        )
    )
    control_totals = panel.filter(in_arm("control")).agg(
        struct(*alias_columns(pre=F.sum("pre_gmv"), post=F.sum("post_gmv")))
    )
    gmv_lift = incremental_gmv("pre_gmv", "post_gmv", "control.pre", "control.post")
    return offers.withColumn("control", control_totals.scalar()).select(
        *OFFER_COLUMNS,
        "customers",
        "redemptions",
        *alias_columns(
            discount_cost=to_money_total("discount_cost"),
            incremental_gmv=gmv_lift,
            net_gmv=gmv_lift - col("discount_cost"),
            payback=safe_divide(gmv_lift, "discount_cost"),
        ),
    )


def redeemer_effect(
    panel: DataFrame, events: DataFrame, span: Span, metrics: Metrics | None = None
) -> DataFrame:
    """Estimate the effect on compliers: customers who redeemed within ``span`` because of their assignment.

    Redeemers self-select, so comparing them with non-redeemers would be biased. The Wald estimator
    instead divides the intent-to-treat effect by the difference in uptake between the arms.
    """
    redemptions = events_of_type(
        events.filter(span.contains("event_ts")), "redeemed", "customer_id"
    )
    redeemers = (
        redemptions.select("customer_id").distinct().withColumn("redeemed", lit(1))
    )
    means = compare_weighted_means(
        join_with_zero_fill(panel, redeemers), metrics, lit(1), redeemers="redeemed"
    )
    uptake = contrast(lambda arm: safe_divide(f"{arm}_redeemers", f"{arm}_weight"))
    return means.select(
        "metric",
        *alias_columns(
            test_uptake=uptake["test"],
            control_uptake=uptake["control"],
            assigned_effect="diff",
            redeemer_effect=safe_divide("diff", uptake["diff"]),
        ),
    )


def _test_arm_offer_columns() -> list[Column]:
    """Return the offer columns, set to null for controls so that they form a single group."""
    return [when(in_arm("test"), col(name)).alias(name) for name in OFFER_COLUMNS]
