"""Analyse a campaign that randomly assigned each customer an offer, or none, with known probability.

Assignment probabilities vary by customer, so estimates use inverse probability weighting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    struct,
    when,
)

from campaign_lift.functions.arithmetic import (
    indicator,
    to_money_total,
    zero_if_null,
    safe_divide,
    total,
)
from campaign_lift.functions.columns import alias_columns, stack_rows
from campaign_lift.functions.statistics import variance
from campaign_lift.operators.arms import (
    expand_scopes,
    summary_struct,
    with_empty_groups,
)
from campaign_lift.operators.offers import OFFER_COLUMNS
from campaign_lift.operators.panel import join_with_zero_fill
from campaign_lift.periods import Periods, Span, add_months
from campaign_lift.sources.schemas import MONEY, TEXT

METRICS = ("frequency_up", "gmv", "bought_later", "profit")


def participants(assignments: DataFrame) -> DataFrame:
    """Deduplicate assignments, keeping customers with no conflicting rows and a positive ``probability``."""
    assignment = struct("segment", *OFFER_COLUMNS, "probability")
    return (
        assignments.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(*alias_columns(listing=F.min(assignment), greatest=F.max(assignment)))
        .filter((col("listing") == col("greatest")) & (col("listing.probability") > 0))
        .select("customer_id", "listing.*")
    )


def participant_outcomes(
    assignments: DataFrame,
    orders: DataFrame,
    periods: Periods,
    follow_up_months: int = 2,
) -> DataFrame:
    """Return ``participants`` with their ``METRICS`` and campaign ``discount``, zero-filled for non-buyers.

    ``bought_later`` covers the follow-up months; ``profit`` covers both the campaign and the follow-up.
    Order rows are deduplicated, and null monetary values are treated as zero.
    """
    follow_up_end = add_months(periods.post_end, follow_up_months)
    in_campaign = periods.post.contains()
    outcomes = alias_columns(
        frequency_up=indicator(
            count_if(in_campaign) > count_if(periods.pre.contains())
        ),
        gmv=to_money_total(F.sum(when(in_campaign, col("amount")))),
        discount=to_money_total(F.sum(when(in_campaign, col("discount")))),
        bought_later=F.max(indicator(Span(periods.post_end).contains())),
        profit=to_money_total(
            F.sum(
                when(
                    Span(periods.post_start).contains(),
                    zero_if_null("margin") - zero_if_null("discount"),
                )
            )
        ),
    )
    distinct_orders = (
        orders.dropna(subset="customer_id")
        .filter(Span(periods.pre_start, follow_up_end).contains())
        .distinct()
    )
    return join_with_zero_fill(
        participants(assignments), distinct_orders.groupBy("customer_id").agg(*outcomes)
    )


def offer_effects(outcomes: DataFrame) -> DataFrame:
    """Compare each offer's weighted means with control, overall and per segment, with standard errors.

    Customers with the same probability share a weight, so one aggregation reduces them to a few
    moments per group, offer and probability. The window functions run only over those aggregates.
    """
    group_keys = ["scope", "segment", "metric"]
    moments = (
        expand_scopes(outcomes, "segment")
        .dropna(subset="probability")
        .groupBy("scope", "segment", *OFFER_COLUMNS, "probability")
        .agg(*[summary_struct(name, variances=True).alias(name) for name in METRICS])
        .select("*", stack_rows("metric", {name: {"of": name} for name in METRICS}))
    )
    weight = safe_divide(lit(1), "probability")
    size = col("of.customers")
    offer_window = Window.partitionBy(*group_keys, *OFFER_COLUMNS)
    weighted_mean = F.sum(weight * size * col("of.mean")).over(offer_window) / F.sum(
        weight * size
    ).over(offer_window)
    sum_squares = (size - 1) * zero_if_null("of.variance") + size * (
        col("of.mean") - col("centre")
    ) ** 2
    stat_columns = alias_columns(
        customers=F.sum(size),
        mean=F.max("centre"),
        variance=F.sum(weight**2 * sum_squares) / F.sum(weight * size) ** 2,
    )
    offer_stats = (
        moments.withColumn("centre", weighted_mean)
        .groupBy(*group_keys, *OFFER_COLUMNS)
        .agg(struct(*stat_columns).alias("own"))
    )
    control_stats = F.max(when(_is_control(), col("own"))).over(
        Window.partitionBy(*group_keys)
    )
    comparison = alias_columns(
        customers="own.customers",
        control_customers=zero_if_null("controls.customers"),
        test="own.mean",
        control="controls.mean",
        diff=col("own.mean") - col("controls.mean"),
        std_error=sqrt(col("own.variance") + col("controls.variance")),
    )
    offers = offer_stats.withColumn("controls", control_stats).filter(~_is_control())
    return offers.select("scope", "segment", *OFFER_COLUMNS, "metric", *comparison)


def add_held_out_scores(choices: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``heldout_gain`` and ``heldout_discount`` for each customer's chosen offer.

    Individual scores are dominated by noise, but their totals are unbiased estimates of the incremental
    GMV and discount cost of the choices. Both scores are zero for non-participants.
    """
    chosen_offers = choices.select(
        "customer_id", struct(*OFFER_COLUMNS).alias("chosen")
    )
    gain, discount = _horvitz_thompson_scores(col("chosen"))
    scores = outcomes.join(chosen_offers, "customer_id").select(
        "customer_id", *alias_columns(heldout_gain=gain, heldout_discount=discount)
    )
    return join_with_zero_fill(choices, scores)


def policy_values(
    choices: DataFrame, outcomes: DataFrame, offers: Sequence[Row], budget: float
) -> DataFrame:
    """Estimate ``gain`` and ``cost`` for the learned policy, the no-coupon policy and each blanket offer.

    Only participants in ``choices`` are included. A blanket offer that would exceed the budget is
    scaled down to the share of customers that the budget covers.
    """

    def build_policy(name: str, coupon_type: Column, coupon_value: Column) -> Column:
        return struct(
            *alias_columns(
                policy=lit(name),
                coupon_type=coupon_type.cast(TEXT),
                coupon_value=coupon_value.cast(MONEY),
            )
        )

    policies = array(
        build_policy(
            "learned", col("learned.coupon_type"), col("learned.coupon_value")
        ),
        build_policy("none", lit(None), lit(None)),
        *[build_policy("blanket", *map(lit, offer)) for offer in offers],
    )
    customers = outcomes.join(
        choices.select("customer_id", struct(*OFFER_COLUMNS).alias("learned")),
        "customer_id",
    )
    gain, cost = _horvitz_thompson_scores(col("chosen"))
    totals = (
        with_empty_groups(customers, "segment", [""])
        .withColumn("chosen", explode(policies))
        .groupBy("chosen")
        .agg(
            *alias_columns(
                gain=total(gain),
                cost=total(cost),
                std_error=sqrt(count(gain) * variance(gain)),
            )
        )
    )
    exceeds_budget = (col("chosen.policy") == "blanket") & (col("cost") > budget)
    reach = when(
        exceeds_budget, zero_if_null(safe_divide(lit(budget), "cost"))
    ).otherwise(1.0)
    scaled = {name: reach * col(name) for name in ("gain", "cost", "std_error")}
    return totals.select(
        "chosen.*", *alias_columns(budget=lit(float(budget)), reach=reach, **scaled)
    )


def _is_control() -> Column:
    return col("coupon_type").isNull() & col("coupon_value").isNull()


def _horvitz_thompson_scores(chosen_offer: Column) -> tuple[Column, Column]:
    """Return Horvitz-Thompson GMV and discount scores: positive if assigned the chosen offer, negative in control."""
    matches_assignment = (col("coupon_type") == chosen_offer["coupon_type"]) & (
        col("coupon_value") == chosen_offer["coupon_value"]
    )
    sign = indicator(matches_assignment) - indicator(
        _is_control() & chosen_offer["coupon_type"].isNotNull()
    )
    return sign * safe_divide("gmv", "probability"), sign * safe_divide(
        "discount", "probability"
    )
