"""Model the uplift in each customer's purchase probability from receiving a coupon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    sqrt,
    var_samp,
    when,
    xxhash64,
)

from campaign_lift.functions.arithmetic import indicator, zero_if_null
from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.segments import ARMS, in_arm
from campaign_lift.models.features import (
    category_indicators,
    history_features,
    purchase_histories,
)
from campaign_lift.models.fitting import fit_logistic, interacted
from campaign_lift.models.propensity import doubly_robust_score
from campaign_lift.operators.arms import arm_sizes
from campaign_lift.operators.quantiles import cut_points, value_counts
from campaign_lift.periods import Periods
from campaign_lift.sources.workspace import materialize

_ARM_CODES = {"test": 0.25, "control": -0.25}
"""Small codes need large coefficients, so the ridge penalty shrinks the noisy effect terms more than the rest."""


def predict_uplift(
    orders: DataFrame,
    assignments: DataFrame,
    periods: Periods,
    num_folds: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Predict each customer's purchase probability during the campaign with and without a coupon.

    A single logistic model uses segment, purchase history and their interactions with the arm. It is
    cross-fitted: customers are scored by a model trained on the other folds, so the scores can be
    evaluated on the same campaign. Predictions are null if an arm is missing.
    """
    customers = materialize(
        assignments.select("customer_id", "arm", "segment")
        .join(
            purchase_histories(orders, {"campaign": periods.post}),
            "customer_id",
            "left",
        )
        .withColumn("bought", zero_if_null("next_orders") > 0)
        .withColumn("fold", pmod(xxhash64("customer_id", lit(seed)), lit(num_folds)))
    )
    covariates = [*history_features(), *category_indicators(customers, "segment")]
    arm_code = when(in_arm("test"), _ARM_CODES["test"]).otherwise(_ARM_CODES["control"])
    features = interacted(covariates, [arm_code])
    probabilities = dict.fromkeys(ARMS, lit(None).cast("double"))
    if arm_sizes(customers).count() == len(ARMS):
        for fold in range(num_folds):
            held_out = col("fold") == fold
            model = fit_logistic(customers.filter(~held_out), features, col("bought"))
            for arm in ARMS:
                probability = (
                    model.given([_ARM_CODES[arm]]).probability(covariates)
                    if model
                    else lit(0.5)
                )
                probabilities[arm] = when(held_out, probability).otherwise(
                    probabilities[arm]
                )
    scored = customers.select(
        "customer_id",
        "arm",
        "bought",
        *[probabilities[arm].alias(f"p_{arm}") for arm in ARMS],
    )
    return scored.withColumn("uplift", col("p_test") - col("p_control"))


def compute_uplift_gains(scores: DataFrame, groups: int = 10) -> DataFrame:
    """Build a cumulative gains table for ``predict_uplift`` scores, from highest to lowest uplift.

    Customers are split into roughly equal groups by exact quantiles; tied scores share a group. For each
    ``position``, ``buyers_gained`` is the incremental buyers from targeting it and all higher-ranked groups.

    Selection bias also affects the arms within each group. The observed uplift is therefore
    the mean doubly robust score, which requires a ``propensity`` on each row.
    """
    scores = scores.filter(col("uplift").isNotNull())
    quantiles = {f"cut_{index}": round(index / groups, 6) for index in range(1, groups)}
    cuts = (
        cut_points(value_counts(scores, "uplift", []), [], quantiles).drop("n").first()
        or ()
    )
    position = sum([indicator(col("uplift") <= cut) for cut in cuts], lit(1))
    score = doubly_robust_score(
        indicator(col("bought")), col("p_test"), col("p_control")
    )
    group_stats = scores.groupBy(position.alias("position")).agg(
        *alias_columns(
            customers=count("*"),
            predicted_uplift=avg("uplift"),
            observed_uplift=avg(score),
            std_error=sqrt(var_samp(score) / count("*")),
        )
    )
    # An unpartitioned window is safe because there are at most ``groups`` rows.
    cumulative_window = Window.orderBy("position")
    customers = col("customers")
    return group_stats.withColumns(
        {
            "buyers_gained": F.sum(customers * col("observed_uplift")).over(
                cumulative_window
            ),
            "gained_std_error": sqrt(
                F.sum((customers * col("std_error")) ** 2).over(cumulative_window)
            ),
        }
    )
