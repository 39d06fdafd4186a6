"""Estimate propensity scores from purchase history and correct for selection bias."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftright,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from campaign_lift.functions.arithmetic import indicator, zero_if_null
from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.segments import ARMS, in_arm, value_for_arm
from campaign_lift.functions.statistics import mean
from campaign_lift.models.features import log_scale
from campaign_lift.models.fitting import LinearModel
from campaign_lift.operators.arms import sum_by_arm, contrast
from campaign_lift.operators.running import add_random_rank
from campaign_lift.sources.workspace import materialize

HISTORY_FEATURES = ("pre_orders", "lookback_orders", "older_orders", "pre_gmv")

_MAX_NEWTON_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-6
_RANK_TOLERANCE = 1e-13


def add_propensity_scores(panel: DataFrame) -> DataFrame:
    """Add ``propensity``: the test arm probability from a ridge logistic regression on ``HISTORY_FEATURES``.

    It is null if an arm is missing. In a properly randomised test it is nearly constant.
    """
    panel = materialize(panel)
    features = [log_scale(col(name)) for name in HISTORY_FEATURES]
    model = _fit_assignment_model(panel, features)
    return panel.withColumn(
        "propensity", model.probability(features) if model else lit(None).cast("double")
    )


def match_by_propensity(
    scored: DataFrame, width: float = 0.001, seed: int = 42
) -> DataFrame:
    """Match each test customer to an unused control with a similar ``propensity``, if one is available.

    Matched scores differ by less than twice ``width``, and no two unmatched customers of different arms
    are within ``width``. Scores are bucketed into cells of that width. Customers are matched in random
    order within their cell, and the remainder against the two adjacent cells. Match keys are derived
    from the cell counts, so customers are ranked once and joined once.
    """
    if not 1e-5 <= width <= 1:
        raise ValueError(f"the cell width must lie between 0.00001 and 1: {width}")
    cell = zero_if_null(floor(col("propensity") / width))
    customers = scored.select("customer_id", "arm", "propensity", cell.alias("cell"))
    # Matched customers share a match key (``seat``). Unmatched customers each get a unique key.
    match_keys, rank = [], col("lot_rank")
    for round_index, bucket in enumerate([*_matching_bucket_keys(), col("cell")]):
        within_quota = rank <= coalesce(get("quotas", round_index), rank)
        match_keys.append(
            when(
                within_quota,
                struct(
                    *alias_columns(meeting=lit(round_index), place=bucket, number=rank)
                ),
            )
        )
        rank -= get("quotas", round_index)
    ranked = add_random_rank(customers, ["cell", "arm"], seed)
    keyed = ranked.join(broadcast(_count_pairs_per_cell(customers)), "cell").withColumn(
        "seat", coalesce(*match_keys)
    )
    pair_columns = [
        value_for_arm(arm, source).alias(f"{arm}_{name}")
        for arm in ARMS
        for name, source in (("id", "customer_id"), ("propensity", "propensity"))
    ]
    return (
        keyed.groupBy("seat")
        .agg(*pair_columns)
        .filter(col("test_id").isNotNull())
        .drop("seat")
    )


def estimate_doubly_robust_effect(
    scored: DataFrame,
    outcomes: Sequence[str] = ("post_orders", "post_gmv"),
    clip: float = 0.01,
) -> DataFrame:
    """Estimate the average effect by augmented inverse-propensity weighting (Robins, Rotnitzky and Zhao, 1994).

    Each arm's outcome is regressed on ``HISTORY_FEATURES`` and the residuals are weighted by the inverse
    of the clipped ``propensity``. The estimate is consistent if either model is correctly specified.
    """
    regressors = [col(name).cast("double") for name in HISTORY_FEATURES]
    models = _fit_least_squares_per_arm(scored, regressors, outcomes)

    def summarize_effect(outcome: str) -> Column:
        observed = col(outcome)
        predicted_test, predicted_control = (
            (
                models[arm][outcome].predict(regressors)
                if arm in models
                else lit(None).cast("double")
            )
            for arm in ARMS
        )
        score = doubly_robust_score(observed, predicted_test, predicted_control, clip)
        return struct(
            *alias_columns(
                customers=count("*"),
                naive_diff=contrast(lambda arm: mean(when(in_arm(arm), observed)))[
                    "diff"
                ],
                effect=avg(score),
                std_error=try_divide(stddev_samp(score), sqrt(count("*"))),
            )
        )

    wide = scored.agg(
        *[summarize_effect(outcome).alias(outcome) for outcome in outcomes]
    )
    return wide.unpivot([], list(outcomes), "metric", "figures").select(
        "metric", "figures.*"
    )


def doubly_robust_score(
    observed: Column,
    predicted_test: Column,
    predicted_control: Column,
    clip: float = 0.01,
) -> Column:
    """Return a customer's predicted effect, corrected by their residual over their arm's clipped ``propensity``."""
    propensity = least(greatest("propensity", lit(clip)), lit(1 - clip))
    test_correction = (observed - predicted_test) / propensity
    control_correction = (predicted_control - observed) / (1 - propensity)
    return (
        predicted_test
        - predicted_control
        + when(in_arm("test"), test_correction).otherwise(control_correction)
    )


def _fit_assignment_model(
    panel: DataFrame, features: Sequence[Column]
) -> LinearModel | None:
    """Maximize the log-likelihood minus half the sum of squared slopes using Newton's method.

    Scores determine the matches, so they must be reproducible across runs. A few aggregations
    converge to twelve digits of precision, whereas MLlib's L-BFGS stops at about seven.
    """
    design = [lit(1.0), *features]
    penalty = np.diag([0.0, *[1.0] * len(features)])
    coefficients = np.zeros(len(design))
    for _ in range(_MAX_NEWTON_STEPS):
        scored = panel.withColumn(
            "chance", LinearModel.of(coefficients).probability(features)
        )
        probability = col("chance")
        columns = [
            *[probability * (1 - probability) * column for column in design],
            indicator(in_arm("test")) - probability,
        ]
        per_arm = _cross_products(scored, design, columns)
        if len(per_arm) < len(ARMS):
            return None
        sums = sum(per_arm.values())
        step = np.linalg.solve(
            sums[:, :-1] + penalty, sums[:, -1] - penalty @ coefficients
        )
        coefficients += step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return LinearModel.of(coefficients)
    raise ArithmeticError(
        f"the propensity model did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _matching_bucket_keys() -> list[Column]:
    """Return the bucket key for each matching round: the cell itself, then merged with each adjacent cell."""
    return [col("cell"), shiftright("cell", 1), shiftright(col("cell") + 1, 1)]


def _count_pairs_per_cell(customers: DataFrame) -> DataFrame:
    """Count the pairs formed in each cell's bucket per matching round. There are at most ``1 / width`` cells."""
    cells = sum_by_arm(customers, ["cell"], free=lit(1))
    quotas = []
    for round_index, bucket in enumerate(_matching_bucket_keys()):
        quotas.append(f"quota_{round_index}")
        num_pairs = least(
            *[F.sum(f"{arm}_free").over(Window.partitionBy(bucket)) for arm in ARMS]
        )
        unmatched_counts = {
            f"{arm}_free": greatest(col(f"{arm}_free") - col(quotas[-1]), lit(0))
            for arm in ARMS
        }
        cells = cells.withColumn(quotas[-1], num_pairs).withColumns(unmatched_counts)
    return cells.select("cell", array(*quotas).alias("quotas"))


def _cross_products(
    panel: DataFrame, left: Sequence[Column], right: Sequence[Column]
) -> dict[str, np.ndarray]:
    """Compute the cross-product matrix of the ``left`` and ``right`` columns for each arm."""
    left_columns = {f"left_{index}": column for index, column in enumerate(left)}
    right_columns = {f"right_{index}": column for index, column in enumerate(right)}
    sums = [
        expr(f"sum({left_name} * {right_name})")
        for left_name in left_columns
        for right_name in right_columns
    ]
    rows = (
        panel.select("arm", *alias_columns(**left_columns, **right_columns))
        .groupBy("arm")
        .agg(*sums)
        .collect()
    )
    return {arm: np.reshape(values, (len(left), len(right))) for arm, *values in rows}


def _fit_least_squares_per_arm(
    panel: DataFrame, regressors: Sequence[Column], outcomes: Sequence[str]
) -> dict[str, dict[str, LinearModel]]:
    """Regress every outcome in both arms from a single pass that sums cross products."""
    design = [lit(1.0), *regressors]
    columns = [*design, *[col(name).cast("double") for name in outcomes]]
    models = {}
    for arm, sums in _cross_products(panel, design, columns).items():
        solutions = _solve_min_norm(*np.hsplit(sums, [len(design)]))
        models[arm] = dict(zip(outcomes, map(LinearModel.of, solutions.T), strict=True))
    return models


def _solve_min_norm(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve the normal equations, returning the minimum-norm solution if they are rank deficient.

    The rank is computed after scaling, so that large-magnitude columns do not dominate the others.
    """
    norms = np.sqrt(np.diag(gram))
    scale = 1 / np.where(norms > 0, norms, 1)[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(scale * gram * scale.T)
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
    components = scale * eigenvectors[:, is_nonzero]
    null_space = scale * eigenvectors[:, ~is_nonzero]
    solution = components @ (components.T @ moments / eigenvalues[is_nonzero, None])
    null_basis = np.linalg.qr(null_space).Q
    return solution - null_basis @ (null_basis.T @ solution)
