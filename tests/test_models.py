"""Compare models with reference fits and evaluate predictions on held-out outcomes."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from campaign_lift import Span
from campaign_lift.models import forecasts, propensity, uplift
from campaign_lift.plans import bias, predictions
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS, Dataset
from tests.support import assert_same_rows, get_sample_data_dir, query_study_tables

HISTORY = list(propensity.HISTORY_FEATURES)


@pytest.fixture(scope="module")
def large():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(params=["sf0.1", "awkward", "lopsided", "worked_example"])
def folder(request, folders):
    return folders.get(request.param) or get_sample_data_dir(request.param)


def compute_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def fit_propensity_scores_newton(panel):
    design = np.column_stack(
        [np.ones(len(panel)), np.log1p(panel[HISTORY].to_numpy(float).clip(0))]
    )
    penalty = np.diag([0, 1, 1, 1, 1])
    coefficients = np.zeros(5)
    for _ in range(30):
        propensities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ ((panel.arm == "test") - propensities) - penalty @ coefficients
        )
        coefficients += np.linalg.solve(
            design.T * (propensities * (1 - propensities)) @ design + penalty, gradient
        )
    return propensities


def test_propensity_scores_match_newton_fit(spark, folder):
    panel = query_study_tables("FROM panel ORDER BY customer_id", folder)
    scores = bias.propensity_scores(spark, folder).orderBy("customer_id").toPandas()
    assert scores.customer_id.tolist() == panel.customer_id.tolist()
    assert scores.propensity.to_numpy() == pytest.approx(
        fit_propensity_scores_newton(panel), abs=1e-8, rel=0
    )


def test_propensity_pairs_are_within_caliper_unique_and_maximal(spark, folder):
    panel = query_study_tables("FROM panel", folder)
    panel = panel.assign(score=fit_propensity_scores_newton(panel)).set_index(
        "customer_id"
    )
    result = (
        bias.propensity_matching(spark, folder)
        .toArrow()
        .to_pandas(integer_object_nulls=True)
    )
    pairs = result.dropna()
    assert sorted(result.test_id) == sorted(panel.index[panel.arm == "test"])
    assert (
        pairs.control_id.is_unique and (panel.arm[pairs.control_id] == "control").all()
    )
    assert pairs.control_propensity.tolist() == pytest.approx(
        panel.score[pairs.control_id].tolist()
    )
    assert ((pairs.test_propensity - pairs.control_propensity).abs() <= 0.002).all()
    unmatched = panel.drop([*pairs.test_id, *pairs.control_id]).sort_values("score")
    assert not (
        (unmatched.arm != unmatched.arm.shift()) & (unmatched.score.diff() <= 0.001)
    ).any()
    for covariate in ("pre_orders", "lookback_orders") if len(pairs) >= 1000 else ():
        tests = panel[covariate][pairs.test_id]
        controls = panel[covariate][pairs.control_id]
        assert abs(tests.mean() - controls.mean()) <= 0.1 * np.sqrt(
            (tests.var() + controls.var()) / 2
        )


def test_doubly_robust_effect_matches_numpy_reference(spark, folder):
    panel = query_study_tables("FROM panel", folder)
    design = np.column_stack([np.ones(len(panel)), panel[HISTORY].to_numpy(float)])
    treated = panel.arm == "test"
    propensities = fit_propensity_scores_newton(panel).clip(0.01, 0.99)
    for metric, *actual in bias.doubly_robust_effect(spark, folder).collect():
        outcome = panel[metric].to_numpy(float)
        mu1, mu0 = (
            design @ np.linalg.lstsq(design[mask], outcome[mask])[0]
            for mask in (treated, ~treated)
        )
        aipw_scores = (
            mu1
            - mu0
            + np.where(
                treated,
                (outcome - mu1) / propensities,
                (mu0 - outcome) / (1 - propensities),
            )
        )
        naive_effect = outcome[treated].mean() - outcome[~treated].mean()
        std_error = aipw_scores.std(ddof=1) / len(panel) ** 0.5
        assert actual == pytest.approx(
            [len(panel), naive_effect, aipw_scores.mean(), std_error], rel=1e-4
        )


def test_uplift_is_calibrated_and_identifies_responders(spark, large):
    scores = (
        predictions.uplift_scores(spark, large)
        .toPandas()
        .merge(query_study_tables("FROM panel", large))
    )
    scores["own"] = scores.p_test.where(scores.arm == "test", scores.p_control)
    assert scores.bought.equals(scores.post_orders > 0)
    means = scores.groupby("arm")[["own", "bought"]].mean()
    assert means.own.to_numpy() == pytest.approx(means.bought.to_numpy(), abs=0.02)
    assert compute_auc(scores.own, scores.bought) >= 0.72
    inactive = scores[scores.pre_orders == 0]
    conversion_rates = (
        inactive.groupby([inactive.uplift > inactive.uplift.median(), "arm"])
        .bought.mean()
        .unstack()
    )
    observed_uplift = conversion_rates.test - conversion_rates.control
    assert observed_uplift[True] > observed_uplift[False] + 0.05


def test_gains_table_keeps_tied_scores_in_one_group(spark):
    rows = [("test", True, 0.9), ("control", False, 0.8), ("test", False, None)]
    rows += [
        ("test", True, 0.1),
        ("test", False, 0.1),
        *[("control", bought, 0.1) for bought in (True, *[False] * 3)],
    ]
    scores = spark.createDataFrame(
        rows, "arm string, bought boolean, uplift double"
    ).withColumns(
        {
            "p_test": lit(0.5),
            "p_control": lit(0.2),
            "propensity": expr("IF(uplift > 0.5, 1 / 2, 1 / 3)"),
        }
    )
    gains = uplift.compute_uplift_gains(scores, groups=4).drop(
        "std_error", "gained_std_error"
    )
    assert_same_rows(gains, [(1, 2, 0.85, 1.0, 2.0), (4, 6, 0.1, 0.25, 3.5)])


def test_customer_outcome_does_not_leak_into_own_uplift_score(spark, folders):
    dataset = Dataset(spark, folders["sample"])
    buyer_id = (
        dataset.panel(CAMPAIGN_PERIODS)
        .where("post_orders > 0")
        .agg(F.min("customer_id"))
        .first()[0]
    )
    is_buyer = col("customer_id") == buyer_id
    filtered_orders = dataset.orders.where(
        ~(is_buyer & CAMPAIGN_PERIODS.post.contains())
    )
    before, after = (
        uplift.predict_uplift(orders, dataset.assignments, CAMPAIGN_PERIODS)
        .where(is_buyer)
        .first()
        for orders in (dataset.orders, filtered_orders)
    )
    assert (before.bought, after.bought) == (True, False)
    assert before[3:] == pytest.approx(after[3:], abs=1e-9)


def test_churn_risk_beats_recency_baseline_and_is_calibrated(spark, large):
    risks = predictions.churn_risk(spark, large).toPandas()
    query = """
        SELECT customer_id, DATE '2024-10-01' - max(day) FILTER (month(day) BETWEEN 4 AND 9) AS days,
               max(month(day)) < 10
        FROM dated_orders WHERE year(day) = 2024 GROUP BY customer_id HAVING days IS NOT NULL
    """
    assert sorted(risks.drop(columns="risk").values.tolist()) == sorted(
        query_study_tables(query, large).values.tolist()
    )
    assert risks.risk.between(0, 1).all()
    assert compute_auc(risks.risk, risks.churned) > compute_auc(
        risks.days_since_order, risks.churned
    )
    assert risks.risk.mean() == pytest.approx(risks.churned.mean(), abs=0.1)


def test_ltv_forecast_beats_past_spend_baseline(spark, large):
    result = predictions.ltv_forecast(spark, large)
    query = """
        SELECT customer_id, coalesce(sum(amount) FILTER (day BETWEEN '2024-01-01' AND '2024-06-30'), 0),
               coalesce(sum(amount) FILTER (day BETWEEN '2024-07-01' AND '2024-12-31'), 0)
        FROM dated_orders GROUP BY customer_id HAVING min(day) < '2024-07-01'
    """
    assert_same_rows(
        result.drop("predicted_gmv"), query_study_tables(query, large).values.tolist()
    )
    spend = result.toPandas().astype(float)
    assert (spend.predicted_gmv >= 0).all()
    assert (spend.predicted_gmv - spend.actual_gmv).abs().mean() < (
        spend.past_gmv - spend.actual_gmv
    ).abs().mean()
    assert spend.predicted_gmv.sum() == pytest.approx(spend.actual_gmv.sum(), rel=0.2)


def test_daily_forecast_beats_recent_mean_baseline(spark, large):
    days = predictions.daily_order_forecast(spark, large).orderBy("day").toPandas()
    query = "SELECT count(*) AS orders FROM dated_orders WHERE day >= '2024-09-03' GROUP BY day ORDER BY day"
    counts = query_study_tables(query, large)
    assert days.actual.tolist() == counts.orders[28:].tolist()
    assert days.naive.to_numpy() == pytest.approx(counts.orders[:28].mean())
    assert (days.forecast - days.actual).abs().sum() <= 0.6 * (
        days.naive - days.actual
    ).abs().sum()


@pytest.mark.parametrize(
    ("forecast", "columns"),
    [
        (forecasts.churn_risk, ["customer_id", "risk"]),
        (forecasts.ltv_forecast, ["customer_id", "predicted_gmv"]),
        (
            lambda orders, as_of: forecasts.forecast_daily_orders(
                orders, Span.months_from(as_of, 3)
            ),
            ["day", "forecast"],
        ),
    ],
)
def test_future_orders_do_not_leak_into_forecasts(spark, forecast, columns):
    orders = Dataset(spark, get_sample_data_dir("sf0.01")).orders
    as_of = predictions.LAST_QUARTER
    past_orders = orders.where(Span(end=as_of).contains()).repartition(3)
    assert_same_rows(
        forecast(orders, as_of).select(columns),
        forecast(past_orders, as_of).select(columns),
    )


@pytest.mark.parametrize(
    ("scale", "seed"), [("sf0.1", 42), ("sf0.01", 42), ("sf0.01", 1)]
)
def test_clusters_are_compact_and_converged(spark, scale, seed):
    buyers = predictions.behaviour_clusters(
        spark, get_sample_data_dir(scale), seed=seed
    ).toPandas()
    log_features = np.log1p(buyers[["recency_days", "orders", "ticket"]].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std()
    centroids = points.groupby(buyers.cluster).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert np.mean(squared_distances.argmin(axis=1) == buyers.cluster) >= 0.99
    assert (
        squared_distances[np.arange(len(buyers)), buyers.cluster].sum()
        <= 0.45 * (points**2).to_numpy().sum()
    )


def test_daily_forecast_trains_on_full_order_history(spark):
    orders = spark.sql(
        "SELECT explode(sequence(TIMESTAMP_NTZ '2015-01-01', TIMESTAMP_NTZ '2016-12-31')) AS order_ts"
    )
    forecast = forecasts.forecast_daily_orders(
        orders, Span.months_from(predictions.LAST_QUARTER, 1)
    ).toPandas()
    assert forecast.forecast.tolist() == pytest.approx([1.0] * 31)


def test_policy_covers_every_account_and_spends_its_budget(spark):
    folder = get_sample_data_dir("sf0.01")
    policy = predictions.coupon_targeting_policy(spark, folder).toPandas()
    assert sorted(policy.customer_id) == sorted(
        query_study_tables("FROM shoppers", folder).customer_id
    )
    query = """
        SELECT DISTINCT event_id, discount
        FROM coupon_events JOIN coupons USING (coupon_id) WHERE event_type = 'redeemed'
    """
    budget = float(query_study_tables(query, folder).discount.sum()) / 2
    assert 0.98 * budget < policy.expected_discount.sum() <= budget
    assert (policy.expected_gain > 0).equals(policy.coupon_type.notna())
