"""Test campaign metrics against hand-calculated expected values."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, when

from campaign_lift.operators import (
    arms,
    balance,
    consumption,
    distributions,
    headline,
    matching,
)
from campaign_lift.operators.panel import customer_panel
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS, Dataset
from tests.shops import write_dataset
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def data(spark, folders):
    return Dataset(spark, folders["worked_example"])


@pytest.fixture(scope="module")
def panel(data):
    return data.panel(CAMPAIGN_PERIODS)


def test_panel_includes_non_buyers_and_respects_period_boundaries(panel):
    assert_same_rows(
        panel.select(
            "customer_id",
            "arm",
            "pre_orders",
            "post_orders",
            "pre_gmv",
            "post_gmv",
            "lifecycle",
        ),
        [
            (1, "test", 1, 2, 10, 50, "active"),
            (2, "test", 1, 2, 40, 40, "reactivated"),
            (3, "test", 1, 0, 50, 0, "new"),
            (4, "test", 0, 1, 0, 200, "lapsed"),
            (5, "test", 0, 0, 0, 0, "never"),
            (6, "control", 1, 1, 20, 25, "active"),
            (7, "control", 1, 2, 30, 80, "reactivated"),
            (8, "control", 1, 0, 30, 0, "new"),
            (9, "control", 0, 0, 0, 0, "never"),
        ],
    )


def test_scorecard(panel):
    assert_same_rows(
        headline.build_scorecard(panel),
        [
            ("frequency_up_pct", 60.0, 25.0, 35.0),
            ("order_growth_pct", 200 / 3, 0.0, 200 / 3),
            ("gmv_growth_pct", 190.0, 31.25, 158.75),
            ("retention_pct", 200 / 3, 200 / 3, 0.0),
        ],
    )


def test_pooled_average_order_value_differs_from_per_buyer_mean(panel):
    assert_same_rows(
        consumption.average_order_value(panel).filter("period = 'post'"),
        [
            ("test", "post", 3, 5, 290, 58.0, 245 / 3),
            ("control", "post", 2, 3, 105, 35.0, 32.5),
        ],
    )


def test_boxplot_whiskers_exclude_outliers(data, panel):
    assert_same_rows(
        distributions.study_boxplots(data.orders, panel, CAMPAIGN_PERIODS).filter(
            "period = 'post' AND measure = 'amount'"
        ),
        [
            ("test", "post", "amount", 5, 20.0, 30.0, 30.0, 10.0, 30.0, 1),
            ("control", "post", "amount", 3, 30.0, 35.0, 40.0, 25.0, 45.0, 0),
        ],
    )


def test_baseline_balance_with_varying_and_constant_covariates(panel):
    covariates = {"orders": "pre_orders", "same": lit(0.1), "apart": length("arm") / 10}
    rows = {
        row.covariate: row
        for row in balance.check_baseline_balance(panel, covariates).collect()
    }
    assert (rows["orders"].smd, rows["orders"].imbalanced) == (
        pytest.approx(-0.286039, abs=1e-6),
        True,
    )
    assert (rows["same"].smd, rows["same"].imbalanced) == (None, False)
    assert (rows["apart"].smd, rows["apart"].imbalanced) == (None, True)


def test_compare_arms_with_custom_metrics_and_groups(panel):
    segmented_df = panel.withColumn("bought", col("pre_orders") > 0)
    assert_same_rows(
        arms.compare_arms(
            segmented_df,
            {"spend over 40": (col("post_gmv") > 40).cast("int")},
            ["bought"],
        ),
        [
            (True, "spend over 40", 1 / 3, 1 / 3, 0.0, 0.0),
            (False, "spend over 40", 0.5, 0.0, 0.5, None),
        ],
    )


def test_swapping_arms_negates_differences(panel):
    swapped_df = panel.replace({"test": "control", "control": "test"}, subset="arm")
    negated_df = arms.compare_arms(swapped_df).select(
        "metric", (-col("diff")).alias("diff")
    )
    assert_same_rows(arms.compare_arms(panel).select("metric", "diff"), negated_df)


def test_frequency_lift_can_be_positive_with_equal_order_growth(spark, tmp_path):
    post_orders = {
        "test": [3] * 41 + [2] * 14 + [1] * 45,
        "control": [3] * 48 + [1] * 52,
    }
    customers = list(
        enumerate(
            (arm, count) for arm, counts in post_orders.items() for count in counts
        )
    )
    order_dates = [
        (id_, day)
        for id_, (_, count) in customers
        for day in ["2023-12-09", *["2024-01-09"] * count]
    ]
    purchases = [
        (order_id, id_, day, "20" if order_id == 1 else "10")
        for order_id, (id_, day) in enumerate(order_dates)
    ]
    data_dir = write_dataset(
        tmp_path,
        purchases=purchases,
        assignments=[(id_, arm) for id_, (arm, _) in customers],
    )
    panel = Dataset(spark, data_dir).panel(CAMPAIGN_PERIODS)
    assert_same_rows(
        headline.build_scorecard(panel, headline.GROWTH_RATES),
        [
            ("frequency_up_pct", 55.0, 48.0, 7.0),
            ("order_growth_pct", 96.0, 96.0, 0.0),
            ("gmv_growth_pct", 97.0, 96.0, 1.0),
        ],
    )
    assert headline.gmv_growth(panel).first().incremental_gmv == pytest.approx(10)


def test_matching_removes_selection_bias_towards_heavy_buyers(spark):
    test_buckets = when(col("pre_orders") >= 1, 7).otherwise(3)
    arm = when(pmod(F.hash("customer_id"), lit(10)) < test_buckets, "test").otherwise(
        "control"
    )
    biased_df = (
        Dataset(spark, get_sample_data_dir("sf0.01"))
        .panel(CAMPAIGN_PERIODS)
        .withColumn("arm", arm)
    )
    balance_df = balance.check_matched_balance(
        biased_df, matching.match_on_history(biased_df, 50), ["pre_orders"]
    )
    smd = {row.stage: abs(row.smd) for row in balance_df.collect()}
    assert smd["after"] < 0.1 < 0.3 < smd["before"]


def test_campaign_orders_do_not_affect_lifecycles_or_matched_pairs(spark, data):
    rows = [(90 + id_, id_, datetime(2024, 1, 1), Decimal(5)) for id_ in range(10)]
    campaign_orders_df = spark.createDataFrame(rows, data.orders.schema)
    panels = [
        customer_panel(orders_df, data.assignments, CAMPAIGN_PERIODS)
        for orders_df in (data.orders, data.orders.union(campaign_orders_df))
    ]
    assert_same_rows(*[matching.match_on_history(panel, 50) for panel in panels])
