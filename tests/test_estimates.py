"""Test that sketch, sampling and resampling estimates stay within their stated error bounds."""

from __future__ import annotations

import itertools
from decimal import Decimal

import numpy as np
import pytest

from campaign_lift.functions.random_draws import (
    CUSTOMERS_PER_BLOCK,
    draw_poisson_weights,
    draw_permutation_labels,
)
from campaign_lift.functions.segments import ARMS
from campaign_lift.operators import resampling
from campaign_lift.operators.distributions import (
    QUARTILES,
    ORDER_VALUE_QUANTILES,
    chart_sample,
)
from campaign_lift.plans import charts, significance
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS, Dataset
from campaign_lift.sources.store import StoredTable
from tests.support import assert_same_rows, get_sample_data_dir, query_study_tables

PANEL_SCHEMA = """
    customer_id long, arm string, segment string,
    pre_orders long, post_orders long, pre_gmv decimal(28,2), post_gmv decimal(28,2)
"""


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, folders):
    return folders.get(request.param) or get_sample_data_dir(request.param)


def index_rows_by_key(df, key_cols):
    return {tuple(row[name] for name in key_cols): row for row in df.to_dict("records")}


def assert_approx_quantiles(row, values, levels):
    assert row["n"] == len(values)
    for name, level in levels.items():
        rank_tolerance = 0.001 + 1 / len(values)
        low, high = np.quantile(
            values, [max(level - rank_tolerance, 0), min(level + rank_tolerance, 1)]
        )
        assert low - 1e-6 <= row[name] <= high + 1e-6


def test_monthly_quantiles(spark, folder):
    query = """
        SELECT 'order' AS grain, arm, month, list(amount::DOUBLE) AS tickets FROM arm_orders GROUP BY ALL
        UNION ALL
        SELECT 'customer', arm, month, list(ticket)
        FROM (SELECT customer_id, arm, month, avg(amount) AS ticket FROM arm_orders GROUP BY ALL) GROUP BY ALL
    """
    key_cols = ["grain", "arm", "month"]
    exact = index_rows_by_key(query_study_tables(query, folder), key_cols)
    estimated = index_rows_by_key(
        charts.approx_ticket_quantiles(spark, folder).toPandas(), key_cols
    )
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        assert_approx_quantiles(row, exact[group]["tickets"], ORDER_VALUE_QUANTILES)


def test_approx_boxplots_have_exact_whiskers(spark, folder):
    query = "SELECT arm, segment, year(day) AS year, list(amount::DOUBLE) AS amounts FROM arm_orders GROUP BY ALL"
    key_cols = ["arm", "segment", "year"]
    exact = index_rows_by_key(query_study_tables(query, folder), key_cols)
    estimated = index_rows_by_key(
        charts.approx_boxplot_stats(spark, folder).toPandas(), key_cols
    )
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        amounts = exact[group]["amounts"]
        fence_offset = 1.5 * (row["q3"] - row["q1"]) + 1e-6
        assert_approx_quantiles(row, amounts, QUARTILES)
        inliers = amounts[
            (amounts >= row["q1"] - fence_offset)
            & (amounts <= row["q3"] + fence_offset)
        ]
        stats = [
            float(row[name])
            for name in ("min_amount", "max_amount", "whisker_low", "whisker_high")
        ]
        assert stats == pytest.approx(
            [amounts.min(), amounts.max(), inliers.min(), inliers.max()]
        )
        assert row["outliers"] == amounts.size - inliers.size


def test_buyers_estimated_from_stored_daily_sketches(spark, folder, tmp_path):
    query = """
        SELECT arm, grain, date_trunc(grain, day)::DATE AS bucket,
               count(*) AS orders, count(DISTINCT customer_id) AS buyers
        FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM arm_orders) GROUP BY ALL
    """
    key_cols = ["arm", "grain", "bucket"]
    exact = index_rows_by_key(query_study_tables(query, folder), key_cols)
    estimated = index_rows_by_key(
        charts.approx_distinct_buyers(spark, folder, tmp_path).toPandas(), key_cols
    )
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        assert row["orders"] == exact[group]["orders"]
        assert row["buyers"] == pytest.approx(exact[group]["buyers"], rel=0.05, abs=2)
    sketches = StoredTable(spark, f"{tmp_path}/buyer_sketches").read()
    assert sketches.count() == sum(grain == "day" for _, grain, _ in exact)


def test_chart_sample_is_representative_and_independent_of_row_order(spark, folder):
    sample = charts.chart_sample(spark, folder)
    assert_same_rows(
        sample,
        chart_sample(Dataset(spark, folder).panel(CAMPAIGN_PERIODS).repartition(3)),
    )
    sample_groups = sample.toPandas().groupby(["arm", "period"])
    for group, buyers in query_study_tables(
        "SELECT *, gmv / orders AS ticket FROM buyers", folder
    ).groupby(["arm", "period"]):
        rows = sample_groups.get_group(group)
        assert rows.customer_id.nunique() == len(rows) == min(200, len(buyers))
        assert rows.weight.sum() == pytest.approx(len(buyers))
        assert rows.ticket.tolist() == pytest.approx(
            buyers.set_index("customer_id").ticket[rows.customer_id].tolist()
        )
        for value in rows.ticket + 1e-9:
            assert (rows.ticket <= value).mean() == pytest.approx(
                (buyers.ticket <= value).mean(), abs=0.18
            )


def compute_weighted_differences(panel, weights):
    columns = ["frequency_up", "pre_orders", "post_orders", "pre_gmv", "post_gmv"]
    arm_metrics = []
    for arm in ("test", "control"):
        arm_weights = weights[:, (panel.arm == arm).to_numpy()]
        frequency_up, pre_orders, post_orders, pre_gmv, post_gmv = (
            arm_weights @ panel[panel.arm == arm][columns].to_numpy(float)
        ).T
        arm_metrics.append(
            np.array(
                [
                    frequency_up / arm_weights.sum(axis=1),
                    post_orders / pre_orders,
                    post_gmv / pre_gmv,
                    pre_gmv,
                ]
            )
        )
    frequency, orders, gmv, _ = 100 * (arm_metrics[0] - arm_metrics[1])
    differences = {
        "frequency_gap_pp": frequency,
        "order_growth_gap_pp": orders,
        "gmv_growth_gap_pp": gmv,
    }
    return differences | {"incremental_gmv": gmv / 100 * arm_metrics[0][3]}


def test_bootstrap_weights_are_poisson_and_independent():
    weights = draw_poisson_weights(np.arange(-1000, 1000), 1001)
    assert np.bincount(weights.ravel())[:4] / weights.size == pytest.approx(
        np.exp(-1) / [1, 1, 2, 6], abs=0.002
    )
    for axis in (0, 1):
        assert weights.sum(axis=axis).var() == pytest.approx(
            weights.shape[axis], rel=0.15
        )


def test_bootstrap_intervals_match_reference_percentiles_and_are_deterministic(spark):
    data_dir = get_sample_data_dir("sf0.01")
    panel = query_study_tables("FROM panel ORDER BY customer_id", data_dir)
    exact = compute_weighted_differences(panel, np.ones((1, len(panel))))
    replicates = compute_weighted_differences(
        panel, np.random.default_rng(0).poisson(1, (10_000, len(panel))).astype(float)
    )
    intervals = significance.bootstrap_intervals(spark, data_dir).collect()
    assert {row.metric for row in intervals} == set(exact)
    for metric, estimate, low, high in intervals:
        assert estimate == pytest.approx(exact[metric][0], rel=1e-9)
        assert 0.005 < np.mean(replicates[metric] < low) < 0.045
        assert 0.955 < np.mean(replicates[metric] < high) < 0.995
    reordered = Dataset(spark, data_dir).panel(CAMPAIGN_PERIODS).orderBy("pre_gmv")
    assert sorted(resampling.bootstrap_intervals(reordered).collect()) == sorted(
        intervals
    )


def compute_permutation_p_value(values, is_test, permuted_labels):
    def compute_abs_mean_diff(labels):
        return np.abs(
            labels @ values / is_test.sum() - ~labels @ values / (~is_test).sum()
        )

    return np.mean(
        compute_abs_mean_diff(permuted_labels) >= compute_abs_mean_diff(is_test) - 1e-9
    )


def test_small_segment_p_values_match_exact_permutation_test(spark):
    changes_by_segment = {
        None: [3, 1, 1, 0, 0, -1, 1],
        "pair": [1, 0],
        "flat": [0, 0, 0, 0],
        "clear": [9, 8, 7, 1, 0, 0],
        "solo": [1],
    }
    rows = [
        (
            10 * segment_index + i,
            ARMS[i >= len(values) // 2],
            segment,
            1,
            1 + value,
            Decimal(0),
            Decimal(value) / 10,
        )
        for segment_index, (segment, values) in enumerate(changes_by_segment.items())
        for i, value in enumerate(values)
    ]
    results = resampling.permutation_test(
        spark.createDataFrame(rows, PANEL_SCHEMA)
    ).collect()
    assert len(results) == 8
    for row in results:
        values = np.array(changes_by_segment[row.segment])
        is_test = np.arange(len(values)) < len(values) // 2
        assert (row.test_customers, row.control_customers) == (
            is_test.sum(),
            (~is_test).sum(),
        )
        all_permutations = np.array(list(set(itertools.permutations(is_test))))
        assert row.p_value == pytest.approx(
            compute_permutation_p_value(values, is_test, all_permutations), abs=0.04
        )


def test_multi_block_segment_p_values_match_numpy(spark):
    data_dir = get_sample_data_dir("sf0.01")
    panel = query_study_tables("FROM panel ORDER BY customer_id", data_dir).fillna(
        {"segment": "?"}
    )
    assert panel.segment.value_counts().max() > CUSTOMERS_PER_BLOCK
    for row in significance.permutation_test(spark, data_dir).fillna("?").collect():
        segment = panel[panel.segment == row.segment]
        values = segment[row.metric].to_numpy(float)
        is_test = (segment.arm == "test").to_numpy()
        permuted_labels = np.random.default_rng(0).permuted(
            np.tile(is_test, (10_000, 1)), axis=1
        )
        assert row.diff == pytest.approx(
            values[is_test].mean() - values[~is_test].mean()
        )
        assert row.p_value == pytest.approx(
            compute_permutation_p_value(values, is_test, permuted_labels), abs=0.04
        )


def test_permutation_labels_preserve_arm_sizes_and_are_uniform_across_blocks():
    size, num_test = 4 * CUSTOMERS_PER_BLOCK + 7, 700
    labels = np.vstack(
        [draw_permutation_labels(1, size, num_test, block, 3000) for block in range(5)]
    )
    assert labels.shape == (size, 3000) and (labels.sum(axis=0) == num_test).all()
    assert labels.mean(axis=1) == pytest.approx(num_test / size, abs=0.05)
    test_fraction = num_test / size
    hypergeometric_variance = (
        1000 * test_fraction * (1 - test_fraction) * (size - 1000) / (size - 1)
    )
    assert labels[:1000].sum(axis=0).var() == pytest.approx(
        hypergeometric_variance, rel=0.1
    )


def test_permutation_labels_support_groups_over_a_billion_customers():
    assert draw_permutation_labels(
        1, 5 * 10**9, 3 * 10**9, 12_345, 500
    ).mean() == pytest.approx(0.6, abs=0.01)
