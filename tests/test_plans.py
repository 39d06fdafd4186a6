"""Check the physical plan properties that determine whether jobs scale to large inputs."""

from __future__ import annotations

import re

import pytest

from campaign_lift.catalog import JOBS
from campaign_lift.operators.cleaning import load_assignments
from campaign_lift.operators.robustness import window_backtest
from campaign_lift.plans import comparisons, ingestion
from tests import shops
from tests.support import assert_same_rows, session_settings

UNSCALABLE_NODES = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's formatted plan, with automatic broadcast joins disabled."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def extract_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\), [A-Z]", plan)
    ]


def test_frequency_lift_pushes_down_date_filter_and_prunes_columns(
    spark, folders, plan_of
):
    plan = plan_of(comparisons.frequency_lift(spark, folders["sample"]))
    assert plan.count("purchases.parquet") == 1
    assert "GreaterThanOrEqual(order_ts,2023-12-01" in plan
    assert (
        "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_ts:timestamp_ntz,amount:decimal(18,2)>"
        in plan
    )
    assert len(extract_shuffle_keys(plan)) == 4


def test_lifecycle_segments_do_not_shuffle_full_history_by_order_id(
    spark, folders, plan_of
):
    plan = plan_of(comparisons.lifecycle_segments(spark, folders["sample"]))
    assert plan.count("purchases.parquet") == 2
    assert sum("order_id" in keys for keys in extract_shuffle_keys(plan)) == 1


@pytest.mark.parametrize(
    "job",
    [
        "attach_arms",
        "order_gaps",
        "double_submitted_orders",
        "order_attribution",
        "comparison_series",
        "rolling_active_buyers",
        "weekly_event_study",
        "match_on_history",
        "ticket_distribution_test",
        "coupon_payback",
    ],
)
def test_jobs_use_equi_joins_and_broadcast_only_hot_keys(spark, folders, plan_of, job):
    plan = plan_of(JOBS[job](spark, folders["sample"]))
    assert not UNSCALABLE_NODES.search(plan)
    broadcast_inputs = re.findall(r"- BroadcastExchange \(\d+\)\n\W+(\w+)", plan)
    assert set(broadcast_inputs) <= {"TakeOrderedAndProject"}


def test_backtest_broadcasts_windows_instead_of_shuffling_by_month(
    spark, folders, plan_of
):
    plan = plan_of(JOBS["window_backtest"](spark, folders["sample"]))
    assert not UNSCALABLE_NODES.search(plan)
    assert len(re.findall(r"- BroadcastExchange", plan)) == 2
    assert ["month"] not in extract_shuffle_keys(plan)


@pytest.mark.parametrize(
    ("customers", "windows", "tasks"),
    [(100, 2, 8), (100_000, 50, 10), (200_000, 100, 40)],
)
def test_backtest_partition_count_scales_with_customers_and_windows(
    spark, plan_of, customers, windows, tasks
):
    assignments = spark.range(customers).selectExpr(
        "id AS customer_id", "if(id % 2 = 0, 'test', 'control') AS arm"
    )
    # Ten customers per arm order once before the campaign; those in the test arm also order twice during it.
    orders = spark.range(20).selectExpr(
        "id AS customer_id", "explode(if(id % 2 = 0, array(2, 3, 3), array(2))) AS m"
    )
    orders = orders.selectExpr(
        "customer_id",
        "make_timestamp_ntz(2024, m, 9, 0, 0, 0) AS order_ts",
        "5.00 AS amount",
    )
    bounds = enumerate(("lookback_start", "pre_start", "post_start", "post_end"), 1)
    window_definitions = spark.range(windows).selectExpr(
        "id AS window_id",
        *[
            f"make_timestamp_ntz(2024, {month}, 1, 0, 0, 0) AS {name}"
            for month, name in bounds
        ],
    )
    backtest = window_backtest(
        orders, load_assignments(assignments), window_definitions
    )
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id#.*, (\d+)\), REPARTITION_BY_NUM",
        plan_of(backtest),
    )
    assert partition_counts == [str(tasks)] * 3
    assert_same_rows(
        backtest,
        [
            (window, True, 2000 / customers, 200.0, 200.0, 0.0)
            for window in range(windows)
        ],
    )


def test_backtest_salts_skewed_customer_keys(spark, folders, plan_of):
    assert ["customer_id", "piece", "salt"] in extract_shuffle_keys(
        plan_of(JOBS["window_backtest"](spark, folders["awkward"]))
    )


def test_chart_sample_applies_limit_before_shuffle(spark, folders, plan_of):
    assert re.search(
        r"row_number\(\), 200, Partial",
        plan_of(JOBS["chart_sample"](spark, folders["sample"])),
    )


def test_order_gaps_does_not_explode_rows_without_skew(spark, folders, plan_of):
    assert "Generate" not in plan_of(JOBS["order_gaps"](spark, folders["sample"]))


def test_jobs_read_stored_clean_tables_without_cleaning_again(
    spark, folders, tmp_path, plan_of
):
    folder = shops.write_dataset(tmp_path, **shops.awkward())
    ingestion.load_purchases(spark, folder, folder)
    ingestion.load_assignments(spark, folder, folder)
    plan = plan_of(comparisons.frequency_lift(spark, folder))
    assert "GreaterThanOrEqual(order_day,2023-12-01)" in plan
    assert not any("order_id" in keys for keys in extract_shuffle_keys(plan))
    for job in ("customer_panel", "tag_periods", "attach_arms", "restated_scorecard"):
        assert_same_rows(JOBS[job](spark, folder), JOBS[job](spark, folders["awkward"]))
