"""Test that skew-resistant joins, windows and quantiles match their standard equivalents."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, spark_partition_id

from campaign_lift.functions.statistics import two_sided_p_value
from campaign_lift.operators.distributions import boxplot_stats
from campaign_lift.operators.quantiles import cut_points, quantiles, value_counts
from campaign_lift.operators.running import add_running_aggregates, add_random_rank
from campaign_lift.operators.skew import (
    SLICE_COLUMN,
    detect_hot_keys,
    salted_join,
    add_range_slices,
    add_hot_key_slices,
)
from campaign_lift.plans import coupon_use, coupon_use_sql, ingestion, ingestion_sql
from tests.support import assert_same_rows, run_sql, session_settings


@pytest.fixture(scope="module")
def facts(spark):
    rng = random.Random(3)
    keys = (
        [1] * 900
        + [2] * 300
        + [None] * 300
        + [rng.randrange(3, 400) for _ in range(1200)]
    )
    rows = [
        (row_id, key, rng.randrange(-500, 500), rng.choice([None, -3, 8]))
        for row_id, key in enumerate(keys)
    ]
    return spark.createDataFrame(rows, "row long, key long, time long, value long")


@pytest.fixture(scope="module")
def dimension(spark):
    return spark.createDataFrame(
        [(key, f"name {key}") for key in [None, *range(1, 500, 2)]],
        "key long, name string",
    )


@pytest.fixture
def many_slices(spark):
    """Prevent AQE from coalescing the range partitions of a small table into one."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "30",
    }
    with session_settings(spark, settings):
        yield


def test_detect_hot_keys_returns_only_frequent_keys(facts):
    assert {row.key for row in detect_hot_keys(facts, ["key"]).collect()} == {1, 2}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(facts, dimension, how):
    joined = salted_join(facts, dimension, ["key"], how)
    assert_same_rows(joined, facts.join(dimension, "key", how).select(joined.columns))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, facts, dimension
):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined = (
            salted_join(facts, dimension, ["key"], "left")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert joined.task.value_counts().max() < 0.25 * len(joined)
    assert (
        joined[joined.key == 1].task.nunique()
        > 4
        < joined[joined.key.isna()].task.nunique()
    )


@pytest.mark.parametrize(
    "cut",
    [
        pytest.param(
            lambda df: df.withColumn(SLICE_COLUMN, shiftright("time", 3)), id="bands"
        ),
        pytest.param(
            lambda df: add_range_slices(df, ["key", "time", "row"]), id="ranges"
        ),
        pytest.param(
            lambda df: add_hot_key_slices(df, ["key"], ["time", "row"]), id="hot keys"
        ),
    ],
)
def test_running_aggregates_match_window_functions(facts, many_slices, cut):
    df = facts.dropna(subset="key")
    aggregates = {
        "sums": {"sum": "value"},
        "maxima": {"last": "time"},
        "totals": {"all": "value"},
    }
    result = add_running_aggregates(
        cut(df), ["key"], ["time", "row"], SLICE_COLUMN, **aggregates
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("time", "row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = {
        "sum": coalesce(F.sum("value").over(preceding_window), lit(0)),
        "last": F.max("time").over(preceding_window),
        "all": F.sum("value").over(key_window),
    }
    assert_same_rows(result.drop(SLICE_COLUMN), df.withColumns(expected))


def test_hot_key_is_sliced_evenly_with_identical_timestamps(facts, many_slices):
    same_time_df = facts.where("key > 2 OR key = 1").withColumn("time", lit(0))
    sliced = add_hot_key_slices(same_time_df, ["key"], ["time", "row"]).toPandas()
    assert sliced[SLICE_COLUMN].notna().equals(sliced.key == 1)
    assert sliced[SLICE_COLUMN].value_counts(normalize=True).max() < 0.2


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ingestion.order_gaps, ingestion_sql.ORDER_GAPS),
        (ingestion.double_submitted_orders, ingestion_sql.DOUBLE_SUBMITTED_ORDERS),
        (coupon_use.order_attribution, coupon_use_sql.ORDER_ATTRIBUTION),
    ],
    ids=["gaps", "double submits", "attribution"],
)
def test_order_history_jobs_match_sql_across_slices(
    spark, folders, many_slices, job, statement
):
    assert_same_rows(
        job(spark, folders["awkward"]), run_sql(statement, folders["awkward"])
    )


def test_random_rank_depends_on_seed_not_partitioning(facts):
    customers = facts.dropna(subset="key").withColumnRenamed("row", "customer_id")
    ranked = add_random_rank(customers, ["key"], seed=1)
    assert_same_rows(
        ranked, add_random_rank(customers.repartition(5, "time"), ["key"], seed=1)
    )
    assert not ranked.exceptAll(add_random_rank(customers, ["key"], seed=2)).isEmpty()


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(-3, 3)
        | st.integers(10**6, 10**6 + 50)
        | st.integers(-(10**12), 10**12),
        min_size=1,
    )
)
def test_quantiles_match_numpy(spark, values):
    levels = {"least": 0, "p10": 0.1, "median": 0.5, "p999": 0.999, "most": 1}
    df = spark.createDataFrame(
        [(None, value) for value in [None, *values]], "group string, value long"
    )
    counts = value_counts(df, col("value").cast("double"), ["group"])
    for quantile_fn, method in ((quantiles, "linear"), (cut_points, "inverted_cdf")):
        expected = (
            np.quantile(values, list(levels.values()), method=method)
            .astype(float)
            .tolist()
        )
        assert_same_rows(
            quantile_fn(counts, ["group"], levels), [(None, len(values), *expected)]
        )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    amounts = ["-0.21", "-0.20", "0.10", "0.10", "0.20", "0.30", "0.30", "0.60", "0.61"]
    df = spark.createDataFrame(
        [(Decimal(amount),) for amount in amounts], "amount decimal(18,2)"
    )
    assert_same_rows(
        boxplot_stats(df, "amount", []), [(9, 0.1, 0.2, 0.3, -0.2, 0.6, 2)]
    )


def test_p_values_match_erfc(spark):
    scores = spark.createDataFrame(
        [(z,) for z in (0.0, -0.3, 1.0, 1.959964, 2.4999, 2.5, -4.0, 9.0, 1e9)],
        "z double",
    )
    for z, p_value in scores.select("z", two_sided_p_value("z")).collect():
        assert p_value == pytest.approx(
            math.erfc(abs(z) / math.sqrt(2)), rel=1e-12, abs=0
        )


@pytest.mark.parametrize(
    "wrong", [[(1, 0.5001)], [(2, 0.5)], [(1, None)], [(1, 0.5)] * 2, []]
)
def test_assert_same_rows_fails_on_mismatch(spark, wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(spark.sql("SELECT 1, 0.5D"), wrong)
