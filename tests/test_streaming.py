"""Test incremental updates to streaming tables, restarting the query as new files arrive."""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, year

from campaign_lift.catalog import JOBS
from campaign_lift.maintenance.ledger import Ledger
from campaign_lift.operators.skew import HOT_KEY_ROWS_CONF
from campaign_lift.plans import live, live_sql
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS
from campaign_lift.sources.provenance import InputsChangedError
from campaign_lift.sources.schemas import ARRIVING_PURCHASES, COUPON_EVENTS
from campaign_lift.sources.store import KeyedTable, StoredTable
from campaign_lift.streaming.batches import collect_hot_customers_and_days
from campaign_lift.streaming.orders import DailyArmTotals, FrequencyLift, LabelledOrders
from campaign_lift.streaming.reactivations import Reactivations
from campaign_lift.streaming.redemptions import RedemptionOrders, union_streams
from campaign_lift.streaming.runner import run_available_now, read_stream, start
from tests.shops import write_table
from tests.support import assert_same_rows, run_sql, session_settings


class LandingZone:
    """Test helper that simulates files arriving in streaming source directories."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.output = str(root / "output")
        self._numbers = itertools.count()

    def deliver(self, table, *rows):
        write_table(
            self.root / table.name / f"{next(self._numbers)}.parquet", table.name, rows
        )
        return read_stream(
            self.spark, str(self.root / table.name), table, files_per_batch=1
        )

    def purchases(self, *rows):
        return self.deliver(ARRIVING_PURCHASES, *rows)

    def rows_read(self, stream, job):
        """Process all available data and return the input row count. Rows are counted once per scan."""
        query = start(stream, job, f"{self.output}/checkpoint")
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    def stop_at(self, target, method_name, stream, job):
        """Run a job with a failure injected into the given method, leaving its batch partially processed."""
        with patch.object(target, method_name, side_effect=OSError("stopped")):
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_available_now(stream, job, self.output)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture
def assignments(spark):
    return spark.createDataFrame(
        [(1, "test"), (2, "test")], "customer_id long, arm string"
    )


@pytest.fixture
def last_append_plan(capsys):
    """Yield a function returning the plan of the last StoredTable append, with auto-broadcast and AQE disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }

    def explain():
        appended_df = append_spy.call_args.args[1]
        with session_settings(appended_df.sparkSession, settings):
            appended_df.explain()
        return capsys.readouterr().out

    with patch.object(
        StoredTable, "append", autospec=True, side_effect=StoredTable.append
    ) as append_spy:
        yield explain


# When the stored orders are small enough to broadcast, Spark scans the batch for each of the ledger's two joins.
@pytest.mark.parametrize(("broadcast_limit", "passes"), [("-1", 2), ("10MB", 3)])
def test_labelling_deduplicates_each_batch_once(
    landing, assignments, last_append_plan, broadcast_limit, passes
):
    job = LabelledOrders(landing.output, assignments, CAMPAIGN_PERIODS)
    orders = [(id_, 1 if id_ < 40 else 3, "2024-01-05", "5") for id_ in range(42)]
    run_available_now(landing.purchases(orders[0]), job, landing.output)
    with session_settings(
        landing.spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert landing.rows_read(landing.purchases(*orders), job) == passes * len(
            orders
        )
    assert last_append_plan().count("LeftAnti") == 1
    assert_same_rows(
        job.result().groupBy("arm", "period").count(),
        [("test", "post", 40), (None, "post", 2)],
    )


def test_collects_hot_customers_and_days_of_complete_orders(spark, tmp_path):
    hot_orders = [(id_, 1, "1970-01-03", "5") for id_ in range(40)]
    other_orders = [(40, 2, "1969-12-31 23:59", "5")] * 40 + [
        (41, None, "1970-02-01", "5")
    ]
    write_table(tmp_path / "purchases.parquet", "purchases", hot_orders + other_orders)
    hot_customers_df, days = collect_hot_customers_and_days(
        spark.read.parquet(str(tmp_path))
    )
    assert [row.customer_id for row in hot_customers_df.collect()] == [1]
    assert sorted(days) == [-1, 2]


# With the higher threshold, no rows from these batches are sampled for hot key estimation.
@pytest.mark.parametrize("hot_key_rows", ["25", "1000000000"])
def test_labelling_handles_empty_batches_nulls_and_duplicates(
    spark, landing, assignments, hot_key_rows
):
    order = (10, 1, "2024-01-05", "5")
    orders_with_nulls = [
        (*order[:index], None, *order[index + 1 :]) for index in range(len(order))
    ]
    with session_settings(spark, {HOT_KEY_ROWS_CONF: hot_key_rows}):
        job = LabelledOrders(landing.output, assignments, CAMPAIGN_PERIODS)
        for rows in (
            [],
            [order, order, *orders_with_nulls],
            [order, (10, 9, "2023-12-05", "5")],
        ):
            result_df = run_available_now(landing.purchases(*rows), job, landing.output)
    assert_same_rows(
        result_df.select("order_id", "arm", "period"),
        [(10, "test", "post"), (10, None, "pre")],
    )


def test_late_baseline_order_reverts_frequency_increase(landing, assignments):
    def run_batch(*rows):
        return run_available_now(
            landing.purchases(*rows),
            FrequencyLift(landing.output, assignments, CAMPAIGN_PERIODS),
            landing.output,
        )

    assert_same_rows(run_batch((10, 1, "2024-01-05", "5")), [("test", 2, 1, 1, 0, 0.5)])
    assert_same_rows(
        run_batch((10, 1, "2024-01-05", "5"), (11, 1, "2023-12-05", "5")),
        [("test", 2, 0, 2, 0, 0.0)],
    )


def test_daily_totals_quarantine_late_rows_and_count_distinct_buyers(
    landing, assignments
):
    for rows in (
        [
            (10, 1, "2024-01-05", "5", "2024-01-08"),
            (11, 2, "2024-06-01", "1", "2024-06-01"),
        ],
        [
            (12, 1, "2024-01-05", "7", "2024-01-05"),
            (13, 2, "2024-01-05", "9", "2024-01-08 00:00:00.000001"),
        ],
    ):
        job = DailyArmTotals(landing.output, assignments)
        totals_df = run_available_now(landing.purchases(*rows), job, landing.output)
    assert_same_rows(
        totals_df,
        [("test", date(2024, 1, 5), 2, 1, 12), ("test", date(2024, 6, 1), 1, 1, 1)],
    )
    assert_same_rows(job.late_rows.read().select("order_id"), [(13,)])


def test_daily_totals_scan_batch_twice_and_reuse_buyer_exchange(
    landing, assignments, last_append_plan
):
    timestamp = "2024-01-05"
    job = DailyArmTotals(landing.output, assignments)
    run_available_now(
        landing.purchases((10, 1, timestamp, "5", timestamp)), job, landing.output
    )
    orders = [(11, 1, timestamp, "7", timestamp), (12, 2, timestamp, "1", timestamp)]
    assert landing.rows_read(landing.purchases(*orders), job) == 2 * len(orders)
    assert "ReusedExchange" in last_append_plan()
    assert_same_rows(job.result(), [("test", date(2024, 1, 5), 3, 2, 13)])


def test_daily_totals_handle_dirty_data_and_mid_batch_failure(landing, assignments):
    timestamp = "2024-01-05"
    job = DailyArmTotals(landing.output, assignments)
    order = (10, 1, timestamp, "5", timestamp)
    late_duplicate = (10, 1, timestamp, "5", "2024-02-01")
    orders_with_nulls = [
        (*order[:index], None, *order[index + 1 :]) for index in range(len(order))
    ]
    for rows in ([], [order, order, *orders_with_nulls]):
        run_available_now(landing.purchases(*rows), job, landing.output)
    stream = landing.purchases(
        order, late_duplicate, (10, 1, timestamp, "6", timestamp)
    )
    landing.stop_at(Ledger, "add", stream, job)

    totals_df = run_available_now(
        stream, DailyArmTotals(landing.output, assignments), landing.output
    )
    assert_same_rows(totals_df, [("test", date(2024, 1, 5), 2, 1, 11)])
    assert_same_rows(job.late_rows.read().select("order_id"), [(10,)])


def test_late_orders_update_then_retract_reactivation(spark, landing):
    def run_batch(*rows):
        return run_available_now(
            landing.purchases(*rows),
            Reactivations(spark, landing.output),
            landing.output,
        )

    reactivation_ts = datetime(2024, 4, 1)
    assert_same_rows(
        run_batch((1, 7, "2024-01-01", "5"), (9, 7, reactivation_ts, "5")),
        [(7, reactivation_ts, datetime(2024, 1, 1), 9)],
    )
    assert_same_rows(
        run_batch((2, 7, "2024-02-01", "5"), (8, 7, reactivation_ts, "5")),
        [(7, reactivation_ts, datetime(2024, 2, 1), 8)],
    )
    assert_same_rows(run_batch((3, 7, "2024-02-01 00:00:01", "5")), [])


def test_redemption_matches_regardless_of_arrival_order(spark, landing):
    def run_batch(event, order):
        stream = union_streams(
            landing.deliver(COUPON_EVENTS, event), landing.purchases(order)
        )
        return run_available_now(
            stream, RedemptionOrders(spark, landing.output), landing.output
        ).select("event_id", "matched")

    first_df = run_batch(
        (1, 5, 7, "redeemed", "2024-01-05 23:50", 100),
        (200, 7, "2024-01-01 23:59", "5"),
    )
    assert_same_rows(first_df, [(1, False)])
    second_df = run_batch(
        (2, 6, 7, "redeemed", "2024-01-02 00:14", 200),
        (100, 7, "2024-01-06 00:05", "5"),
    )
    assert_same_rows(second_df, [(1, True), (2, True)])


def test_redemptions_scan_batch_twice_and_prune_orders_before_join(spark, landing):
    def deliver(events, orders):
        return union_streams(
            landing.deliver(COUPON_EVENTS, *events), landing.purchases(*orders)
        )

    job = RedemptionOrders(spark, landing.output)
    run_available_now(
        deliver([(1, 5, 7, "redeemed", "2024-01-05 23:50", 100)], []),
        job,
        landing.output,
    )
    events = [(2, 6, 7, "redeemed", "2024-01-05", 200)]
    orders = [(100, 7, "2024-01-06 00:05", "5"), (300, 7, "2024-01-20", "5")]
    with patch.object(job, "_matches", wraps=job._matches) as matches_spy:
        assert landing.rows_read(deliver(events, orders), job) == 2 * len(
            events + orders
        )
    assert {
        order.order_id
        for call in matches_spy.call_args_list
        for order in call.args[1].collect()
    } == {100}
    assert_same_rows(
        job.result().select("event_id", "matched"), [(1, True), (2, False)]
    )


def test_redemptions_handle_dirty_data_and_mid_batch_failure(spark, landing):
    timestamp = "2024-01-05 12:00"
    orders = [
        (100, 7, timestamp, "5"),
        (100, 7, timestamp, "5"),
        (None, 7, timestamp, "5"),
        (200, None, timestamp, "5"),
        (200, 7, None),
    ]
    events = [
        (1, 5, 7, "redeemed", timestamp, 100),
        (2, 5, 7, "redeemed", timestamp),
        (3, 5, None, "redeemed", timestamp, 200),
    ]
    job = RedemptionOrders(spark, landing.output)

    stream = union_streams(
        landing.deliver(COUPON_EVENTS, (4, 5, 7, "Redeemed", timestamp, 100)),
        landing.purchases(*orders),
    )
    assert_same_rows(run_available_now(stream, job, landing.output), [])
    landing.deliver(COUPON_EVENTS, *events, *events)
    run_available_now(stream, job, landing.output)
    landing.deliver(COUPON_EVENTS, *events)
    landing.purchases(*orders, (100, 7, timestamp, "6"))
    landing.stop_at(KeyedTable, "upsert", stream, job)

    result_df = run_available_now(
        stream, RedemptionOrders(spark, landing.output), landing.output
    )
    expected = [(1, True, 5), (1, True, 6), (2, False, None), (3, False, None)]
    assert_same_rows(result_df.select("event_id", "matched", "amount"), expected)


def test_job_runs_with_processing_time_trigger(spark, landing):
    job = Reactivations(spark, landing.output)
    query = start(
        landing.purchases((1, 7, "2023-01-01", "5")),
        job,
        f"{landing.output}/checkpoint",
        "1 second",
    )
    try:
        landing.purchases((2, 7, "2024-01-01", "5"))
        query.processAllAvailable()
        assert job.result().count() == 1
    finally:
        query.stop()


@pytest.mark.parametrize(("partitions", "batches"), [([], 1), (["year"], 2)])
def test_result_is_independent_of_batching_and_arrival_order(
    spark, folders, tmp_path, partitions, batches
):
    purchases_df = spark.read.parquet(
        f"{folders['awkward']}/purchases.parquet"
    ).withColumn("year", year("order_ts"))
    purchases_df.write.parquet(
        str(tmp_path / "purchases.parquet"), partitionBy=partitions
    )
    result_df = live.stream_reactivations(spark, str(tmp_path), batches=batches)
    assert_same_rows(
        result_df, run_sql(live_sql.STREAM_REACTIVATIONS, folders["awkward"])
    )


STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.mark.parametrize("files", [1, 2, 3])
def test_restart_ingests_new_and_rewritten_files(spark, tmp_path, files):
    orders = [
        (id_, 1 + id_ % 2, timestamp, "5", timestamp)
        for id_, timestamp in enumerate(["2023-09-01", "2023-12-05"] * 2)
    ]
    new_orders = [
        (id_, 1, timestamp, "7", timestamp)
        for id_, timestamp in [(8, "2024-01-05"), (9, "2024-01-05 12:00")]
    ]
    event = (1, 5, 1, "redeemed", "2024-01-05", 8, "1", "2024-01-05")
    other_tables = {
        "assignments": [(1, "test"), (2, "control")],
        "coupon_events": [event],
    }
    data_dir = tmp_path / "data"
    for name, rows in other_tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    paths = [
        data_dir / "purchases.parquet" / f"{index}.parquet"
        for index in range(files + 1)
    ]
    for index in range(files):
        write_table(paths[index], "purchases", orders[index::files])

    def run_all_jobs():
        with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
            return list(
                pool.map(
                    lambda job: JOBS[job](
                        spark, str(data_dir), tmp_path / job, batches=1
                    ),
                    STREAMING_JOBS,
                )
            )

    run_all_jobs()
    write_table(paths[0], "purchases", [*orders[::files], new_orders[0]])
    write_table(paths[-1], "purchases", new_orders[1:])
    for job, result_df in zip(STREAMING_JOBS, run_all_jobs(), strict=True):
        assert_same_rows(
            result_df, run_sql(getattr(live_sql, job.upper()), str(data_dir))
        )


def test_restart_rejects_changed_assignments_or_settings(spark, landing, assignments):
    DailyArmTotals(f"{landing.output}/daily", assignments)
    with pytest.raises(InputsChangedError, match="assignments"):
        DailyArmTotals(f"{landing.output}/daily", assignments.filter("customer_id = 1"))
    Reactivations(spark, f"{landing.output}/returns")
    with pytest.raises(InputsChangedError, match="silent_days"):
        Reactivations(spark, f"{landing.output}/returns", silent_days=30)


def test_small_batch_prunes_state_partitions_for_other_days(landing, assignments):
    def run_batch(*rows):
        return run_available_now(
            landing.purchases(*rows),
            DailyArmTotals(landing.output, assignments),
            landing.output,
        )

    run_batch((1, 1, "2022-03-01", "5", "2022-03-01"))
    # Corrupt the existing ledger files so that the job fails if it reads any of them.
    old_files = list(Path(landing.output).glob("*/*/first_day=*/*.parquet"))
    assert len(old_files) == 2
    for file in old_files:
        file.write_bytes(b"spoilt")
    totals_df = run_batch((2, 1, "2024-01-05", "7", "2024-01-05"))
    assert_same_rows(
        totals_df,
        [("test", date(2022, 3, 1), 1, 1, 5), ("test", date(2024, 1, 5), 1, 1, 7)],
    )


def test_ledger_compaction_preserves_rows_and_batch_ids(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), ["id"], "day", compact_after=2)
    for batch_id in range(4):
        ledger.add(
            spark.range(batch_id + 1).withColumn("day", lit(date(2024, 1, 1))), batch_id
        )
    assert sorted(row.id for row in ledger.read().collect()) == [0, 1, 2, 3]
    assert len(ledger.read().inputFiles()) == 2
    assert [row.id for row in ledger.added_by(2).collect()] == [2]
