"""Test idempotency and failure recovery for stored tables and the jobs that maintain them."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from campaign_lift.catalog import JOBS
from campaign_lift.maintenance.feed_import import FeedImporter
from campaign_lift.maintenance.lifecycle_history import LifecycleHistory
from campaign_lift.maintenance.merged_orders import MergedOrders
from campaign_lift.operators.cleaning import load_purchases
from campaign_lift.operators.lifecycle import build_lifecycle_intervals
from campaign_lift.periods import Periods, Span, add_months
from campaign_lift.plans import incremental_sql, ingestion_sql, live_sql, study
from campaign_lift.plans.dataset import Dataset
from campaign_lift.sources.provenance import InputsChangedError
from campaign_lift.sources.schemas import (
    ARRIVING_PURCHASES,
    ORDER_CHANGES,
    ORDER_COLUMNS,
    ORDER_FEED,
)
from campaign_lift.sources.store import KeyedTable, StoredTable
from campaign_lift.sources.workspace import (
    CHECKPOINT_DIR_CONF,
    materialize,
    get_checkpoint_dir,
)
from tests.shops import TABLE_SCHEMAS, awkward, write_dataset
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a function that makes the n-th subsequent write fail after writing its files but before committing."""
    original_write = DataFrameWriter.parquet

    def inject_failure(write_number: int) -> None:
        countdown = iter(range(write_number, 0, -1))

        def write_then_maybe_fail(writer, path):
            original_write(writer, path)
            if next(countdown, None) == 1:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(DataFrameWriter, "parquet", write_then_maybe_fail)

    return inject_failure


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key long, value string")


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, stop_at_write):
    table = StoredTable(spark, str(tmp_path))
    table.replace(pairs(spark, (1, "old")))
    stop_at_write(1)
    with pytest.raises(InterruptedError):
        table.replace(pairs(spark, (1, "lost")))
    assert_same_rows(table.read(), [(1, "old")])
    for _ in range(2):
        table.append(pairs(spark, (2, "more")), batch=7)
    assert_same_rows(
        StoredTable(spark, str(tmp_path)).read(), [(1, "old"), (2, "more")]
    )


@pytest.mark.parametrize("compact_after", [2, 8])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after)
    table.upsert(pairs(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")), batch=0)
    table.upsert(pairs(spark, (1, "e"), (4, "f"), (4, "g")), batch=1)
    table.upsert(pairs(spark, (3, "h")), batch=2, clear=spark.range(2, 5).toDF("key"))
    table.upsert(pairs(spark, (2, "i")), batch=3)
    table.upsert(pairs(spark, (1, "replayed")), batch=1)
    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert_same_rows(reopened.read(), [(1, "e"), (2, "i"), (3, "h")])
    assert_same_rows(reopened.read_batch(2), [(3, "h")])
    with pytest.raises(ValueError, match="KeyedTable"):
        StoredTable(spark, str(tmp_path)).read()


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_CONF) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("job", "statement", "stops"),
    [
        ("import_order_feed", ingestion_sql.IMPORT_ORDER_FEED, [2]),
        ("merge_order_changes", incremental_sql.MERGE_ORDER_CHANGES, [3]),
        (
            "incremental_panel_refresh",
            incremental_sql.INCREMENTAL_PANEL_REFRESH,
            [5, 2],
        ),
        ("lifecycle_history", incremental_sql.LIFECYCLE_HISTORY, [2]),
        ("stream_labelled_orders", live_sql.STREAM_LABELLED_ORDERS, [4]),
        ("stream_daily_arm_totals", live_sql.STREAM_DAILY_ARM_TOTALS, [7, 3]),
        ("stream_frequency_lift", live_sql.STREAM_FREQUENCY_LIFT, [7, 2]),
        ("stream_reactivations", live_sql.STREAM_REACTIVATIONS, [5, 2]),
        ("stream_redemption_orders", live_sql.STREAM_REDEMPTION_ORDERS, [8, 2, 2]),
    ],
    ids=lambda value: value if value in list(JOBS) else "",
)
def test_job_resumes_after_failures_and_is_idempotent(
    spark, folders, tmp_path, stop_at_write, job, statement, stops
):
    for write_number in stops:
        stop_at_write(write_number)
        with pytest.raises(
            (InterruptedError, PySparkException), match="stopped by the test"
        ):
            JOBS[job](spark, folders["awkward"], tmp_path)
    for _ in range(2):
        assert_same_rows(
            JOBS[job](spark, folders["awkward"], tmp_path),
            run_sql(statement, folders["awkward"]),
        )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        ("merge_order_changes", "order_changes", incremental_sql.MERGE_ORDER_CHANGES),
        (
            "incremental_panel_refresh",
            "purchases",
            incremental_sql.INCREMENTAL_PANEL_REFRESH,
        ),
    ],
    ids=["changes", "panel"],
)
def test_rerun_ingests_newly_arrived_records(spark, tmp_path, job, table, statement):
    tables = awkward()
    received_ts_index = list(TABLE_SCHEMAS[table]).index("received_ts")
    initial_tables = tables | {
        table: [
            row
            for row in tables[table]
            if row[received_ts_index] < datetime(2024, 2, 10)
        ]
    }
    for run_index, snapshot in enumerate((initial_tables, tables)):
        folder = write_dataset(tmp_path / str(run_index), **snapshot)
        assert_same_rows(
            JOBS[job](spark, folder, tmp_path / "output"), run_sql(statement, folder)
        )


def test_study_rerun_overwrites_all_output_tables(
    spark, folders, tmp_path, stop_at_write
):
    stop_at_write(5)
    with pytest.raises(InterruptedError):
        study.campaign_impact_study(spark, folders["awkward"], tmp_path)
    study.campaign_impact_study(spark, folders["worked_example"], tmp_path)
    row_counts = {
        folder.name: StoredTable(spark, str(folder)).read().count()
        for folder in tmp_path.iterdir()
    }
    assert row_counts == {
        "panel": 9,
        "boxplots": 16,
        "series": 2 * (62 + 10 + 2),
        "balance": 7,
        "findings": 6 * 7,
    }


def test_feed_import_handles_overlapping_batches(spark, folders, tmp_path):
    feed = Dataset(spark, folders["awkward"]).table(ORDER_FEED)
    importer = FeedImporter(spark, str(tmp_path))
    importer.add(feed.filter("line_id > 50"))
    importer.add(feed)
    statuses = importer.statuses()
    assert_same_rows(
        statuses, run_sql(ingestion_sql.IMPORT_ORDER_FEED, folders["awkward"])
    )
    assert_same_rows(
        importer.orders.read(),
        statuses.filter("status = 'accepted'").select(*ORDER_COLUMNS),
    )
    rejected_lines = statuses.filter("order_id IS NULL").select(
        "line_id", col("status").alias("defect")
    )
    assert_same_rows(importer.quarantine.read(), feed.join(rejected_lines, "line_id"))


def test_late_arriving_older_change_does_not_undo_delete(spark, tmp_path):
    changes = [
        (1, 5, "delete", None, None, None, "2024-01-03"),
        (2, 5, "upsert", 1, "2024-01-01", "99", "2024-01-02"),
        (3, 5, "upsert", 1, "2024-01-01", "11", "2024-01-03"),
    ]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, purchases=[(5, 1, "2024-01-01", "10")], order_changes=changes
        ),
    )
    merged = MergedOrders(spark, str(tmp_path / "merged"))
    merged.start_from(dataset.orders)
    amounts = []
    for batch in (1, 2, 3):
        merged.merge(
            dataset.table(ORDER_CHANGES).filter(col("change_id") == batch), batch
        )
        amounts.append([row.amount for row in merged.read().collect()])
    assert amounts == [[], [], [11]]


def test_lifecycle_history_advanced_monthly_matches_full_rebuild(
    spark, folders, tmp_path
):
    orders = Dataset(spark, folders["awkward"]).orders
    history = LifecycleHistory(spark, str(tmp_path))
    history.build(orders, datetime(2023, 10, 1))
    history.advance_to(orders, datetime(2024, 2, 1))
    assert_same_rows(
        history.read(), build_lifecycle_intervals(orders, datetime(2024, 3, 1))
    )


def test_lifecycle_history_updated_by_arrival_time_matches_full_rebuild(
    spark, folders, tmp_path
):
    purchases = Dataset(spark, folders["awkward"]).table(ARRIVING_PURCHASES)
    history = LifecycleHistory(spark, str(tmp_path))
    for month in (datetime(2023, 11, 1), datetime(2023, 12, 1), datetime(2024, 1, 1)):
        received = purchases.filter(
            Span(end=add_months(month, 1)).contains("received_ts")
        )
        history.update(received, month)
        assert_same_rows(
            history.read(),
            build_lifecycle_intervals(load_purchases(received), add_months(month, 1)),
        )
    assert len(list(tmp_path.glob("*-full-*"))) == 1

    corrected = received.filter("customer_id <> 3")
    history.update(corrected, month)
    assert_same_rows(
        history.read(),
        build_lifecycle_intervals(load_purchases(corrected), add_months(month, 1)),
    )
    with pytest.raises(InputsChangedError, match="2024-01"):
        history.update(corrected, datetime(2023, 12, 1))


def test_rerun_ingests_new_customers_and_orders(spark, tmp_path):
    tables = awkward()
    initial_tables = tables | {
        "assignments": tables["assignments"][::2],
        "purchases": tables["purchases"][::2],
    }
    before, after = (
        write_dataset(tmp_path / name, **snapshot)
        for name, snapshot in [("before", initial_tables), ("after", tables)]
    )
    for job in ("incremental_panel_refresh", "merge_order_changes"):
        JOBS[job](spark, before, tmp_path / job)
        # Ignore last_batch: adding a duplicate to an earlier batch does not change which batch counted the order.
        result = JOBS[job](spark, after, tmp_path / job).drop("last_batch")
        assert_same_rows(
            result,
            run_sql(getattr(incremental_sql, job.upper()), after).select(
                result.columns
            ),
        )


def test_rerun_rejects_modified_records_and_changed_periods(spark, tmp_path):
    def write_single_order_dataset(amount):
        change = (1, 5, "upsert", 1, "2024-01-01", amount, "2024-01-02", "2024-01-02")
        order = (5, 1, "2024-01-01", amount, "2024-01-01")
        return write_dataset(
            tmp_path / amount,
            purchases=[order],
            order_changes=[change],
            assignments=[(1, "test")],
        )

    for job in ("incremental_panel_refresh", "merge_order_changes"):
        JOBS[job](spark, write_single_order_dataset("10"), tmp_path / job)
        with pytest.raises(InputsChangedError, match="altered or removed"):
            JOBS[job](spark, write_single_order_dataset("11"), tmp_path / job)
    with pytest.raises(InputsChangedError, match="periods"):
        JOBS[job := "incremental_panel_refresh"](
            spark,
            write_single_order_dataset("10"),
            tmp_path / job,
            Periods.for_month(2024, 6),
        )


def test_stale_clean_tables_are_rejected_until_reloaded(spark, tmp_path):
    orders = [(1, 1, "2024-01-01", "10"), (2, 1, "2024-01-02", "10")]
    folder = write_dataset(tmp_path, purchases=orders[:1])
    JOBS["load_purchases"](spark, folder, folder)
    write_dataset(tmp_path, purchases=orders)
    with pytest.raises(InputsChangedError, match="load_purchases"):
        JOBS["tag_periods"](spark, folder)
    JOBS["load_purchases"](spark, folder, folder)
    assert JOBS["tag_periods"](spark, folder).count() == 2
