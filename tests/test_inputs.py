"""Tests for period bounds, column mappings and dropped-row reports."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from campaign_lift import Periods
from campaign_lift.operators import cleaning, persistence
from campaign_lift.operators.mapped_study import headline_study
from campaign_lift.periods import add_months
from campaign_lift.plans import ingestion, study
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS, Dataset
from campaign_lift.sources.store import StoredTable
from campaign_lift.sources.tables import MissingColumnError
from tests.support import assert_same_rows

NOV, DEC, JAN, FEB = (add_months(datetime(2023, 11, 1), offset) for offset in range(4))
SALES_COLUMN_MAPPING = {
    "order_id": "receipt",
    "customer_id": "buyer.token",
    "order_ts": "Sold On",
    "amount": "total",
}


@pytest.mark.parametrize(
    "bounds",
    [
        (NOV, NOV, JAN, FEB),
        (NOV, JAN, DEC, FEB),
        (NOV, DEC, JAN, None),
        (NOV, DEC, JAN, FEB.replace(tzinfo=UTC)),
    ],
)
def test_invalid_period_bounds_are_rejected(bounds):
    with pytest.raises(ValueError, match="period bounds"):
        Periods(*bounds)


def test_add_months_clamps_to_month_end():
    assert add_months(datetime(2024, 3, 31, 8), -13) == datetime(2023, 2, 28, 8)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (1, "ana", "2023-12-05", 10.005),
        (2, "ana", "2024-01-05 10:00:00", -2.675),
        (3, "ana", "2024-01-06", 5.0),
        (4, "bo", "2023-12-07", 8.0),
        (5, "bo", "2024-01-07", float("nan")),
        (6, "bo", "2024-01-07", float("inf")),
        (7, "bo", "2024-01-07", 1e16),
        (8, "bo", "last week", 1.0),
    ]
    return spark.createDataFrame(
        rows, "receipt int, `buyer.token` string, `Sold On` string, total double"
    )


def test_mapped_columns_are_cast_and_invalid_rows_dropped(sales):
    assert_same_rows(
        cleaning.load_purchases(sales, SALES_COLUMN_MAPPING).drop("order_ts"),
        [
            (1, "ana", Decimal("10.01")),
            (2, "ana", Decimal("-2.68")),
            (3, "ana", 5),
            (4, "bo", 8),
        ],
    )


def test_study_supports_custom_schema_with_string_ids(spark, sales):
    assignments = spark.createDataFrame(
        [("ana", "test"), ("bo", "control")], "who string, cell string"
    )
    result = headline_study(
        sales,
        assignments,
        CAMPAIGN_PERIODS,
        SALES_COLUMN_MAPPING,
        {"customer_id": "who", "arm": "cell"},
    )
    assert result.filter("metric = 'order_growth_pct'").first() == (
        "order_growth_pct",
        100,
        -100,
        200,
    )


def test_missing_and_unknown_columns_fail(sales):
    with pytest.raises(MissingColumnError, match="total"):
        cleaning.load_purchases(sales.drop("total"), SALES_COLUMN_MAPPING)
    with pytest.raises(MissingColumnError, match="tier"):
        cleaning.load_assignments(
            sales, {"customer_id": "receipt", "arm": "Sold On", "segment": "tier"}
        )
    with pytest.raises(ValueError, match="price"):
        cleaning.load_purchases(sales, SALES_COLUMN_MAPPING | {"price": "total"})


def test_study_fails_on_missing_column_before_writing(spark, sales, tmp_path):
    sales.write.parquet(str(tmp_path / "purchases.parquet"))
    with pytest.raises(MissingColumnError):
        study.campaign_impact_study(spark, str(tmp_path), str(tmp_path / "results"))
    assert not (tmp_path / "results").exists()


def test_loads_report_every_row_and_are_idempotent(spark, folders, tmp_path):
    for _ in range(2):
        orders = ingestion.load_purchases(spark, folders["worked_example"], tmp_path)
        assignments = ingestion.load_assignments(
            spark, folders["worked_example"], tmp_path
        )
    order_report = StoredTable(spark, f"{tmp_path}/order_report").read()
    assert_same_rows(order_report, [("kept", 22), ("copy", 1), ("null_field", 1)])
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/assignment_report").read(),
        [("kept", 9), ("copy", 1), ("null_id", 0), ("conflict", 2), ("unknown_arm", 0)],
    )
    assert_same_rows(cleaning.load_purchases(orders), orders)
    assert_same_rows(cleaning.load_assignments(assignments), assignments)


def test_horizons_and_months_past_data_end_are_excluded(spark, folders):
    data = Dataset(spark, folders["worked_example"])

    def get_horizons_and_month_offsets(data_end: datetime) -> tuple[set, set]:
        horizons = persistence.effect_by_horizon(
            data.orders, data.assignments, JAN, data_end
        )
        curve = persistence.retention_curve(
            data.orders, data.assignments, CAMPAIGN_PERIODS, data_end
        )
        return {row.horizon_days for row in horizons.collect()}, {
            row.month_offset for row in curve.collect()
        }

    assert get_horizons_and_month_offsets(datetime(2024, 3, 31)) == ({30, 90}, {0, 1})
    assert get_horizons_and_month_offsets(datetime(2024, 1, 30, 23)) == (set(), set())
