"""Helpers for running DuckDB over a data directory and comparing tables."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from campaign_lift.plans.dataset_sql import PANEL


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the generated data directory for a scale factor: sf0.001, sf0.01 or sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def query_study_tables(query: str, data_dir: str) -> pd.DataFrame:
    """Query the cleaned orders, assignments and panel in DuckDB, independently of Spark."""
    return run_sql(f"WITH {PANEL} {query}", data_dir).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order: floats within a tolerance of 1e-9, everything else exactly."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        assert (
            actual.schema.types == expected.schema.types
        ), f"{actual.schema.types} != {expected.schema.types}"
    actual_rows = _to_sorted_rows(actual)
    expected_rows = _to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, wanted in zip(actual_rows, expected_rows, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _to_sorted_rows(table: pa.Table | Iterable[Sequence]) -> list[tuple]:
    rows = (
        zip(*table.to_pydict().values(), strict=True)
        if isinstance(table, pa.Table)
        else table
    )
    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def build_sort_key(row: tuple) -> list[tuple]:
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[index] is None, row[index]) for index in column_order]

    return sorted(rows, key=build_sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
