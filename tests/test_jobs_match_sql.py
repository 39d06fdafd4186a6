"""Check that every job with a DuckDB reference query returns the same rows and types as that query."""

from __future__ import annotations

import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from campaign_lift.catalog import JOBS
from tests.support import assert_same_rows, run_sql

DATASETS = ("sample", "awkward", "empty")
IMBALANCED_ARM_DATASETS = ("lopsided", "controls_only")
"""These differ from the ``awkward`` edge-case dataset only in their arm assignments."""


def _get_reference_sql(job: str) -> str | None:
    module_name = f"{JOBS[job].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.upper(), None
    )


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected test cases. Jobs run concurrently because each is too small to use all cores."""

    def run_job(job: str, folder: str) -> pa.Table:
        # The scorecard's views have fixed names, so concurrent runs need separate sessions.
        session = spark.newSession() if job == "sql_scorecard" else spark
        return JOBS[job](session, folders[folder]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["job"], case["folder"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def _generate_test_cases() -> Iterator[tuple[str, str]]:
    for job in filter(_get_reference_sql, JOBS):
        reads_assignments = " assignments" in _get_reference_sql(job)
        for folder in (
            DATASETS + IMBALANCED_ARM_DATASETS if reads_assignments else DATASETS
        ):
            yield job, folder


@pytest.mark.parametrize(("job", "folder"), list(_generate_test_cases()))
def test_job_matches_reference_sql(results, folders, job, folder):
    assert_same_rows(
        results[job, folder].result(), run_sql(_get_reference_sql(job), folders[folder])
    )


@pytest.mark.parametrize("job", [job for job in JOBS if not _get_reference_sql(job)])
@pytest.mark.parametrize("folder", [*IMBALANCED_ARM_DATASETS, "empty"])
def test_job_without_reference_sql_returns_finite_values_on_degenerate_input(
    results, job, folder
):
    table = results[job, folder].result()
    float_columns = [
        column.drop_null().to_numpy()
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    assert all(np.isfinite(values).all() for values in float_columns)
