"""Access to the tables in a data directory, and the default campaign periods for jobs."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.operators.cleaning import load_assignments, load_purchases
from campaign_lift.operators.panel import customer_panel, lifecycle_segments
from campaign_lift.operators.randomised import participant_outcomes
from campaign_lift.periods import Periods
from campaign_lift.sources.provenance import InputsChangedError, list_file_versions
from campaign_lift.sources.schemas import (
    ASSIGNMENTS,
    PURCHASES,
    RETEST_ASSIGNMENTS,
    RETEST_ORDERS,
    SHOPPERS,
    InputTable,
)
from campaign_lift.sources.store import StoredTable
from campaign_lift.sources.tables import read_table, table_path
from campaign_lift.sources.workspace import exists, make_unique_path

CAMPAIGN_PERIODS = Periods.for_month(2024, 1)
RETEST_PERIODS = Periods.for_month(2025, 5)
DATA_START = datetime(2022, 1, 1)
DATA_END = datetime(2025, 1, 1)

CLEAN_ORDERS = "clean_orders"
CLEAN_ASSIGNMENTS = "clean_assignments"


@dataclass(frozen=True)
class Dataset:
    """Lazy views of a directory that contains ``<table>.parquet`` for each input table.

    If the load jobs have written cleaned tables to the same directory, those are read instead of
    the raw ones. This avoids a deduplication shuffle in every job and enables data skipping by day.
    If the raw files have changed since then, jobs fail rather than return stale results.
    """

    spark: SparkSession
    data_dir: str

    def table(self, table: InputTable) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def has(self, table: InputTable) -> bool:
        return exists(self.spark, table_path(self.data_dir, table))

    def version(self, table: InputTable) -> str:
        """Return a hash of the names, sizes and modification times of a table's files."""
        file_versions = list_file_versions(self.spark, table_path(self.data_dir, table))
        return hashlib.sha256(
            "\n".join(sorted(file_versions.values())).encode()
        ).hexdigest()

    @cached_property
    def orders(self) -> DataFrame:
        return self._clean(CLEAN_ORDERS, PURCHASES, load_purchases)

    @cached_property
    def assignments(self) -> DataFrame:
        return self._clean(CLEAN_ASSIGNMENTS, ASSIGNMENTS, load_assignments)

    def panel(self, periods: Periods) -> DataFrame:
        """Build the customer panel with lifecycle segments. Spark prunes any columns a job does not use."""
        return lifecycle_segments(
            customer_panel(self.orders, self.assignments, periods)
        )

    def retest_outcomes(self, periods: Periods) -> DataFrame:
        """Return the participants of the randomised campaign with their purchase outcomes."""
        return participant_outcomes(
            self.table(RETEST_ASSIGNMENTS), self.table(RETEST_ORDERS), periods
        )

    def with_accounts(self, customers: DataFrame) -> DataFrame:
        """Left join the account columns from the shoppers table, which are null for deleted accounts."""
        return customers.join(self.table(SHOPPERS), "customer_id", "left")

    def _clean(
        self,
        name: str,
        raw_table: InputTable,
        clean_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        stored_table = StoredTable(self.spark, f"{self.data_dir}/{name}")
        if not stored_table.exists():
            return clean_fn(self.table(raw_table))
        if self.has(raw_table) and stored_table.note() != self.version(raw_table):
            raise InputsChangedError(
                f"{raw_table.name} has changed since {name} was stored; run load_{raw_table.name} again"
            )
        return stored_table.read()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Log and return a job's output directory: ``output_dir`` if given, otherwise a new unique path."""
    resolved_dir = str(output_dir) if output_dir else make_unique_path(spark, job_name)
    logging.getLogger(__name__).info(
        "%s keeps its tables in %s", job_name, resolved_dir
    )
    return resolved_dir
