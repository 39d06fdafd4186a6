"""An append-only table that deduplicates orders or events across batches, including late arrivals."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, unix_date

from campaign_lift.functions.clock import as_date
from campaign_lift.functions.columns import ColumnOrName, explode_range
from campaign_lift.sources.schemas import ORDER_COLUMNS
from campaign_lift.sources.store import BatchId, StoredTable

DAYS_PER_FOLDER_SETTING = "spark.campaign_lift.ledgerDaysPerFolder"
DEFAULT_DAYS_PER_FOLDER = 32

_DAY, _FIRST_DAY = "day_number", "first_day"


class Ledger:
    """A table that serves as its own deduplication state, so no state has to expire.

    Rows with the same ``key`` are duplicates and must have the same ``time_col`` value. Rows are
    partitioned by day range and sorted by day, so a batch reads only the affected partitions
    and Parquet statistics skip their other days. Small files are compacted after ``compact_after``
    batches. The number of days per partition is fixed when the ledger is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ORDER_COLUMNS,
        time_col: str = "order_ts",
        compact_after: int = 64,
    ) -> None:
        self._table = StoredTable(spark, path, partition_by=_FIRST_DAY)
        self._key = list(key)
        self._time = time_col
        self._compact_after = compact_after
        configured_days = spark.conf.get(
            DAYS_PER_FOLDER_SETTING, str(DEFAULT_DAYS_PER_FOLDER)
        )
        self._days_per_folder = self._table.note() or int(configured_days)

    def add(
        self,
        df: DataFrame,
        batch_id: BatchId,
        enrich: Callable[[DataFrame], DataFrame] | None = None,
        days: Collection[int] | None = None,
    ) -> DataFrame:
        """Append and return the rows of ``df`` that are not yet stored. ``df`` must already be deduplicated.

        A committed batch returns the rows it originally added, so downstream steps can be replayed.
        ``enrich`` adds columns to the new rows before they are written. See ``on_days_of`` for ``days``.
        """
        committed_batches = self._table.batches()
        if str(batch_id) not in committed_batches:
            if committed_batches:
                # Spark can broadcast a small batch for the semi-join, which avoids shuffling the stored rows.
                existing = self.on_days_of(df, self._time, days=days).join(
                    df, self._key, "left_semi"
                )
                df = df.join(existing, self._key, "left_anti")
            self._table.append(
                self._laid_out(enrich(df) if enrich else df),
                batch_id,
                self._days_per_folder,
            )
            if self._table.pieces() > self._compact_after:
                self._table.replace(
                    self._laid_out(self.read()), batch_id, self._days_per_folder
                )
        return self.added_by(batch_id)

    def added_by(self, batch_id: BatchId) -> DataFrame:
        return self._table.read_batch(batch_id).drop(_DAY)

    def batches(self) -> list[str]:
        return list(dict.fromkeys(self._table.batches()))

    def read(self) -> DataFrame:
        return self._table.read().drop(_DAY)

    def on_days_of(
        self,
        df: DataFrame,
        time_col: str,
        margin_days: int = 0,
        days: Collection[int] | None = None,
        added_by: BatchId | None = None,
    ) -> DataFrame:
        """Read the stored rows for the days present in ``df``, plus or minus ``margin_days``.

        Pass a precomputed ``collect_affected_days`` result as ``days`` to avoid scanning
        ``df``. ``added_by`` restricts the result to the rows written by one batch.
        """
        if days is None:
            days_df = df.select(_epoch_day(time_col).alias("number")).distinct()
            days_df = days_df.select(
                explode_range(col("number") - margin_days, col("number") + margin_days)
            )
            days_to_read = {day for (day,) in days_df.collect()}
        else:
            days_to_read = {
                day + offset
                for day in days
                for offset in range(-margin_days, margin_days + 1)
            }
        if added_by is None:
            stored = self._table.read(
                partitions={day - day % self._days_per_folder for day in days_to_read}
            )
        else:
            stored = self._table.read_batch(added_by)
        # Parquet predicate pushdown requires literals. The list is bounded, with one entry per calendar day.
        return stored.filter(
            f"{_DAY} IN ({', '.join(map(str, sorted(days_to_read))) or 'NULL'})"
        ).drop(_DAY)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        day = _epoch_day(self._time)
        with_day_cols = df.withColumns(
            {_DAY: day, _FIRST_DAY: day - pmod(day, lit(self._days_per_folder))}
        )
        return with_day_cols.hint("rebalance", _FIRST_DAY).sortWithinPartitions(
            _FIRST_DAY, _DAY
        )


def collect_affected_days(time_col: ColumnOrName) -> Column:
    """Aggregate non-null timestamps into a set of epoch days, the day numbers used by ``Ledger``."""
    return collect_set(_epoch_day(time_col))


def _epoch_day(time_col: ColumnOrName) -> Column:
    return unix_date(as_date(time_col))
