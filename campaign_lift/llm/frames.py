"""DataFrame sampling, filtering and deduplication helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from campaign_lift.functions.columns import ColumnOrName
from campaign_lift.sources.workspace import materialize

MAX_BROADCAST_IDS = 2_000_000
"""Maximum number of ids to broadcast. Larger sets use a shuffle join."""

_HASH_RANGE = 1 << 40


def empty_if_null(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of the columns, used to find duplicates without shuffling their content."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def fold(id_column: str, num_folds: int) -> Column:
    """Assign a zero-based fold from the CRC-32 of the id as a string, so other tools can reproduce the split."""
    return crc32(empty_if_null(col(id_column).cast("string"))) % num_folds


def bounded_sample(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample the ``limit`` rows with the smallest key hashes, independent of partitioning.

    The table is prefiltered to about twice the limit, so the final sort does not receive
    ``limit`` rows from every partition.
    """
    key_hash = pmod(xxhash64(*keys), lit(_HASH_RANGE))
    cutoff = _HASH_RANGE * (2 * limit + 100) // max(rows.count(), 1)
    return (
        rows.filter(key_hash <= min(cutoff, _HASH_RANGE))
        .orderBy(key_hash, *rows.columns)
        .limit(limit)
    )


class IdSet:
    """A materialized set of ids for filtering wide tables. Small sets are broadcast to avoid a shuffle.

    Ids are compared with null-safe equality.
    """

    def __init__(self, rows: DataFrame, id_column: str) -> None:
        self.id_column = id_column
        self._ids = materialize(rows.select(id_column).distinct())
        self.size = self._ids.count()

    def keep(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_semi")

    def remove(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        ids = broadcast(self._ids) if self.size <= MAX_BROADCAST_IDS else self._ids
        return rows.join(ids, rows[self.id_column].eqNullSafe(ids[self.id_column]), how)


def deduplicate_by_id(rows: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Keep the first row per id, ordered by ``order_by``. All rows with a null id are kept.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    id_counts = rows.filter(col(id_column).isNotNull()).groupBy(id_column).count()
    duplicate_ids = IdSet(id_counts.filter(col("count") > 1), id_column)
    if not duplicate_ids.size:
        return rows
    first_rows = (
        duplicate_ids.keep(rows)
        .groupBy(id_column)
        .agg(min_by(struct("*"), struct(*order_by)).alias("row"))
    )
    return duplicate_ids.remove(rows).union(first_rows.select("row.*"))
