"""Data skew handling for joins and window functions.

Shared accounts such as a guest checkout can hold a third of all orders. Most operators avoid this
skew by aggregating per customer first. Those that must keep every row use this module to distribute
hot keys across tasks. The choice of hot keys affects performance only, never results.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from campaign_lift.sources.workspace import materialize

HOT_KEY_ROWS_CONF = "spark.campaign_lift.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

MAX_HOT_KEYS = 10_000
"""Limits the broadcast size. Any key excluded by this limit has under 0.01% of the rows and is not split."""

SLICE_COLUMN = "slice"

_NUM_SPLITS_COLUMN = "_ways"
_SALT_COLUMN = "_salt"
_SAMPLES_PER_HOT_KEY = 100
_SPLITS_PER_PARTITION = 4


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that reach the hot key row threshold, with the number of splits for each.

    Row counts are estimated from a sample selected by row hash, which needs almost no shuffle and
    is deterministic, even across task retries. The estimate only determines partitioning; every row
    is still included in the join or window.
    """
    conf = df.sparkSession.conf
    row_threshold = int(conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    max_splits = _SPLITS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    sample_interval = max(1, row_threshold // _SAMPLES_PER_HOT_KEY)
    sampled_rows = df.filter(
        ~_has_null(keys) & (pmod(xxhash64(*df.columns), lit(sample_interval)) == 0)
    )
    num_splits = least(
        ceil(_SPLITS_PER_PARTITION * col("_rows") / row_threshold), lit(max_splits)
    )
    return (
        sampled_rows.groupBy(*keys)
        .agg((count("*") * sample_interval).alias("_rows"))
        .filter(col("_rows") >= row_threshold)
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_splits.alias(_NUM_SPLITS_COLUMN))
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Join distinct fact rows to a dimension that has one row per key, salting only hot keys.

    Neither side has to fit in memory. Fact rows with a hot key are salted by row hash, and the
    matching dimension row is replicated for each salt value. Rows with a null key are also salted.
    Pass ``hot_keys`` to reuse a ``detect_hot_keys`` result, computed on all or some of the join keys.
    ``facts`` is evaluated more than once, so it must be deterministic.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated dimension rows")
    hot_keys = detect_hot_keys(facts, on) if hot_keys is None else hot_keys
    row_hash = xxhash64(*facts.columns)
    num_splits = coalesce(_NUM_SPLITS_COLUMN, lit(1))
    salt = when(_has_null(on), row_hash).otherwise(pmod(row_hash, num_splits))
    salt_values = explode(sequence(lit(0), num_splits - 1))
    salted_facts = _with_split_counts(facts, hot_keys).select(
        *facts.columns, salt.alias(_SALT_COLUMN)
    )
    replicated_dimension = _with_split_counts(dimension, hot_keys).select(
        *dimension.columns, salt_values.alias(_SALT_COLUMN)
    )
    joined = salted_facts.join(replicated_dimension, [*on, _SALT_COLUMN], how)
    dimension_columns = [
        name for name in joined.columns if name not in salted_facts.columns
    ]
    return joined.select(*facts.columns, *dimension_columns)


def add_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition ID as ``SLICE_COLUMN``.

    Slice IDs increase with the sort order, and slices are similar in size even if values are clustered.
    Range partition boundaries vary between runs, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def add_hot_key_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Apply ``add_range_slices`` to rows with a hot key, leaving ``SLICE_COLUMN`` null for all other rows.

    A window partitioned by key and slice then splits only the hot keys.
    """
    keys = list(keys)
    hot_keys = detect_hot_keys(df, keys) if hot_keys is None else hot_keys
    sliced_rows = add_range_slices(
        df.join(broadcast(hot_keys), keys, "left_semi"), [*keys, *order_by]
    )
    unsliced_rows = df.join(broadcast(hot_keys), keys, "left_anti")
    return unsliced_rows.unionByName(sliced_rows, allowMissingColumns=True).select(
        *df.columns, SLICE_COLUMN
    )


def _has_null(keys: Sequence[str]) -> Column:
    return reduce(operator.or_, [col(key).isNull() for key in keys])


def _with_split_counts(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    return df.join(
        broadcast(hot_keys),
        [name for name in hot_keys.columns if name != _NUM_SPLITS_COLUMN],
        "left",
    )
