"""Compute running totals and ranks over groups of any size.

A window function sends an entire group to one task. This module splits each group into ordered
slices, such as ranges or hash prefixes, and windows each slice independently. A one-row summary per
slice carries the totals forward to later slices. The result matches a single window over the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, greatest, lit, md5, substring

from campaign_lift.functions.arithmetic import zero_if_null
from campaign_lift.functions.columns import ColumnOrName

_HASH_PREFIX_DIGITS = 3


def add_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    slice_column: str,
    *,
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
    totals: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, and optional group totals.

    Args:
        by: Grouping columns. They must not be null.
        order_by: Columns to sort each group by, ascending.
        slice_column: A column with bounded cardinality that is non-decreasing along ``order_by``.
            A group for which it is null is processed as a single slice.
        sums: Values to sum over the preceding rows; zero for the first row.
        maxima: Values to take the maximum of over the preceding rows; null for the first row. A
            struct that starts with the ``order_by`` columns yields the latest preceding row.
        totals: Values to sum over the whole group.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}

    def build_window_columns(
        window: WindowSpec, values: Mapping[str, ColumnOrName]
    ) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            {name: F.sum(values[name]).over(preceding_frame) for name in sums}
            | {name: F.max(values[name]).over(preceding_frame) for name in maxima}
            | {name: F.sum(values[name]).over(full_frame) for name in totals}
        )

    values = {**sums, **maxima, **totals}
    slice_keys = [*by, slice_column]
    within_slices = df.withColumns(
        build_window_columns(Window.partitionBy(*slice_keys).orderBy(*order_by), values)
    )
    slice_aggregates = [
        (F.max if name in maxima else F.sum)(value).alias(name)
        for name, value in values.items()
    ]
    cross_slice_columns = build_window_columns(
        Window.partitionBy(*by).orderBy(slice_column), {name: name for name in values}
    )
    carry_forward = (
        df.filter(col(slice_column).isNotNull())
        .groupBy(*slice_keys)
        .agg(*slice_aggregates)
        .select(
            *slice_keys,
            *[
                column.alias(f"_carried_{name}")
                for name, column in cross_slice_columns.items()
            ],
        )
    )
    return within_slices.join(carry_forward, slice_keys, "left").select(
        *df.columns,
        *[
            (zero_if_null(name) + zero_if_null(f"_carried_{name}")).alias(name)
            for name in sums
        ],
        *[greatest(name, f"_carried_{name}").alias(name) for name in maxima],
        *[coalesce(f"_carried_{name}", name).alias(name) for name in totals],
    )


def lot(seed: int) -> Column:
    """Return a seeded hash of ``customer_id``. Unlike ``rand``, it is deterministic across runs and engines."""
    return md5(concat(lit(f"{seed}:"), col("customer_id").cast("string")))


def add_random_rank(
    customers: DataFrame,
    by: Sequence[str],
    seed: int,
    totals: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add a reproducible, one-based random ``lot_rank`` within each group, plus ``group_size`` and any ``totals``."""
    customer_hash = lot(seed)
    totals = {"group_size": lit(1), **(totals or {})}
    hashed = customers.withColumns(
        {
            "_lot": customer_hash,
            "_prefix": substring(customer_hash, 1, _HASH_PREFIX_DIGITS),
        }
    )
    ranked = add_running_aggregates(
        hashed,
        by,
        ["_lot", "customer_id"],
        "_prefix",
        sums={"_ahead": lit(1)},
        totals=totals,
    )
    return ranked.select(
        *customers.columns, (col("_ahead") + 1).alias("lot_rank"), *totals
    )
