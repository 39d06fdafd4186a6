"""Compute exact quantiles without loading an entire group into one task.

The built-in ``percentile`` keeps all distinct values of a group in one aggregation buffer, and a
study has only a few groups. This module instead counts each distinct value, sums the counts into
narrow buckets (the ``band`` column), and sorts only the buckets that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from campaign_lift.functions.arithmetic import log_scale_bucket
from campaign_lift.functions.columns import ColumnOrName, as_column


def value_counts(df: DataFrame, value: ColumnOrName, by: Sequence[str]) -> DataFrame:
    """Count each non-null value per group, returning the ``by`` columns, ``value`` and ``rows``."""
    non_null_df = df.select(*by, as_column(value).alias("value")).filter(
        col("value").isNotNull()
    )
    return non_null_df.groupBy(*by, "value").agg(count("*").alias("rows"))


def quantiles(
    counts: DataFrame, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute each group's size ``n`` and one quantile column per named level from ``value_counts`` output.

    Quantiles are linearly interpolated at the zero-based position ``level * (n - 1)``. Decimal values
    produce decimal quantiles, so comparisons against them are exact.
    """
    positions = {
        name: _exact_level_literal(level) * (col("n") - 1)
        for name, level in levels.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]

    def interpolate(position: Column) -> Column:
        low = _value_at_rank(floor(position))
        high = _value_at_rank(ceil(position))
        return low + (position % 1).cast("decimal(7,6)") * (high - low)

    return _aggregate_at_ranks(counts, by, ranks, positions, interpolate)


def cut_points(
    counts: DataFrame, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute nearest-rank ``quantiles``: the smallest value whose cumulative share is at least each level."""
    ranks = {
        name: greatest(ceil(_exact_level_literal(level) * col("n")) - 1, lit(0))
        for name, level in levels.items()
    }
    return _aggregate_at_ranks(counts, by, list(ranks.values()), ranks, _value_at_rank)


def _exact_level_literal(level: float) -> Column:
    decimal_level = Decimal(str(level))
    if not 0 <= decimal_level <= 1 or decimal_level != round(decimal_level, 6):
        raise ValueError(
            f"a quantile level lies between 0 and 1 and has six decimals at most: {level}"
        )
    return lit(decimal_level)


def _contains_rank(rank: Column) -> Column:
    return (col("below") <= rank) & (rank < col("below") + col("rows"))


def _value_at_rank(rank: Column) -> Column:
    return F.max(when(_contains_rank(rank), col("value")))


def _aggregate_at_ranks(
    counts: DataFrame,
    by: Sequence[str],
    ranks: Sequence[Column],
    positions: Mapping[str, Column],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Filter each group to the buckets containing ``ranks`` and apply ``agg_fn`` for each position."""
    # Group keys may be null; wrapping them in a struct makes the join key null-safe.
    bucketed = counts.select(
        struct(*by, log_scale_bucket("value").alias("_number")).alias("band"),
        "value",
        "rows",
    )
    # This window has one row per bucket, so its size does not depend on the number of values.
    group_window = Window.partitionBy(*[col("band")[name] for name in by]).orderBy(
        "band._number"
    )
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_buckets = (
        bucketed.groupBy("band")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                "below": F.sum("rows").over(group_window) - col("rows"),
                "n": F.sum("rows").over(full_frame),
            }
        )
        .filter(exists(array(*ranks), _contains_rank))
        .drop("rows")
    )
    offset_in_bucket = F.sum("rows").over(
        Window.partitionBy("band").orderBy("value")
    ) - col("rows")
    return (
        bucketed.join(target_buckets, "band")
        .select(
            "band.*",
            "n",
            "value",
            "rows",
            (col("below") + offset_in_bucket).alias("below"),
        )
        .groupBy(*by, "n")
        .agg(*[agg_fn(position).alias(name) for name, position in positions.items()])
    )
