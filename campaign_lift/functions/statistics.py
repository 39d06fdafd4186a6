"""Moments, standard errors and tail probabilities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    count,
    exp,
    lit,
    sequence,
    try_divide,
    var_samp,
    when,
)

from campaign_lift.functions.arithmetic import safe_divide
from campaign_lift.functions.columns import ColumnOrName, as_column

# Standard normal quantiles for two-sided and one-sided 5% significance levels and for 80% power.
Z_95 = 1.959964
Z_ONE_SIDED_95 = 1.644854
Z_POWER_80 = 0.841621

_TAIL_TERMS = 80
_CANCELLATION_TOLERANCE = 1e-14


def mean(value: ColumnOrName) -> Column:
    """Compute the mean, summing in the input type so decimal sums stay exact."""
    return safe_divide(F.sum(value), count(value))


def variance(value: ColumnOrName) -> Column:
    """Compute the sample variance, returning exactly zero for a constant column.

    Floating-point error from merging partial aggregates can leave ``var_samp`` slightly above zero,
    which would produce a huge, spurious result when dividing by the variance.
    """
    value = as_column(value).cast("double")
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(var_samp(value))


def residual_variance(
    var_y: Column, var_x: Column, covariance: Column, slope: Column
) -> Column:
    """Compute the variance of ``y - slope * x`` from the moments of x and y, avoiding a second pass."""
    variance_sum = var_y + slope * slope * var_x
    var_residual = variance_sum - 2 * slope * covariance
    return when(var_residual <= variance_sum * _CANCELLATION_TOLERANCE, 0.0).otherwise(
        var_residual
    )


def two_sided_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution.

    Spark has no error function, so this uses the power series of the normal integral near zero and
    Laplace's continued fraction in the tail. Both are accurate to about 14 digits.
    """
    x = F.abs(z)
    density = exp(-x * x / 2) / math.sqrt(2 * math.pi)
    terms = sequence(lit(_TAIL_TERMS), lit(1))
    series = aggregate(terms, lit(1.0), lambda acc, k: 1 + acc * x * x / (2 * k + 1))
    fraction = aggregate(terms, x, lambda acc, k: x + try_divide(k, acc))
    return when(x < 2.5, 1 - 2 * density * x * series).otherwise(
        2 * try_divide(density, fraction)
    )
