"""Expressions for experiment arms and customer lifecycle segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

ARMS = ("test", "control")
LIFECYCLES = ("active", "reactivated", "new", "lapsed", "never")


def in_arm(arm: str) -> Column:
    return expr(f"arm = '{arm}'")


def value_for_arm(arm: str, column: str) -> Column:
    """Return an aggregate that selects a column's value for ``arm``. Assumes one row per arm in each group."""
    return F.max(when(in_arm(arm), col(column)))


def lifecycle(
    ordered_in_period: Column,
    ordered_in_previous_period: Column,
    has_prior_orders: Column,
) -> Column:
    """Classify a customer's lifecycle segment for a period based on their order history."""
    return (
        when(ordered_in_period & ordered_in_previous_period, "active")
        .when(ordered_in_period & has_prior_orders, "reactivated")
        .when(ordered_in_period, "new")
        .when(has_prior_orders, "lapsed")
        .otherwise("never")
    )
