"""Report data quality violations in the inputs and the rows dropped during cleaning."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from campaign_lift.functions.arithmetic import total
from campaign_lift.functions.columns import alias_columns, stack_rows
from campaign_lift.functions.segments import ARMS, in_arm
from campaign_lift.operators.cleaning import is_complete_order, classify_assignments
from campaign_lift.sources.schemas import (
    ARRIVING_PURCHASES,
    ASSIGNMENTS,
    ORDER_COLUMNS,
    PURCHASES,
)
from campaign_lift.sources.tables import ColumnMapping, conform_to_schema

LATE_AFTER = timedelta(hours=72)

# Maps each rule to the population it is checked against.
QUALITY_RULES = {
    "null_field": "purchase_rows",
    "repeated_order": "purchase_rows",
    "reused_order_id": "orders",
    "nonpositive_amount": "orders",
    "late_order": "orders",
    "unassigned_order": "orders",
    "null_customer": "assignment_rows",
    "repeated_assignment": "assignment_rows",
    "conflicting_assignment": "listed_customers",
    "unknown_arm": "listed_customers",
    "test_without_coupon": "listed_customers",
}


def is_late(late_after: timedelta = LATE_AFTER) -> Column:
    """Return whether a row arrived more than ``late_after`` after its order was placed."""
    return col("received_ts") - col("order_ts") > lit(late_after)


def order_drop_report(
    raw_df: DataFrame, orders: DataFrame, column_mapping: ColumnMapping | None = None
) -> DataFrame:
    """Count raw rows by their outcome when loaded into ``orders``: kept, copy or null_field."""
    flags = conform_to_schema(raw_df, PURCHASES, column_mapping).select(
        is_complete_order().alias("complete")
    )
    flags = flags.unionByName(
        orders.select(lit(True).alias("kept")), allowMissingColumns=True
    )
    counts = flags.agg(
        *alias_columns(
            kept=count_if("kept"),
            copy=count_if("complete") - count_if("kept"),
            null_field=count_if(~col("complete")),
        )
    )
    return counts.unpivot([], counts.columns, "outcome", "rows")


def assignment_drop_report(
    raw_df: DataFrame, column_mapping: ColumnMapping | None = None
) -> DataFrame:
    """Count raw assignment rows by outcome: kept, copy, null_id, conflict or unknown_arm."""

    def count_rows(outcome: str) -> Column:
        return total(when(col("outcome") == outcome, col("rows")))

    kept_count = count_if(col("outcome") == "kept")
    counts = classify_assignments(raw_df, column_mapping).agg(
        *alias_columns(kept=kept_count, copy=count_rows("kept") - kept_count),
        *[
            count_rows(outcome).alias(outcome)
            for outcome in ("null_id", "conflict", "unknown_arm")
        ],
    )
    return counts.unpivot([], counts.columns, "outcome", "rows")


def quality_report(
    purchases: DataFrame, raw_assignments: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Count the ``checked`` and ``failed`` rows, orders or customers for each rule in ``QUALITY_RULES``.

    Rules are evaluated independently, so one record may fail several.
    """
    distinct_orders = (
        conform_to_schema(purchases, ARRIVING_PURCHASES)
        .groupBy(*ORDER_COLUMNS)
        .agg(count("*").alias("copies"), F.min("received_ts").alias("received_ts"))
    )
    is_complete = is_complete_order()
    purchase_counts = distinct_orders.groupBy("customer_id").agg(
        *alias_columns(
            purchase_rows=F.sum("copies"),
            null_field=F.sum(when(~is_complete, col("copies"))),
            repeated_order=F.sum(when(is_complete, col("copies") - 1)),
            orders=count_if(is_complete),
            nonpositive_amount=count_if(is_complete & (col("amount") <= 0)),
            late_order=count_if(is_complete & is_late(late_after)),
        )
    )
    customers = purchase_counts.join(
        _count_assignment_defects(raw_assignments), "customer_id", "full"
    ).withColumn(
        "unassigned_order", when(col("assignment_rows").isNull(), col("orders"))
    )
    reused_ids = (
        distinct_orders.groupBy("order_id")
        .agg(count_if(is_complete).alias("reused_order_id"))
        .filter(col("reused_order_id") > 1)
    )
    counts = customers.unionByName(reused_ids, allowMissingColumns=True).agg(
        *[
            total(name).alias(name)
            for name in dict.fromkeys([*QUALITY_RULES, *QUALITY_RULES.values()])
        ]
    )
    rows = {
        rule: {"checked": population, "failed": rule}
        for rule, population in QUALITY_RULES.items()
    }
    return counts.select(stack_rows("rule", rows))


def _count_assignment_defects(raw_assignments: DataFrame) -> DataFrame:
    assignments = conform_to_schema(raw_assignments, ASSIGNMENTS)
    has_id = col("customer_id").isNotNull()
    is_unknown_arm = col("arm").isNull() | ~col("arm").isin(*ARMS)
    is_missing_offer = col("coupon_type").isNull() | col("coupon_value").isNull()
    return (
        assignments.groupBy(*assignments.columns)
        .agg(count("*").alias("copies"))
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                assignment_rows=F.sum("copies"),
                null_customer=when(~has_id, F.sum("copies")),
                repeated_assignment=F.sum("copies") - count("*"),
                listed_customers=has_id.cast("int"),
                conflicting_assignment=(has_id & (count("*") > 1)).cast("int"),
                unknown_arm=(has_id & bool_or(is_unknown_arm)).cast("int"),
                test_without_coupon=(
                    has_id & bool_or(in_arm("test") & is_missing_offer)
                ).cast("int"),
            )
        )
    )
