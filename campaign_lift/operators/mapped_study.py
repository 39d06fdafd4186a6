"""Run the headline study on external tables using column mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from campaign_lift.operators.cleaning import load_assignments, load_purchases
from campaign_lift.operators.headline import build_scorecard
from campaign_lift.operators.panel import customer_panel
from campaign_lift.periods import Periods
from campaign_lift.sources.tables import ColumnMapping


def headline_study(
    orders: DataFrame,
    groups: DataFrame,
    periods: Periods,
    order_columns: ColumnMapping | None = None,
    group_columns: ColumnMapping | None = None,
) -> DataFrame:
    """Compute frequency, order growth, GMV growth and retention per arm from raw orders and assignments.

    The mappings give the source column name for each library column. A missing column raises an error.
    """
    panel = customer_panel(
        load_purchases(orders, order_columns),
        load_assignments(groups, group_columns),
        periods,
    )
    return build_scorecard(panel)
