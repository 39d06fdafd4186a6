"""Expose the study's tables as temporary views for analysts who work in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from campaign_lift.operators.panel import customer_panel, lifecycle_segments
from campaign_lift.periods import Periods

SCORECARD_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW campaign_scorecard AS
WITH rates AS (
    SELECT arm,
           100 * count_if(post_orders > pre_orders) / count(*) AS frequency_up_pct,
           100 * try_divide(sum(post_orders - pre_orders), sum(pre_orders)) AS order_growth_pct,
           100 * try_divide(double(sum(post_gmv - pre_gmv)), double(sum(pre_gmv))) AS gmv_growth_pct
    FROM campaign_panel
    GROUP BY arm
),
arms AS (
    SELECT any_value(struct(rates.*)) FILTER (WHERE arm = 'test') AS test,
           any_value(struct(rates.*)) FILTER (WHERE arm = 'control') AS control
    FROM rates
),
metrics AS (
    SELECT stack(
        3,
        'frequency_up_pct', test.frequency_up_pct, control.frequency_up_pct,
        'order_growth_pct', test.order_growth_pct, control.order_growth_pct,
        'gmv_growth_pct', test.gmv_growth_pct, control.gmv_growth_pct
    ) AS (metric, test, control)
    FROM arms
)
SELECT metric, test, control, test - control AS diff, try_divide(test - control, control) AS rel_diff
FROM metrics
"""


def register_views(orders: DataFrame, assignments: DataFrame, periods: Periods) -> None:
    """Register ``campaign_orders``, ``campaign_assignments``, ``campaign_panel`` and ``campaign_scorecard``.

    The views are session-scoped and lazily evaluated.
    """
    orders.createOrReplaceTempView("campaign_orders")
    assignments.createOrReplaceTempView("campaign_assignments")
    lifecycle_segments(
        customer_panel(orders, assignments, periods)
    ).createOrReplaceTempView("campaign_panel")
    orders.sparkSession.sql(SCORECARD_VIEW)


def sql_scorecard(
    orders: DataFrame, assignments: DataFrame, periods: Periods
) -> DataFrame:
    """Register the views and return the scorecard: frequency, order and GMV growth per arm."""
    register_views(orders, assignments, periods)
    return orders.sparkSession.table("campaign_scorecard")
