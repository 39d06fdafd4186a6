"""Purchase frequency and spend metrics before and during a campaign."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least, lit, when

from campaign_lift.functions.arithmetic import to_money_total, safe_divide, total
from campaign_lift.functions.columns import alias_columns, stack_rows
from campaign_lift.operators.headline import order_growth
from campaign_lift.operators.panel import by_period
from campaign_lift.periods import Periods, filter_orders_by_spans


def purchase_frequency(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the number and share of customers at each order count, per arm and period."""
    group_cols = [*by, "arm", "period"]
    counts = (
        by_period(panel, [*by, "arm"])
        .groupBy(*group_cols, "orders")
        .agg(count("*").alias("customers"))
    )
    return counts.withColumn("customer_share", _share_of_customers(group_cols))


def consumption_profile(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate customers, buyers, orders and GMV by arm and period, with per-customer and per-buyer averages."""
    return _period_totals(panel, by).select(
        *by,
        "arm",
        "period",
        "customers",
        "buyers",
        "orders",
        "gmv",
        *alias_columns(
            orders_per_customer=safe_divide("orders", "customers"),
            gmv_per_customer=safe_divide("gmv", "customers"),
            orders_per_buyer=safe_divide("orders", "buyers"),
            gmv_per_buyer=safe_divide("gmv", "buyers"),
        ),
    )


def average_order_value(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the pooled average order value (AOV) and the mean per-buyer AOV, per arm and period.

    The pooled AOV gives frequent buyers more weight; the per-buyer mean weights all buyers equally.
    """
    pooled_aov = safe_divide("gmv", "orders").alias("pooled_ticket")
    return _period_totals(panel, by).select(
        *by, "arm", "period", "buyers", "orders", "gmv", pooled_aov, "mean_buyer_ticket"
    )


def frequency_migration(panel: DataFrame, max_band: int = 5) -> DataFrame:
    """Return each arm's transition matrix from pre to post order counts, capped at ``max_band``."""

    def to_band(orders_col: str) -> Column:
        return least(orders_col, lit(max_band)).cast("int")

    transitions = panel.groupBy(
        "arm",
        *alias_columns(
            pre_band=to_band("pre_orders"), post_band=to_band("post_orders")
        ),
    ).agg(
        count("*").alias("customers"),
        to_money_total(F.sum(col("post_gmv") - col("pre_gmv"))).alias("gmv_change"),
    )
    row_share = _share_of_customers(["arm", "pre_band"]).alias("row_share")
    return transitions.select(
        "arm", "pre_band", "post_band", "customers", row_share, "gmv_change"
    )


def gmv_bridge(panel: DataFrame) -> DataFrame:
    """Decompose each arm's change in GMV into five additive components.

    Buyers active in only one period are new, returned or lost. Those active in both contribute a
    frequency effect (at their baseline order value) and an order value effect (at their new frequency).
    """
    bought_pre = col("pre_orders") > 0
    bought_post = col("post_orders") > 0
    gmv_change = col("post_gmv") - col("pre_gmv")
    frequency_effect = (col("post_orders") - col("pre_orders")) * safe_divide(
        "pre_gmv", "pre_orders"
    )
    components = {
        "new": (bought_post & ~bought_pre & ~col("bought_before_pre"), gmv_change),
        "returned": (bought_post & ~bought_pre & col("bought_before_pre"), gmv_change),
        "lost": (bought_pre & ~bought_post, gmv_change),
        "frequency": (bought_pre & bought_post, frequency_effect),
        "ticket": (bought_pre & bought_post, gmv_change - frequency_effect),
    }
    totals = panel.groupBy("arm").agg(
        *[
            count_if(condition).alias(f"{name}_customers")
            for name, (condition, _) in components.items()
        ],
        *[
            total(when(*component)).cast("double").alias(name)
            for name, component in components.items()
        ],
    )
    rows = {
        name: {"customers": f"{name}_customers", "contribution": name}
        for name in components
    }
    return totals.select("arm", stack_rows("component", rows))


def order_growth_by_channel(
    orders: DataFrame, assignments: DataFrame, periods: Periods
) -> DataFrame:
    """Compute ``order_growth`` per sales ``channel`` to distinguish incremental orders from channel shift."""
    order_counts = alias_columns(
        pre_orders=count_if(periods.pre.contains()),
        post_orders=count_if(periods.post.contains()),
    )
    buyers = (
        filter_orders_by_spans(orders, periods.compared)
        .groupBy("customer_id", "channel")
        .agg(*order_counts)
    )
    return order_growth(
        buyers.join(assignments.select("customer_id", "arm"), "customer_id"),
        ["channel"],
    )


def _period_totals(panel: DataFrame, by: Sequence[str]) -> DataFrame:
    aggregations = alias_columns(
        customers=count("*"),
        buyers=count_if(col("orders") > 0),
        orders=F.sum("orders"),
        gmv=to_money_total(F.sum("gmv")),
        mean_buyer_ticket=avg(safe_divide("gmv", "orders")),
    )
    return (
        by_period(panel, [*by, "arm"]).groupBy(*by, "arm", "period").agg(*aggregations)
    )


def _share_of_customers(group_cols: Sequence[str]) -> Column:
    """Return each row's share of its group's customers. Rows are pre-aggregated, so window partitions are small."""
    return safe_divide(
        "customers", F.sum("customers").over(Window.partitionBy(*group_cols))
    )
