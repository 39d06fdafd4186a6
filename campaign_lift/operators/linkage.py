"""Link accounts that share devices and measure leakage between arms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.segments import in_arm
from campaign_lift.operators.arms import arm_means
from campaign_lift.operators.components import connected_components
from campaign_lift.operators.matching import habit, pool_strata
from campaign_lift.operators.panel import outcome_metrics
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.workspace import materialize


def linked_accounts(logins: DataFrame, assignments: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared device, and flag groups containing both arms.

    In such a group a coupon can leak into control, which shrinks the measured effect. The group ID
    is its minimum customer ID. Accounts are linked to the minimum customer ID on each of their
    devices rather than pairwise, so a widely shared device such as a kiosk adds one edge per account.
    """
    logins = logins.filter(col("customer_id").isNotNull())
    device_accounts = (
        logins.filter(col("device_id").isNotNull())
        .select("device_id", *alias_columns(high="customer_id"))
        .distinct()
    )
    shared_devices = device_accounts.groupBy("device_id").agg(
        *alias_columns(low=F.min("high"), highest=F.max("high"))
    )
    shared_devices = shared_devices.filter(col("low") != col("highest")).drop("highest")
    components = connected_components(
        salted_join(device_accounts, shared_devices, ["device_id"])
    )
    accounts = materialize(
        logins.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .join(assignments.select("customer_id", "arm"), "customer_id", "left")
        .withColumn("component", coalesce("component", "customer_id"))
    )
    has_both_arms = (count_if(in_arm("test")) > 0) & (count_if(in_arm("control")) > 0)
    groups = accounts.groupBy("component").agg(
        *alias_columns(
            group_id=F.min("customer_id"), accounts=count("*"), mixed_arms=has_both_arms
        )
    )
    return salted_join(accounts, groups, ["component"]).select(
        "customer_id", "group_id", "accounts", "arm", "mixed_arms"
    )


def leakage_effect(panel: DataFrame, logins: DataFrame) -> DataFrame:
    """Estimate the effect and its standard error separately for ``exposed`` and unexposed customers.

    A customer is exposed if they share a device directly with someone in the other arm. Transitive
    links through other accounts, such as a guest checkout, do not count. The comparison is
    stratified by ``habit``. If coupons leak into control, the difference is smaller for exposed
    customers, and the unexposed rows give the better estimate of the effect.
    """
    panel = materialize(panel)
    device_accounts = logins.select("device_id", "customer_id").dropna().distinct()
    device_accounts = materialize(
        device_accounts.join(panel.select("customer_id", "arm"), "customer_id")
    )
    mixed_arm_devices = (
        device_accounts.groupBy("device_id")
        .agg((F.min("arm") != F.max("arm")).alias("exposed"))
        .filter("exposed")
    )
    exposed = (
        salted_join(device_accounts, mixed_arm_devices, ["device_id"])
        .select("customer_id", "exposed")
        .distinct()
    )
    customers = (
        panel.join(exposed, "customer_id", "left")
        .fillna({"exposed": False})
        .select("*", habit())
    )
    strata = arm_means(
        customers, outcome_metrics(), ["exposed", "habit"], variances=True
    )
    return pool_strata(strata, ["exposed", "metric"])
