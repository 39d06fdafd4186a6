"""Exact nearest-neighbour matching on purchase history, without a cross join of customers.

Customers are deduplicated into points by lifecycle, order count and spend. Within a lifecycle, a
``line`` is the set of points with the same order count. On each line, sorting by spend finds the
nearest controls directly below and above a test point. The point's own line is searched first, and
that distance is an upper bound used to prune the other lines. For most points, all are pruned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    transform,
    when,
)

from campaign_lift.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    log_scale_bucket,
    zero_if_null,
    safe_divide,
)
from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.segments import in_arm
from campaign_lift.operators.running import add_running_aggregates
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.workspace import materialize

_MATCH_FEATURES = ["lifecycle", "history_orders", "history_gmv"]


def nearest_history_match(customers: DataFrame, order_weight: int = 40) -> DataFrame:
    """Find the nearest control customers with the same lifecycle for each test customer.

    ``customers`` must have ``customer_id``, ``arm``, ``lifecycle``, ``history_orders``,
    ``history_gmv`` and ``post_orders``. The distance is the absolute spend difference plus
    ``order_weight`` times the absolute order count difference. Matching is with replacement.
    ``tied`` counts the controls at the minimum distance; the result includes their smallest ID
    and their mean campaign order count.
    """
    customers = materialize(
        customers.select("customer_id", "arm", *_MATCH_FEATURES, "post_orders")
    )
    test_customers = customers.filter(in_arm("test")).select(
        *alias_columns(test_id="customer_id"), *_MATCH_FEATURES
    )
    controls = (
        customers.filter(in_arm("control"))
        .groupBy("lifecycle", *alias_columns(line="history_orders"), "history_gmv")
        .agg(
            *alias_columns(
                tied=count("*"),
                control_id=F.min("customer_id"),
                post_orders=F.sum("post_orders"),
            )
        )
    )
    test_points = test_customers.select(*_MATCH_FEATURES).distinct()
    same_line_matches = materialize(
        _find_adjacent_controls(
            test_points.withColumn("line", col("history_orders")), controls
        )
    )
    other_line_matches = _find_adjacent_controls(
        _find_candidate_lines(same_line_matches, controls, order_weight), controls
    )

    distance = (_distance_to_line(col("line"), order_weight) + col("gap")).cast(
        MONEY_TOTAL_TYPE
    )
    nearest_matches = (
        same_line_matches.unionByName(other_line_matches)
        .filter(col("gap").isNotNull())
        .groupBy(*_MATCH_FEATURES, distance.alias("distance"))
        .agg(
            *alias_columns(
                tied=F.sum("tied"),
                control_id=F.min("control_id"),
                post_orders=F.sum("post_orders"),
            )
        )
        .groupBy(*_MATCH_FEATURES)
        .agg(
            F.min(struct("distance", "tied", "control_id", "post_orders")).alias("best")
        )
    )
    return salted_join(test_customers, nearest_matches, _MATCH_FEATURES, "left").select(
        "test_id",
        "best.control_id",
        "best.distance",
        *alias_columns(
            tied=zero_if_null("best.tied"),
            control_post_orders=safe_divide("best.post_orders", "best.tied"),
        ),
    )


def _distance_to_line(line: Column, order_weight: int) -> Column:
    """Return the weighted order count difference between a test point and a line."""
    return order_weight * F.abs(line - col("history_orders"))


def _find_adjacent_controls(probes: DataFrame, controls: DataFrame) -> DataFrame:
    """Return two rows per probe: the nearest control point on its line in each direction, with its ``gap``.

    Negating the spend lets the same running maximum search in both directions.
    """
    position = col("side") * col("history_gmv")
    all_points = (
        controls.withColumn("is_probe", lit(False))
        .unionByName(probes.withColumn("is_probe", lit(True)), allowMissingColumns=True)
        .withColumn("side", explode(lit([1, -1])))
        .withColumns({"position": position, "band": log_scale_bucket(position)})
        # A control with equal spend sorts before the probe on one side only, so it is counted once.
        .withColumn("sorts_last", col("is_probe") == (col("side") == 1))
    )
    control = when(
        ~col("is_probe"), struct("position", "tied", "control_id", "post_orders")
    )
    with_neighbours = add_running_aggregates(
        all_points,
        ["lifecycle", "line", "side"],
        ["position", "sorts_last"],
        "band",
        maxima={"found": control},
    )
    gap = (col("position") - col("found.position")).alias("gap")
    return with_neighbours.filter("is_probe").select(
        *_MATCH_FEATURES,
        "line",
        gap,
        "found.tied",
        "found.control_id",
        "found.post_orders",
    )


def _find_candidate_lines(
    same_line_matches: DataFrame, controls: DataFrame, order_weight: int
) -> DataFrame:
    """Find the other lines that could contain a nearest control for each test point.

    Each line's endpoints are actual controls, so they give an upper bound on the minimum distance
    even when the point's own line is empty. They also give a lower bound on the distance to that line.
    """
    # The collected arrays stay small: k distinct order counts require at least k * (k - 1) / 2 orders.
    line_ranges = (
        controls.groupBy("lifecycle", "line")
        .agg(*alias_columns(low=F.min("history_gmv"), high=F.max("history_gmv")))
        .groupBy("lifecycle")
        .agg(collect_list(struct("line", "low", "high")).alias("lines"))
    )
    spend = col("history_gmv")

    def compute_upper_bound(line: Column) -> Column:
        endpoint_distance = least(
            F.abs(spend - line["low"]), F.abs(spend - line["high"])
        )
        return _distance_to_line(line["line"], order_weight) + endpoint_distance

    def is_candidate(line: Column) -> Column:
        range_distance = greatest(line["low"] - spend, spend - line["high"], lit(0))
        lower_bound = _distance_to_line(line["line"], order_weight) + range_distance
        return (line["line"] != col("history_orders")) & (lower_bound <= col("bound"))

    unresolved_points = (
        same_line_matches.groupBy(*_MATCH_FEATURES)
        .agg(F.min("gap").alias("gap"))
        .filter(col("gap").isNull() | (col("gap") >= order_weight))
    )
    return (
        salted_join(unresolved_points, line_ranges, ["lifecycle"])
        .withColumn(
            "bound", least("gap", array_min(transform("lines", compute_upper_bound)))
        )
        .select(
            *_MATCH_FEATURES,
            explode(F.filter("lines", is_candidate)["line"]).alias("line"),
        )
    )
