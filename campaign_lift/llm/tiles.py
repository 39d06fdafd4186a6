"""Compare hash bucket members pairwise in bounded-size tasks, and group the matches into connected components.

Candidate pairs are never materialised as rows. Each bucket is partitioned into tiles that pair a block
of left members with a block of right members, and a task returns at most one edge per tile member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, pmod, when, xxhash64

from campaign_lift.functions.columns import explode_range, alias_columns
from campaign_lift.operators.components import connected_components
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.workspace import materialize


def group_into_tiles(
    members: DataFrame, payloads: DataFrame, block_load: int
) -> GroupedData:
    """Group payloads so that every pair of left and right members of a bucket appears in exactly one group.

    Args:
        members: Rows of (``bucket``, ``node``, ``is_left``, ``load``), which are read several times.
            A node may be on both sides.
        payloads: One row per ``node``, with the columns needed for the comparison.
        block_load: Approximate total ``load`` on each side of a tile.
    """

    def count_blocks(side_filter: Column) -> Column:
        return ceil(
            F.sum(when(side_filter, least("load", lit(block_load)))) / block_load
        )

    is_left = col("is_left")
    grid_shapes = (
        members.groupBy("bucket")
        .agg(
            *alias_columns(
                rows=count_blocks(is_left),
                columns=count_blocks(~is_left),
                several=F.min("node") < F.max("node"),
            )
        )
        .filter(col("several") & (col("rows") > 0) & (col("columns") > 0))
    )
    enriched_members = salted_join(members, grid_shapes, ["bucket"]).join(
        payloads, "node"
    )
    block_id = pmod(
        xxhash64("node"), when(is_left, col("rows")).otherwise(col("columns"))
    )
    opposite_block_id = explode_range(
        lit(0), when(is_left, col("columns")).otherwise(col("rows")) - 1
    )
    tile_id = when(is_left, block_id * col("columns") + col("across")).otherwise(
        col("across") * col("columns") + block_id
    )
    return (
        enriched_members.withColumn("across", opposite_block_id)
        .select("bucket", tile_id.alias("tile"), "is_left", *payloads.columns)
        .groupBy("bucket", "tile")
    )


def min_node_per_component(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``low``, ``high``) edges to the ``smallest`` node in its connected component."""
    components = materialize(connected_components(edges))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return salted_join(components, min_nodes, ["component"]).select("node", "smallest")
