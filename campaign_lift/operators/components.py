"""Distributed connected components for large graphs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.shipping import register_module_by_value
from campaign_lift.operators.skew import detect_hot_keys, salted_join
from campaign_lift.sources.workspace import materialize

register_module_by_value(__name__)

_PASSES_PER_DRAW = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for every ``node`` connected to another by a (``low``, ``high``) edge.

    The graph is contracted until no edges remain. Each iteration maps every node to the lowest-ranked
    node among itself and its neighbours. Most iterations rank by id, which collapses a star in one
    step. Every third ranks by a reseeded hash, removing a constant fraction of the nodes (Bögeholz,
    Brand and Todor, 2020), so the iteration count is logarithmic even for long chains. Between
    iterations, each Arrow batch of edges is reduced to star graphs, similar to a partial aggregation.
    """
    edges, label_mappings = _compact_edges(edges), []
    while not label_mappings or edges.count():
        label_mappings.append(
            materialize(_choose_representatives(edges, len(label_mappings)))
        )
        edges = _compact_edges(_relabel(edges, ["low", "high"], label_mappings[-1]))
    components = label_mappings.pop()
    while label_mappings:
        components = _relabel(label_mappings.pop(), ["component"], components)
    return components


def to_star_edges(edges: pa.Table | pa.RecordBatch) -> pa.Table:
    """Rewrite each component as a star, with one edge from its smallest node to every other node.

    Uses vectorized union-find: attach larger roots to smaller ones, then apply path compression.
    """
    endpoints = np.stack([np.asarray(edges["low"]), np.asarray(edges["high"])])
    nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoint_indices[0]] != root[endpoint_indices[1]]).any():
        np.minimum.at(
            root, root[endpoint_indices].max(axis=0), root[endpoint_indices].min(axis=0)
        )
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return pa.table(
        {"low": nodes[root[is_leaf]], "high": nodes[is_leaf]}, schema=edges.schema
    )


def _compact_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        *alias_columns(low=least("low", "high"), high=greatest("low", "high"))
    )
    return materialize(
        ordered.filter(col("low") != col("high"))
        .distinct()
        .mapInArrow(_star_edge_batches, ordered.schema)
    )


def _star_edge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from to_star_edges(batch).to_batches()


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    rank_by_hash = (iteration + 1) % _PASSES_PER_DRAW == 0
    ranked_endpoints = [
        struct(
            *alias_columns(
                lot=xxhash64(endpoint, lit(iteration)) if rank_by_hash else lit(0),
                node=endpoint,
            )
        )
        for endpoint in ("low", "high")
    ]
    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        least(*ranked_endpoints).alias("leader"),
    )
    return candidates.groupBy("node").agg(F.min("leader")["node"].alias("component"))


def _relabel(df: DataFrame, columns: Sequence[str], labels: DataFrame) -> DataFrame:
    """Replace node ids in ``columns`` with their ``component`` label, leaving unmatched ids unchanged.

    All labels are joined before any is applied, because ``salted_join`` can only spread distinct rows across partitions.
    """
    joined = df
    for column in columns:
        label_lookup = labels.toDF(column, f"{column}_label")
        joined = salted_join(
            joined, label_lookup, [column], "left", detect_hot_keys(df, [column])
        )
    return joined.withColumns(
        {column: coalesce(f"{column}_label", column) for column in columns}
    ).select(df.columns)
