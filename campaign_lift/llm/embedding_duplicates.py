"""Cluster near-duplicate embeddings using multi-probe E8 lattice hashing.

Identical vectors are deduplicated first. Each distinct vector is indexed in one home cell per hash
table and also probes a few neighbouring cells. Only cell keys are shuffled at that stage; vectors
are joined in only for cells with a collision. Within those cells, query vectors and indexed vectors
are compared by exact cosine similarity in tiles of bounded size.

Each pair is counted once, in the first table where the vector with the smaller id probes the other's
home cell. Tiles can therefore return counts and a spanning forest without materializing pairs as
rows. Exact counts take quadratic time in the size of a cluster of distinct near-duplicates, with
the work distributed across its tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from campaign_lift.functions.arithmetic import zero_if_null
from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.shipping import register_module_by_value
from campaign_lift.llm.frames import fingerprint, deduplicate_by_id
from campaign_lift.llm.lattice import LatticeIndex
from campaign_lift.llm.tiles import min_node_per_component, group_into_tiles
from campaign_lift.operators.components import to_star_edges
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.workspace import materialize

register_module_by_value(__name__)

_VECTOR_BATCH_SIZE = 256


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    index: LatticeIndex = LatticeIndex(),
    tile_vectors: int = 512,
) -> DataFrame:
    """Return one row per ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors with the same ``label`` and dimension are linked if they collide in the index and their
    double-precision cosine similarity is at least ``threshold``. The default index has over 99% recall
    at the threshold, and higher recall for more similar pairs. Identical vectors are always linked.
    Each connected component is identified by its smallest id, which is the one kept.

    A vector has no links if it or its label is null, or if it is empty, all zeros, or contains a null
    or non-finite element. Rows are deduplicated by id, keeping the smallest label and vector, and
    rows with a null id are dropped because they cannot be identified. The threshold is inclusive,
    empty input produces empty output, and extra columns are ignored.
    """
    vectors_df = embeddings_df.select(
        "label",
        *alias_columns(
            node=col("vec_id").cast("long"),
            vector=col("embedding").cast("array<double>"),
        ),
    ).dropna(subset="node")
    vectors_df = deduplicate_by_id(vectors_df, "node", "label", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    vectors_df = vectors_df.withColumn(
        "content", when(is_valid, fingerprint("label", "vector"))
    )

    distinct_df = (
        vectors_df.filter(is_valid)
        .groupBy("content", "vector", xxhash64("label", size("vector")).alias("space"))
        .agg(*alias_columns(node=F.min("node"), copies=count("*")))
    )
    hashed_df = materialize(
        distinct_df.mapInArrow(
            lambda batches: _assign_cells(batches, index, threshold),
            f"{distinct_df.schema.toDDL()}, cells array<long>",
        )
    )
    is_home_cell = col("slot") % (index.probes + 1) == 0
    join_sides = when(is_home_cell, lit([True, False])).otherwise(lit([True]))
    bucket_members_df = hashed_df.select(
        "node", posexplode("cells").alias("slot", "bucket")
    ).select("bucket", "node", *alias_columns(is_left=explode(join_sides), load=lit(1)))
    tile_links_df = materialize(
        group_into_tiles(
            bucket_members_df,
            hashed_df.select("node", "copies", "vector", "cells"),
            tile_vectors,
        ).applyInArrow(
            lambda tile: _link_tile_vectors(tile, index, threshold),
            "node long, links long, root long",
        )
    )

    components_df = (
        hashed_df.select("content", "node", "copies")
        .join(
            tile_links_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(
            min_node_per_component(
                tile_links_df.select(*alias_columns(low="root", high="node"))
            ),
            "node",
            "left",
        )
        .select(
            "content",
            *alias_columns(
                n_links=col("copies") - 1 + zero_if_null("links"),
                component_id=coalesce("smallest", "node"),
            ),
        )
    )
    component_id = coalesce("component_id", "node")
    return salted_join(
        materialize(vectors_df.select("node", "content")),
        components_df,
        ["content"],
        "left",
    ).select(
        *alias_columns(
            vec_id="node",
            n_links=zero_if_null("n_links"),
            component_id=component_id,
            kept=col("node") == component_id,
        )
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms after exact power-of-two scaling to prevent overflow."""
    matrix = _to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_cells(
    batches: Iterable[pa.RecordBatch], index: LatticeIndex, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in pc.unique(dims):
            same_dim_batch = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim_batch), _VECTOR_BATCH_SIZE):
                chunk = same_dim_batch.slice(start, _VECTOR_BATCH_SIZE)
                keys = index.cells(
                    np.divide(*_rescale_vectors(chunk["vector"])), threshold
                ).reshape(len(chunk), -1)
                keys += chunk["space"].to_numpy()[:, None]
                offsets = np.arange(len(chunk) + 1) * keys.shape[1]
                yield chunk.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, keys.ravel())
                )


def _link_tile_vectors(
    tile: pa.Table, index: LatticeIndex, threshold: float
) -> pa.Table:
    """Return each linked vector's number of matching rows and its component ``root`` within this tile."""
    queries = tile.filter(tile["is_left"])
    indexed = tile.filter(pc.invert(tile["is_left"]))
    rows, columns = _find_new_pairs(queries, indexed, index, threshold)
    edges = pa.table(
        {"low": queries["node"].take(rows), "high": indexed["node"].take(columns)}
    )
    nodes, endpoints = np.unique(
        np.concatenate([edges["low"].to_numpy(), edges["high"].to_numpy()]),
        return_inverse=True,
    )
    weights = np.concatenate(
        [indexed["copies"].to_numpy()[columns], queries["copies"].to_numpy()[rows]]
    )
    star_edges = to_star_edges(edges)
    roots = nodes.copy()
    roots[np.searchsorted(nodes, star_edges["high"].to_numpy())] = star_edges[
        "low"
    ].to_numpy()
    return pa.table(
        {
            "node": nodes,
            "links": np.bincount(endpoints, weights).astype(np.int64),
            "root": roots,
        }
    )


def _find_new_pairs(
    queries: pa.Table, indexed: pa.Table, index: LatticeIndex, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs that meet the threshold and did not collide in an earlier hash table."""
    if not len(queries) or not len(indexed):
        return np.zeros(0, int), np.zeros(0, int)
    (left, left_norms), (right, right_norms) = _rescale_vectors(
        queries["vector"]
    ), _rescale_vectors(indexed["vector"])
    is_similar = left @ right.T / (left_norms * right_norms.T) >= threshold
    rows, columns = np.nonzero(
        is_similar & (queries["node"].to_numpy()[:, None] < indexed["node"].to_numpy())
    )
    probed_cells = _to_matrix(queries["cells"]).reshape(len(queries), index.tables, -1)
    home_cells = _to_matrix(indexed["cells"])[:, :: index.probes + 1]
    for earlier_table in range(
        home_cells[0].tolist().index(indexed["bucket"][0].as_py())
    ):
        is_new_pair = (
            probed_cells[rows, earlier_table]
            != home_cells[columns, earlier_table, None]
        ).all(axis=1)
        rows = rows[is_new_pair]
        columns = columns[is_new_pair]
    return rows, columns
