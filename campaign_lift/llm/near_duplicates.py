"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Remove exact duplicates, so each distinct text is processed and counted once.
2. Compute each shingle's exact document frequency. Packed per-block counts are shuffled by hash
   range, summed and returned to their blocks. A shingle that occurs in every text therefore
   costs one entry per block, and the vocabulary is never broadcast.
3. Compute signatures with improved consistent weighted sampling and split them into LSH bands.
4. Verify each bucket member against the bucket's pivot by weighted Jaccard similarity, which
   resolves a group of near duplicates in linear time. Members that do not match the pivot are
   compared with all other members, in tiles, so no candidate pair is missed.
5. Take the connected components of the verified edges as the duplicate classes.

Shingles unique to one text cannot contribute to an intersection. This gives an upper bound on that
text's similarity to any other, so most texts skip steps 3 and 4 without losing any edges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.shipping import register_module_by_value
from campaign_lift.llm.frames import (
    IdSet,
    fingerprint,
    deduplicate_by_id,
    empty_if_null,
)
from campaign_lift.llm.shingles import (
    WeightedSets,
    band_keys,
    intersection_weights,
    count_shingles,
    weighted_minhash,
)
from campaign_lift.llm.strings import (
    lengths_to_offsets,
    segment_ids,
    pack_segments,
    segment_sums,
    unpack_segments,
)
from campaign_lift.llm.tiles import min_node_per_component, group_into_tiles
from campaign_lift.operators.components import to_star_edges
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.workspace import materialize

register_module_by_value(__name__)

_ROW_BYTES = 32
_MIN_LOAD = 256
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle weighting and LSH settings for near-duplicate detection.

    A shingle's weight is its term frequency times ``idf_floor + (1 - idf_floor) * log((N + 1) / df) /
    log(N + 1)``, where df is its document frequency among the N distinct texts. A floor of 0 gives
    standard TF-IDF, under which a heavily copied page stops matching its own variants.

    A pair becomes a candidate with probability ``1 - (1 - similarity ** rows) ** bands``. With the
    defaults, that is 99.8% at the threshold and 99.99% at 0.85 or above.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    rows: int = 6
    idf_floor: float = 0.5

    def idf(self, doc_freqs: np.ndarray, num_texts: int) -> np.ndarray:
        return 1 - (1 - self.idf_floor) * np.log(doc_freqs) / math.log(num_texts + 1)


def find_near_duplicate_classes(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 4 << 20,
    tile_shingles: int = 100_000,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` (the smallest id in its component) and a ``kept`` flag.

    Words are lower-cased runs of letters and digits. A text shorter than a shingle forms one shingle,
    a text without words matches only exact duplicates, and null text is treated as empty. Long texts
    are not truncated. The threshold is inclusive. Rows are deduplicated by id, keeping the text that
    sorts first; rows with a null id cannot be identified and are excluded. Empty input returns no
    rows, and extra columns are ignored.

    ``block_bytes`` and ``tile_shingles`` control task size and do not affect the result.
    """
    texts = documents.select(
        *alias_columns(node=col("doc_id").cast("long"), text=empty_if_null("text"))
    ).dropna()
    texts = deduplicate_by_id(texts, "node", "text")
    row_bytes = octet_length("text").cast("long") + _ROW_BYTES
    metadata = materialize(
        texts.select(
            "node", *alias_columns(content=fingerprint("text"), bytes=row_bytes)
        )
    )
    canonical_ids = metadata.groupBy("content").agg(F.min("node").alias("original"))
    metadata = materialize(
        salted_join(metadata, canonical_ids, ["content"]).drop("content")
    )

    is_duplicate = col("node") != col("original")
    num_texts, total_bytes = (
        metadata.filter(~is_duplicate).agg(count("*"), F.sum("bytes")).first()
    )
    distinct_texts = IdSet(metadata.filter(is_duplicate), "node").remove(texts)
    signatures = materialize(
        _compute_signatures(
            distinct_texts, num_texts, (total_bytes or 0) // block_bytes + 1, config
        )
    )
    components = min_node_per_component(
        _find_verified_edges(signatures, config.threshold - _TOLERANCE, tile_shingles)
    )

    class_id = coalesce("smallest", "original")
    return salted_join(
        metadata, components.withColumnRenamed("node", "original"), ["original"], "left"
    ).select(
        *alias_columns(doc_id="node", class_id=class_id, kept=col("node") == class_id)
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all columns, per class from ``find_near_duplicate_classes``. Rows with a null id are kept."""
    duplicate_ids = IdSet(
        find_near_duplicate_classes(documents, config).filter(~col("kept")), "doc_id"
    )
    return deduplicate_by_id(duplicate_ids.remove(documents), "doc_id", "text")


def _compute_signatures(
    texts: DataFrame, num_texts: int, num_blocks: int, config: SimilarityConfig
) -> DataFrame:
    """Compute LSH band keys and shared shingles for the texts that could reach the threshold."""

    def count_block_shingles(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        hashes, doc_freqs = np.unique(
            count_shingles(block["text"], config.shingle_words).hashes,
            return_counts=True,
        )
        ranges, sizes = np.unique(
            (hashes >> np.uint64(32)) * np.uint64(num_blocks) >> np.uint64(32),
            return_counts=True,
        )
        offsets = lengths_to_offsets(sizes)
        return pa.table(
            {
                "block": pa.repeat(key[0], len(ranges)),
                "hash_range": ranges.astype(np.int64),
                "hashes": pack_segments(hashes, offsets),
                "holders": pack_segments(doc_freqs.astype(np.uint32), offsets),
            }
        )

    def minhash_block(block: pa.Table, shingle_totals: pa.Table) -> pa.Table:
        return _compute_block_signatures(
            block, shingle_totals.sort_by("hash_range"), num_texts, config
        )

    by_block = texts.withColumn(
        "block", pmod(xxhash64("node"), lit(num_blocks))
    ).groupBy("block")
    schema = "block long, hash_range long, hashes binary, holders binary"
    shingle_totals = (
        by_block.applyInArrow(count_block_shingles, schema)
        .groupBy("hash_range")
        .applyInArrow(_count_shared_shingles, schema)
    )
    return by_block.cogroup(shingle_totals.groupBy("block")).applyInArrow(
        minhash_block,
        "node long, bands array<long>, total double, private double, hashes binary, weights binary",
    )


def _count_shared_shingles(cells: pa.Table) -> pa.Table:
    """Sum document frequencies in one hash range and return each block's shingles that occur in multiple texts."""
    hashes, offsets = unpack_segments(cells["hashes"], np.uint64)
    shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(
        shingle_ids, unpack_segments(cells["holders"], np.uint32)[0]
    )[shingle_ids]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    value_columns = {
        "hashes": pack_segments(hashes[shared_indices], offsets),
        "holders": pack_segments(doc_freqs[shared_indices], offsets),
    }
    key_columns = {name: cells[name] for name in ("block", "hash_range")}
    return pa.table(key_columns | value_columns).filter(np.diff(offsets) > 0)


def _compute_block_signatures(
    block: pa.Table, shingle_totals: pa.Table, num_texts: int, config: SimilarityConfig
) -> pa.Table:
    hashes, term_freqs, offsets = count_shingles(block["text"], config.shingle_words)
    lookup_indices = (
        pc.index_in(
            hashes, pa.array(unpack_segments(shingle_totals["hashes"], np.uint64)[0])
        )
        .fill_null(-1)
        .to_numpy()
    )
    # Unmatched shingles (index -1) occur in only one text, so append a document frequency of 1 for them.
    idf = config.idf(
        np.append(unpack_segments(shingle_totals["holders"], np.float64)[0], 1),
        num_texts,
    )
    weights = (term_freqs * idf[lookup_indices]).astype(np.float32)
    total_weight = segment_sums(weights.astype(np.float64), offsets)
    unique_weight = segment_sums(
        weights.astype(np.float64) * (lookup_indices < 0), offsets
    )
    candidate_mask = (total_weight > 0) & (
        total_weight - unique_weight >= (config.threshold - _TOLERANCE) * total_weight
    )

    num_samples = config.bands * config.rows
    bands = [
        band_keys(
            weighted_minhash(hashes[start:end], weights[start:end], num_samples),
            config.bands,
        )
        for (start, end), is_candidate in zip(
            pairwise(offsets), candidate_mask, strict=True
        )
        if is_candidate
    ]
    shared_indices = np.flatnonzero(
        (lookup_indices >= 0) & candidate_mask[segment_ids(offsets)]
    )
    shared_offsets = np.append(
        np.searchsorted(shared_indices, offsets[:-1][candidate_mask]),
        len(shared_indices),
    )
    return pa.table(
        {
            "node": block["node"].filter(candidate_mask),
            "bands": pa.array(bands, pa.list_(pa.int64())),
            "total": total_weight[candidate_mask],
            "private": unique_weight[candidate_mask],
            "hashes": pack_segments(hashes[shared_indices], shared_offsets),
            "weights": pack_segments(weights[shared_indices], shared_offsets),
        }
    )


def _find_verified_edges(
    signatures: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs that share a bucket and reach the threshold."""
    load = greatest(octet_length("hashes") / 8, lit(_MIN_LOAD))
    members = materialize(
        signatures.select(
            "node",
            "total",
            "private",
            *alias_columns(load=load, bucket=explode("bands")),
        )
    )
    # Use the member with the lowest unique-shingle weight as the pivot: it is the most likely source of the others.
    pivots = members.groupBy("bucket").agg(
        *alias_columns(pivot=F.min(struct("private", "node", "load")), size=count("*"))
    )
    can_reach_threshold = col("total") - col("private") >= threshold * (
        col("total") + col("pivot.private")
    )
    members = materialize(
        salted_join(members, pivots.filter(col("size") > 1), ["bucket"])
        .filter(can_reach_threshold & (col("node") != col("pivot.node")))
        .select(
            "bucket",
            "node",
            "load",
            *alias_columns(pivot="pivot.node", pivot_load="pivot.load"),
        )
    )
    vectors = signatures.select("node", "total", "hashes", "weights")

    left = members.select(
        *alias_columns(
            bucket="pivot", node="pivot", load="pivot_load", is_left=lit(True)
        )
    )
    right = members.select("pivot", "node", "load", lit(False))
    pivot_edges = materialize(
        group_into_tiles(
            materialize(left.union(right).distinct()), vectors, tile_shingles
        ).applyInArrow(
            lambda tile: _find_similar_pairs(tile, threshold), "low long, high long"
        )
    )

    pivot_matches = pivot_edges.select(
        *alias_columns(pivot="low", node="high", settled=lit(True))
    )
    sides = when(col("settled"), lit([False])).otherwise(lit([True, False]))
    non_pivots = members.join(pivot_matches, ["pivot", "node"], "left")
    non_pivots = materialize(
        non_pivots.select("bucket", "node", "load", explode(sides).alias("is_left"))
    )
    non_pivot_edges = group_into_tiles(non_pivots, vectors, tile_shingles).applyInArrow(
        lambda tile: to_star_edges(_find_similar_pairs(tile, threshold)),
        "low long, high long",
    )
    return pivot_edges.union(non_pivot_edges)


def _find_similar_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Find pairs of left (``low``) and right (``high``) texts whose weighted Jaccard similarity reaches the threshold."""
    left = tile.filter(tile["is_left"])
    right = tile.filter(pc.invert(tile["is_left"]))
    intersection = intersection_weights(
        _unpack_weighted_sets(left), _unpack_weighted_sets(right)
    )
    union = left["total"].to_numpy()[:, None] + right["total"].to_numpy() - intersection
    left_indices, right_indices = np.nonzero(intersection >= threshold * union)
    return pa.table(
        {
            "low": left["node"].take(left_indices),
            "high": right["node"].take(right_indices),
        }
    )


def _unpack_weighted_sets(vectors: pa.Table) -> WeightedSets:
    hashes, offsets = unpack_segments(vectors["hashes"], np.uint64)
    return WeightedSets(
        hashes, unpack_segments(vectors["weights"], np.float32)[0], offsets
    )
