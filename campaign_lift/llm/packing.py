"""Pack documents into training sequences without changing their order.

Documents are concatenated in id order. Dynamic programming selects the sequence boundaries that
minimise padding plus a penalty for every cut inside a document. A monotonic queue tracks the best
feasible start for each boundary, so the search runs in linear time.

The corpus is packed in consecutive shards of a few megabytes, each of which may leave its last
sequence partially filled. Shards depend only on ids and text sizes, so the result is deterministic
regardless of partitioning or task retries. The texts are shuffled once.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, octet_length

from campaign_lift.functions.shipping import (
    broadcast_with_code,
    register_module_by_value,
)
from campaign_lift.llm.encoding import TokenBatch, WordEncoder
from campaign_lift.llm.frames import empty_if_null
from campaign_lift.llm.strings import lengths_to_offsets, segment_ids, pack_segments
from campaign_lift.operators.running import add_running_aggregates
from campaign_lift.operators.skew import SLICE_COLUMN, add_range_slices
from campaign_lift.sources.workspace import materialize

register_module_by_value(__name__)

MAX_SHARDS = 1 << 22
"""Caps the broadcast array of shard boundaries at 32 MB. A corpus that would exceed it gets larger shards."""

PIECES_SCHEMA = """doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,
    padding long, ids binary"""

_ROW_BYTES = 16


@dataclass(frozen=True)
class PackingRule:
    """Packing settings: sequence length, end-of-document token id, and cut penalties in padding tokens.

    A cut between documents has no penalty. A sentence longer than ``forced_stride`` tokens may also
    be cut at every multiple of the stride, at a cost of ``forced_penalty``.
    """

    max_tokens: int = 2048
    end_id: int = 1
    sentence_penalty: int = 32
    forced_penalty: int = 256
    forced_stride: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.forced_stride <= self.max_tokens:
            raise ValueError("forced_stride must lie between 1 and max_tokens")


def pack_documents(
    documents: DataFrame,
    encoder: WordEncoder,
    rule: PackingRule = PackingRule(),
    shard_bytes: int = 2 << 20,
    with_ids: bool = True,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Each token is in exactly one piece.

    ``start`` is the piece's position within the ``doc_tokens`` tokens of its document, and ``offset``
    is its position within its sequence. ``ids`` holds the tokens as little-endian uint32 values and
    ``ids_crc32`` is their checksum. ``sequence_id`` increases in corpus order but is not consecutive.
    ``padding`` counts the padding tokens after the piece; sequences of power-of-two length are not padded.

    A null or empty text yields only the end-of-document token, and a long one spans several sequences.
    Rows with duplicate ids are all packed, ordered by text; rows with null ids come first.
    Ties between packings are broken in favour of later cuts. Empty input returns no rows, and other
    columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("long"), empty_if_null("text").alias("text")
    )
    spark = documents.sparkSession
    boundaries_bc = broadcast_with_code(
        spark, _compute_shard_boundaries(texts, shard_bytes)
    )
    encoder_bc = broadcast_with_code(spark, encoder)

    @arrow_udf("long")
    def get_shard_id(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries_bc.value,
                doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy(),
                "right",
            )
        )

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        pieces = _pack_shard(
            key[0].as_py(),
            shard["doc_id"],
            encoder_bc.value.encode(shard["text"]),
            rule,
        )
        return pieces if with_ids else pieces.drop_columns("ids")

    schema = PIECES_SCHEMA if with_ids else PIECES_SCHEMA.removesuffix(", ids binary")
    return (
        texts.withColumn("shard", get_shard_id("doc_id"))
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Return the cut positions that minimise padding plus penalties, always including the first and last.

    A sequence that starts at i and ends at j costs ``max_tokens - (positions[j] - positions[i])
    + penalties[j]``. The term that depends on i is a sliding-window minimum, so a monotonic queue
    of starts in increasing cost order always has the best one at the front.
    """
    queue = deque([(positions[0], positions[0], 0)])
    backpointers = [0]
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        cost, _, start = queue[0]
        backpointers.append(start)
        cost += max_tokens + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(backpointers[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _compute_shard_boundaries(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the starting ``doc_id`` of every shard except the first, based on cumulative text size."""
    row_size = octet_length("text").cast("long") + _ROW_BYTES
    doc_sizes = materialize(
        texts.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.sum(row_size).alias("bytes"))
    )
    shard_bytes = max(
        shard_bytes, (doc_sizes.agg(F.sum("bytes")).first()[0] or 0) // MAX_SHARDS + 1
    )
    sliced_sizes = add_range_slices(doc_sizes.withColumn("corpus", lit(0)), ["doc_id"])
    running_totals = add_running_aggregates(
        sliced_sizes, ["corpus"], ["doc_id"], SLICE_COLUMN, sums={"before": "bytes"}
    )
    shard_starts = running_totals.groupBy(expr(f"before div {shard_bytes}")).agg(
        F.min("doc_id").alias("doc_id")
    )
    return np.sort(shard_starts.select("doc_id").toArrow()["doc_id"].to_numpy())[1:]


def _candidate_cuts(
    doc_offsets: np.ndarray, sentence_starts: np.ndarray, rule: PackingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position at which a sequence may end, and the penalty for each."""
    natural_cuts = np.union1d(doc_offsets, sentence_starts)
    forced_offsets = lengths_to_offsets(
        (np.diff(natural_cuts) - 1) // rule.forced_stride
    )
    sentence_indices = segment_ids(forced_offsets)
    forced_cuts = natural_cuts[sentence_indices] + rule.forced_stride * (
        np.arange(len(sentence_indices)) - forced_offsets[sentence_indices] + 1
    )
    positions = np.sort(np.concatenate([natural_cuts, forced_cuts]))
    penalties = np.full(len(positions), rule.sentence_penalty)
    penalties[np.searchsorted(positions, forced_cuts)] = rule.forced_penalty
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions, penalties


def _pack_shard(
    shard_id: int, doc_ids: pa.ChunkedArray, tokens: TokenBatch, rule: PackingRule
) -> pa.Table:
    token_ids = np.insert(tokens.ids, tokens.offsets[1:], rule.end_id)
    doc_offsets = tokens.offsets + np.arange(len(tokens.offsets))
    sentence_starts = tokens.sentence_starts + np.searchsorted(
        tokens.offsets[1:], tokens.sentence_starts, "right"
    )
    positions, penalties = _candidate_cuts(doc_offsets, sentence_starts, rule)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), rule.max_tokens)
    )

    piece_offsets = np.union1d(doc_offsets, cuts)
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, piece_offsets[:-1], "right") - 1
        for bounds in (doc_offsets, cuts)
    )
    sequence_lengths = np.diff(cuts)[sequence_indices]
    needs_padding = (piece_offsets[1:] == cuts[sequence_indices + 1]) & (
        np.bitwise_count(sequence_lengths) != 1
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "ids_crc32": [
                zlib.crc32(token_ids[start:end])
                for start, end in pairwise(piece_offsets.tolist())
            ],
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": (shard_id << 32) + sequence_indices,
            "offset": piece_offsets[:-1] - cuts[sequence_indices],
            "padding": np.where(needs_padding, rule.max_tokens - sequence_lengths, 0),
            "ids": pack_segments(token_ids, piece_offsets),
        }
    )
