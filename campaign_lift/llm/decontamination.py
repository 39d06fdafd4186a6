"""Detect benchmark contamination in training text with spaced seeds, using only native Spark expressions.

A seed hashes the words at a mask's 1 positions and skips its 0 positions, so it tolerates word
substitutions (Ma, Tromp and Li, 2002). Corpus seeds are joined to benchmark seeds, and each
candidate match is verified by comparing the surrounding context word by word.

The corpus is scanned once and never shuffled. A bounded-size Bloom filter drops almost all corpus
seeds during the scan, so only candidates and their context words reach the join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from campaign_lift.functions.columns import explode_range, alias_columns
from campaign_lift.llm.expressions import let
from campaign_lift.llm.frames import IdSet, empty_if_null
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.workspace import materialize

BLOOM_FILTER_SLOTS = 1 << 22
"""Maximum rows in the broadcast Bloom filter. Gives a 1% false positive rate at 20 million benchmark seeds."""


def _mask_positions(mask: str) -> list[int]:
    return [i for i, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for an overlap: ``window`` aligned words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than ``min_item_words``
    are too common to indicate contamination and never match. The masks must be lossless: for any
    set of substituted positions, at least one mask placement in the window must avoid all of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "110010111")
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if self.min_item_words < self.shortest_mask:
            raise ValueError(
                f"no mask fits into an item of {self.min_item_words} words"
            )
        placements = [
            {shift + i for i in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                placement.isdisjoint(substituted_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks would miss an overlap with substitutions at {substituted_positions}"
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest_mask


def find_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping (``doc_id``, ``item_id``) pair.

    ``first_word`` and ``end_word`` (zero-based, end-exclusive) span the document's matching windows,
    and ``substitutions`` is the minimum across those windows. Words are lowercased runs of letters
    and digits, so matching ignores differences in whitespace and punctuation.

    Null and empty texts never match, and long texts are not truncated. Rows with the same id,
    including null, are searched separately and aggregated together. The result is empty if either
    input is empty, and extra columns are ignored.
    """
    benchmark_seeds_df = materialize(_generate_benchmark_seeds(benchmark_df, rule))
    bloom_df = benchmark_seeds_df.groupBy(_bloom_slot().alias("slot")).agg(
        bit_or(_bloom_bitmask()).alias("bits")
    )
    may_match = (_bloom_slot() == col("slot")) & (
        col("bits").bitwiseAND(_bloom_bitmask()) == _bloom_bitmask()
    )
    candidates_df = materialize(
        _generate_seeds(documents_df, "doc_id", rule)
        .join(broadcast(bloom_df), may_match, "left_semi")
        .select("doc_id", "position", "seed", _seed_context(rule).alias("context"))
    )
    return (
        salted_join(candidates_df, benchmark_seeds_df, ["seed"])
        .select("doc_id", "item_id", "width", inline(_matching_windows(rule)))
        .groupBy("doc_id", "item_id")
        .agg(
            *alias_columns(
                first_word=F.min("start"),
                end_word=F.max(col("start") + col("width")),
                substitutions=F.min("substitutions"),
            )
        )
    )


def flag_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per distinct ``doc_id`` with a ``contaminated`` flag, matched item count and word range.

    Edge cases are handled as in ``find_overlaps``. If the benchmark is empty, no document is flagged.
    """
    overlaps_df = find_overlaps(documents_df, benchmark_df, rule)
    num_items = count("first_word")
    return (
        documents_df.select("doc_id")
        .unionByName(overlaps_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            *alias_columns(
                contaminated=num_items > 0,
                n_items=num_items,
                first_word=F.min("first_word"),
                end_word=F.max("end_word"),
            )
        )
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` overlaps any benchmark item, preserving all columns."""
    return IdSet(find_overlaps(documents_df, benchmark_df, rule), "doc_id").remove(
        documents_df
    )


def _generate_seeds(
    texts_df: DataFrame, id_column: str, rule: OverlapRule
) -> DataFrame:
    """Generate one seed row per word position and mask.

    ``words`` is left-padded with ``rule.lead`` nulls so that contexts align. Spark's generated code
    passes the array by reference, so it is not copied per row.
    """
    words = array_remove(
        split(lower(empty_if_null("text")), r"[^\p{L}\p{M}\p{N}]+"), ""
    )
    padding = array_repeat(lit(None).cast("string"), rule.lead)
    seeds = [
        xxhash64(
            lit(mask_index),
            *[
                get("words", col("position") + (rule.lead + i))
                for i in _mask_positions(mask)
            ],
        )
        for mask_index, mask in enumerate(rule.masks)
    ]
    return (
        texts_df.select(id_column, concat(padding, words).alias("words"))
        .select(
            "*", explode_range(lit(0), size("words") - rule.window).alias("position")
        )
        .select("*", posexplode(array(*seeds)).alias("mask", "seed"))
    )


def _seed_context(rule: OverlapRule) -> Column:
    """Return the slice of words covering every window that can contain the seed."""
    return F.slice("words", col("position") + 1, rule.lead + rule.window)


def _generate_benchmark_seeds(benchmark_df: DataFrame, rule: OverlapRule) -> DataFrame:
    num_words = size("words") - rule.lead
    mask_length = get(lit([len(mask) for mask in rule.masks]), col("mask"))
    return (
        _generate_seeds(benchmark_df, "item_id", rule)
        .filter(
            (num_words >= rule.min_item_words)
            & (col("position") + mask_length <= num_words)
        )
        .select(
            "seed",
            "item_id",
            *alias_columns(
                item_context=_seed_context(rule),
                width=least(num_words, lit(rule.window)),
            ),
        )
        .distinct()
    )


def _bloom_slot() -> Column:
    return col("seed").bitwiseAND(BLOOM_FILTER_SLOTS - 1)


def _bloom_bitmask() -> Column:
    """Return a mask of the three bits that a seed sets in its Bloom filter slot."""
    return reduce(
        Column.bitwiseOR,
        [
            expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
            for shift in (40, 46, 52)
        ],
    )


def _matching_windows(rule: OverlapRule) -> Column:
    """Return ``start`` and ``substitutions`` for each window around a seed match that satisfies the rule."""
    width = col("width")
    max_substitutions = when(width == rule.window, rule.substitutions).otherwise(0)
    # Out-of-bounds positions in either text get a penalty large enough to reject the window.
    mismatch_costs = zip_with(
        "context",
        "item_context",
        lambda doc_word, item_word: coalesce(
            (doc_word != item_word).cast("int"), lit(rule.window)
        ),
    )

    def score_windows(costs: Column) -> Column:
        def score_window(shift: Column) -> Column:
            window_costs = F.slice(costs, shift + 1, width)
            substitutions = when(
                shift + width <= size(costs),
                aggregate(window_costs, lit(0), lambda acc, x: acc + x),
            )
            return struct(
                *alias_columns(
                    start=col("position") - rule.lead + shift,
                    substitutions=substitutions,
                )
            )

        return transform(sequence(lit(0), lit(rule.lead)), score_window)

    return F.filter(
        let(mismatch_costs, score_windows),
        lambda window: window["substitutions"] <= max_substitutions,
    )
