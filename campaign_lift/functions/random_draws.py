"""Deterministic NumPy random sampling for blocks of customers, for use on executors.

Samples depend only on the seeds, never on partitioning, so task retries produce the same results.
"""

from __future__ import annotations

import math

import numpy as np

from campaign_lift.functions.shipping import register_module_by_value

register_module_by_value(__name__)

CUSTOMERS_PER_BLOCK = 512
"""Number of customers relabelled per block. Together with the replicate count, this bounds task memory."""

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_LOOKUP_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def draw_poisson_weights(seeds: np.ndarray, num_replicates: int) -> np.ndarray:
    """Draw a row of ``num_replicates`` Poisson(1) weights per seed. Each 64-bit value yields four draws."""
    bits = (
        seeds.view(np.uint64)[:, None]
        + np.arange(1, num_replicates // 4 + 2, dtype=np.uint64) * _SPLITMIX_INCREMENT
    )
    bits = (bits ^ (bits >> 30)) * _SPLITMIX_MULTIPLIER_1
    bits = (bits ^ (bits >> 27)) * _SPLITMIX_MULTIPLIER_2
    return _POISSON_LOOKUP_TABLE.take(
        (bits ^ (bits >> 31)).view(np.uint16)[:, :num_replicates]
    )


def draw_permutation_labels(
    seed: int, group_size: int, sample_size: int, block_index: int, num_replicates: int
) -> np.ndarray:
    """Return one block's permutation labels, with a row per customer and a column per replicate.

    Each replicate uniformly samples ``sample_size`` of ``group_size`` customers without replacement.
    The group is bisected down to the requested block. Each split draws the left half's share of the
    sample from an RNG seeded by the block range, so all blocks in that range get the same split.
    """
    start = 0
    stop = math.ceil(group_size / CUSTOMERS_PER_BLOCK)
    quota = np.full(num_replicates, sample_size)
    while stop - start > 1:
        middle = (start + stop) // 2
        left_size = (middle - start) * CUSTOMERS_PER_BLOCK
        right_size = (
            min(stop * CUSTOMERS_PER_BLOCK, group_size) - middle * CUSTOMERS_PER_BLOCK
        )
        left_counts = _draw_hypergeometric(
            _create_rng(seed, start, stop), left_size, right_size, quota
        )
        start, stop, quota = (
            (start, middle, left_counts)
            if block_index < middle
            else (middle, stop, quota - left_counts)
        )
    num_rows = min(CUSTOMERS_PER_BLOCK, group_size - block_index * CUSTOMERS_PER_BLOCK)
    rng = _create_rng(seed, start, stop)
    labels = np.empty((num_rows, num_replicates), dtype=bool)
    for row in range(num_rows):
        labels[row] = rng.random(num_replicates) * (num_rows - row) < quota
        quota -= labels[row]
    return labels


def _create_rng(seed: int, start: int, stop: int) -> np.random.Generator:
    return np.random.default_rng([start, stop, seed % 2**64])


def _draw_hypergeometric(
    rng: np.random.Generator, left_size: int, right_size: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Draw exact hypergeometric counts of items sampled from the left group, for any population size.

    Sampling is equivalent to taking the items with the smallest independent uniform keys. Two binomial
    draws count the items in each group below an estimated cutoff. If they exceed the remaining sample
    size, the search narrows to those items. Otherwise all are accepted and it continues with the rest.
    """
    populations = np.tile([[left_size], [right_size]], len(sample_sizes))
    remaining = sample_sizes.copy()
    left_counts = np.zeros_like(sample_sizes)
    pending = np.arange(len(sample_sizes))
    while len(pending):
        below_cutoff = rng.binomial(populations, remaining / populations.sum(axis=0))
        accepted = below_cutoff.sum(axis=0) <= remaining
        left_counts[pending] += below_cutoff[0] * accepted
        populations = np.where(accepted, populations - below_cutoff, below_cutoff)
        remaining = remaining - below_cutoff.sum(axis=0) * accepted
        pending = pending[remaining > 0]
        populations = populations[:, remaining > 0]
        remaining = remaining[remaining > 0]
    return left_counts
