"""Word shingles, their weighted MinHash signatures and their weighted Jaccard similarity, inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from campaign_lift.functions.shipping import register_module_by_value
from campaign_lift.llm.strings import (
    GOLDEN_GAMMA,
    Texts,
    mix64,
    lengths_to_offsets,
    plain_words,
    segment_sums,
)

register_module_by_value(__name__)

_SHINGLE_BATCH_SIZE = 256
_UNIFORM_BITS = 21


class WeightedSets(NamedTuple):
    """Several weighted sets end to end: each one's distinct ``hashes``, their ``weights``, and the offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def count_shingles(texts: Texts, size: int) -> WeightedSets:
    """How often each run of ``size`` words occurs in each text. A text with fewer words is one shingle."""
    words = plain_words(texts)
    word_counts = np.diff(words.offsets)
    # Zeros between the texts keep shingles apart and complete those of short texts.
    spaced = np.insert(words.hashes(), np.repeat(words.offsets[1:], size - 1), 0)
    codes = np.zeros(max(len(spaced) - size + 1, 0), np.uint64)
    for shift in range(size):
        codes *= GOLDEN_GAMMA
        codes += spaced[shift : shift + len(codes)]
    codes = mix64(codes)
    firsts = words.offsets[:-1] + (size - 1) * np.arange(len(word_counts))
    lengths = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    ranges = zip(firsts.tolist(), (firsts + lengths).tolist(), strict=True)
    hashes = np.concatenate([codes[:0], *(np.sort(codes[a:b]) for a, b in ranges)])
    offsets = lengths_to_offsets(lengths)
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    runs = np.flatnonzero(is_new)
    return WeightedSets(
        hashes[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)
    )


def weighted_minhash(
    hashes: np.ndarray, weights: np.ndarray, samples: int
) -> np.ndarray:
    """Improved consistent weighted sampling (Ioffe, 2010) of one set with positive weights.

    Two sets agree in a sample with a chance equal to their weighted Jaccard similarity. The random
    variates come from a hash of the element and the sample's number, so all tasks draw the same.
    """
    seeds = mix64(np.arange(1, samples + 1, dtype=np.uint64) * GOLDEN_GAMMA)[:, None]
    rows = np.arange(samples)
    least = np.full(samples, np.inf, np.float32)
    signature = np.zeros(samples, np.uint64)
    for first in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        part = slice(first, first + _SHINGLE_BATCH_SIZE)
        bits = mix64(seeds + hashes[part])
        more_bits = mix64(bits)
        step = -np.log(_bits_to_uniform(bits, 0) * _bits_to_uniform(bits, 1))
        scale = -np.log(_bits_to_uniform(more_bits, 0) * _bits_to_uniform(more_bits, 1))
        phase = _bits_to_uniform(bits, 2)
        level = np.floor(np.log(weights[part], dtype=np.float32) / step + phase)
        rank = np.log(scale) - step * (level - phase + 1)
        best = rank.argmin(axis=1)
        sample = (
            hashes[part][best]
            + level[rows, best].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )
        signature = np.where(rank[rows, best] < least, sample, signature)
        least = np.minimum(least, rank[rows, best])
    return signature


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One signed 64-bit key per band. Keys of different bands differ even if their samples agree."""
    numbered = mix64(
        signature ^ mix64(np.arange(1, len(signature) + 1, dtype=np.uint64))
    )
    return numbered.reshape(bands, -1).sum(axis=1).view(np.int64)


def intersection_weights(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """For every left and right set, the sum over common elements of the smaller weight."""
    vocabulary, left_ids = np.unique(left.hashes, return_inverse=True)
    right_ids = np.searchsorted(vocabulary, right.hashes) % len(vocabulary)
    right_weights = np.where(
        vocabulary[right_ids] == right.hashes, right.weights, 0
    ).astype(np.float64)
    shared = np.empty((len(left.offsets) - 1, len(right.offsets) - 1))
    dense = np.zeros(len(vocabulary))
    for row in range(len(shared)):
        own = slice(left.offsets[row], left.offsets[row + 1])
        dense[left_ids[own]] = left.weights[own]
        shared[row] = segment_sums(
            np.minimum(dense[right_ids], right_weights), right.offsets
        )
        dense[left_ids[own]] = 0
    return shared


def _bits_to_uniform(bits: np.ndarray, field: int) -> np.ndarray:
    """One of the three fields of 64 random bits, as a number strictly between 0 and 1."""
    whole = (bits >> np.uint64(field * _UNIFORM_BITS)).astype(np.int32) & (
        (1 << _UNIFORM_BITS) - 1
    )
    return (whole.astype(np.float32) + 0.5) / (1 << _UNIFORM_BITS)
