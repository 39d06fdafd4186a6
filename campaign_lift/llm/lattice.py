"""Hash unit vectors to cells of the E8 lattice, the densest sphere packing in eight dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from campaign_lift.functions.shipping import register_module_by_value

register_module_by_value(__name__)


def _shortest_vectors() -> np.ndarray:
    basis = np.eye(8)
    integer_roots = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        coords for coords in product((0.5, -0.5), repeat=8) if sum(coords) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots])


E8_NEIGHBOUR_OFFSETS = _shortest_vectors()
"""Offsets from a lattice point to the 240 neighbours whose Voronoi cells share a face with its own."""


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Find the nearest lattice point along the last axis using Conway and Sloane's decoder (1982)."""
    integer_points = _nearest_even_sum(points)
    half_integer_points = _nearest_even_sum(points - 0.5) + 0.5
    integer_is_closer = ((points - integer_points) ** 2).sum(-1) <= (
        (points - half_integer_points) ** 2
    ).sum(-1)
    return np.where(integer_is_closer[..., None], integer_points, half_integer_points)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If their sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.abs(errors).argmax(-1)[..., None] == np.arange(8)
    return rounded + is_max_error * np.copysign(1, errors) * (
        rounded.sum(-1, keepdims=True) % 2
    )


@dataclass(frozen=True)
class LatticeIndex:
    """Multi-probe LSH index over the E8 lattice.

    Uses ``tables`` independent Gaussian projections, each onto a product of ``lattices`` copies of E8.
    A vector hashes to one cell per table and also probes the ``probes`` neighbouring cells whose
    faces are closest. Projections are scaled so that two vectors at the threshold differ by
    ``noise`` per coordinate; lower noise improves recall but produces more false positives.
    """

    tables: int = 8
    lattices: int = 2
    probes: int = 3
    noise: float = 0.13
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return 64-bit cell keys per vector and table: the home cell first, then the probed cells."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = (self.tables, self.lattices, 8)
        scale = self.noise / np.sqrt(max(2 - 2 * threshold, 1e-6))
        projection = rng.normal(0, scale, (unit_vectors.shape[1], *shape))
        points = np.tensordot(unit_vectors, projection, 1) + rng.uniform(0, 2, shape)
        centres = nearest_e8(points)

        # Keys are linear in the doubled coordinates, so computing a neighbour's key takes one addition.
        coefficients = rng.integers(
            np.iinfo(np.int64).min, np.iinfo(np.int64).max, shape
        )
        home_keys = ((2 * centres).astype(np.int64) * coefficients).sum(
            (2, 3)
        ) + rng.integers(1 << 62, size=self.tables)
        key_deltas = (
            coefficients @ (2 * E8_NEIGHBOUR_OFFSETS).astype(np.int64).T
        ).reshape(self.tables, -1)
        probe_scores = (
            (points - centres).reshape(-1, 8) @ E8_NEIGHBOUR_OFFSETS.T
        ).reshape(len(unit_vectors), self.tables, -1)
        probe_indices = np.argpartition(-probe_scores, self.probes, axis=-1)[
            ..., : self.probes
        ]
        probe_keys = home_keys[..., None] + np.take_along_axis(
            key_deltas[None], probe_indices, axis=-1
        )
        return np.concatenate([home_keys[..., None], probe_keys], axis=-1)
