"""Test lattice hashing against a brute-force pairwise comparison of synthetic vectors."""

from __future__ import annotations

import numpy as np

from campaign_lift.llm import jobs
from campaign_lift.llm.embedding_duplicates import find_embedding_duplicates
from campaign_lift.llm.lattice import E8_NEIGHBOUR_OFFSETS, LatticeIndex, nearest_e8
from tests.llm.support import make_df, query_sample_rows, connected_component_ids
from tests.support import assert_same_rows, get_sample_data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_deduplicate(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = connected_component_ids(ids, adjacency)
    degrees = adjacency.sum(axis=1) - 1
    is_canonical = ids == components
    return list(
        zip(
            ids.tolist(),
            degrees.tolist(),
            components,
            is_canonical.tolist(),
            strict=True,
        )
    )


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_e8(points)
    assert (
        len(E8_NEIGHBOUR_OFFSETS) == 240
        and (decoded.sum(axis=1) % 2 == 0).all()
        and (np.diff(decoded) % 1 == 0).all()
    )
    assert ((points - decoded) @ E8_NEIGHBOUR_OFFSETS.T).max() <= 1


def test_recall_at_threshold_and_multi_probe_gain():
    rng = np.random.default_rng(1)
    queries, orthogonal = np.linalg.qr(rng.normal(size=(1000, 64, 2))).Q.transpose(
        2, 0, 1
    )
    neighbours = 0.98 * queries + (1 - 0.98**2) ** 0.5 * orthogonal
    probed_cells = LatticeIndex().cells(queries, 0.98)
    primary_cells = LatticeIndex().cells(neighbours, 0.98)[..., :1]
    assert (probed_cells == primary_cells).any(axis=(1, 2)).mean() >= 0.99
    assert (probed_cells == primary_cells).any(axis=2).mean() > 1.5 * (
        probed_cells[..., :1] == primary_cells
    ).mean()
    assert (probed_cells[1:] == primary_cells[:-1]).any(axis=(1, 2)).mean() < 0.005


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 32))
    dense_cluster = centres[0] + rng.normal(0, 0.05, (90, 32))
    near_duplicates = centres[1:20] + rng.normal(0, 0.08, (19, 32))
    chain = [
        np.cos(angle) * centres[30] + np.sin(angle) * centres[31]
        for angle in np.arange(1, 9) * 0.13
    ]
    vectors = [
        *centres,
        *dense_cluster,
        *near_duplicates,
        *chain,
        *[dense_cluster[0]] * 30,
    ]
    rows = [(vector.tolist(), 1) for vector in vectors] + [
        (vector.tolist(), 2) for vector in dense_cluster[:3]
    ]
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(rows)), rows, strict=True)
    ]
    assert_same_rows(
        find_embedding_duplicates(
            make_df(spark, rows, VECTORS_SCHEMA), tile_vectors=32
        ),
        brute_force_deduplicate(rows),
    )


def test_handles_invalid_duplicate_extreme_and_empty_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1)]
    )
    singletons = [(10 + i, *row) for i, row in enumerate(singletons)]
    duplicates = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
    ]
    df = make_df(
        spark, [*singletons, *duplicates, (None, [1.0, 2.0], 1)], VECTORS_SCHEMA
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *[(id_, 0, id_, True) for id_, *_ in singletons],
    ]
    assert_same_rows(find_embedding_duplicates(df), expected)
    assert find_embedding_duplicates(df.limit(0)).count() == 0


def test_job_matches_brute_force(spark):
    rows = query_sample_rows("SELECT vec_id, embedding, label FROM embeddings", "sf0.1")
    assert_same_rows(
        jobs.embedding_components(spark, get_sample_data_dir("sf0.1")),
        brute_force_deduplicate(rows),
    )
