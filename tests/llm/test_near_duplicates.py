"""Test weighted MinHash against brute-force pairwise weighted Jaccard similarity. The small texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from campaign_lift.llm import frames, jobs
from campaign_lift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from campaign_lift.llm.shingles import weighted_minhash
from tests.llm.support import (
    make_df,
    generate_random_words,
    query_sample_rows,
    connected_component_ids,
)
from tests.support import assert_same_rows, get_sample_data_dir


def brute_force_deduplicate(rows):
    ids, texts = zip(*rows, strict=True)
    text_to_idx = {text: text_idx for text_idx, text in enumerate(set(texts))}
    inverted_index = defaultdict(Counter)
    for text, text_idx in text_to_idx.items():
        words = re.findall(r"[^\W_]+", text.lower())
        for start in range(max(len(words) - 4, 1)):
            inverted_index[tuple(words[start : start + 5])][text_idx] += 1
    intersection = np.zeros((len(text_to_idx), len(text_to_idx)))
    for postings, n_shingles in Counter(
        tuple(counts.items()) for counts in inverted_index.values()
    ).items():
        text_indices, counts = zip(*postings, strict=True)
        idf = 0.5 + 0.5 * math.log((len(text_to_idx) + 1) / len(postings)) / math.log(
            len(text_to_idx) + 1
        )
        intersection[np.ix_(text_indices, text_indices)] += (
            n_shingles * idf * np.minimum.outer(counts, counts)
        )
    adjacency = intersection >= 0.8 * (
        intersection.diagonal()[:, None] + intersection.diagonal() - intersection
    )
    doc_text_indices = [text_to_idx[text] for text in texts]
    classes = connected_component_ids(
        np.array(ids), adjacency[np.ix_(doc_text_indices, doc_text_indices)]
    )
    return [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in zip(ids, classes, strict=True)
    ]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    hashes = rng.integers(1 << 63, size=600).astype(np.uint64)
    weights, independent_weights = rng.gamma(0.7, 2, (2, 600)).astype(np.float32)
    for other in (independent_weights, 1.25 * weights):
        collision_rate = (
            weighted_minhash(hashes, weights, 4000)
            == weighted_minhash(hashes, other, 4000)
        ).mean()
        assert collision_rate == pytest.approx(
            np.minimum(weights, other).sum() / np.maximum(weights, other).sum(),
            abs=0.025,
        )


def test_classes_match_brute_force_with_small_blocks_and_tiles(spark):
    rng = random.Random(1)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"new{rng.randrange(10**9)}" if i in positions else word
            for i, word in enumerate(words)
        ]

    texts = [generate_random_words(seed, 150) for seed in range(30)]
    texts += [replace_random_words(texts[0], rng.randrange(5)) for _ in range(80)]
    for _ in range(60):
        texts.append(
            replace_random_words(
                rng.choice(texts[1:4] + texts[-6:]), rng.randrange(1, 4)
            )
        )
    texts += [
        texts[5][:90] + generate_random_words(100 + seed, 60) for seed in range(10)
    ]
    rows = list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )
    expected = brute_force_deduplicate(rows)
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < 130
    assert_same_rows(
        find_near_duplicate_classes(
            make_df(spark, rows), block_bytes=20_000, tile_shingles=3000
        ),
        expected,
    )


def test_idf_downweights_shared_boilerplate(spark):
    boilerplate = generate_random_words(0, 200)
    rows = [
        (seed, " ".join(boilerplate + generate_random_words(seed, 20)))
        for seed in range(1, 41)
    ]
    assert (
        find_near_duplicate_classes(make_df(spark, rows)).filter("kept").count() == 40
    )


def test_similarity_threshold_is_inclusive(spark):
    df = make_df(spark, [(1, "a b c d e f g h"), (2, "a b c d e f g h i")])
    assert_same_rows(
        find_near_duplicate_classes(df, SimilarityConfig(idf_floor=1)),
        [(1, 1, True), (2, 1, False)],
    )


def test_handles_edge_cases_with_id_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    long_text = " ".join(generate_random_words(1, 60_000))
    expected = [
        (1, None),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (7, long_text),
        (None, "Two words"),
    ]
    df = make_df(
        spark,
        [
            *expected,
            (2, ""),
            (5, "Two words"),
            (5, "zebra"),
            (6, "two, WORDS"),
            (8, f"{long_text} more"),
        ],
    )
    assert_same_rows(drop_near_duplicates(df), make_df(spark, expected))


def test_job_matches_brute_force(spark):
    rows = query_sample_rows("SELECT doc_id, text FROM documents")
    assert_same_rows(
        jobs.document_classes(spark, get_sample_data_dir("sf0.01")),
        brute_force_deduplicate(rows),
    )
