"""Test the recurrent model against sequential scoring and numerical gradients, and token counts against plain Python."""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from campaign_lift.llm import jobs
from campaign_lift.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from campaign_lift.llm.recurrent import (
    END,
    compute_gradients,
    log_likelihoods,
    init_unigram_network,
)
from campaign_lift.llm.strings import lengths_to_offsets
from tests.llm.support import collect_by_id, make_df, query_sample_rows
from tests.support import assert_same_rows, get_sample_data_dir

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture
def network():
    template = init_unigram_network(np.ones((3, 3)), hidden=4)
    return template.like(
        np.random.default_rng(0).normal(0, 0.7, template.flatten().shape)
    )


def score_tokens_sequentially(network, tokens):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(network.embeddings.shape[1])
    prev_token = END
    log_prob = 0.0
    for token in tokens:
        input_proj = (
            network.embeddings[prev_token] @ network.input_weights
            + network.gate_biases[:, 0]
        )
        state_proj = state @ network.state_weights
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_idx = divmod(token, network.token_weights.shape[1])
        log_prob += log_softmax(
            network.class_weights @ state + network.class_biases[:, 0]
        )[class_id]
        log_prob += log_softmax(
            network.token_weights[class_id] @ state
            + network.token_biases[class_id, :, 0]
        )[member_idx]
        prev_token = token
    return log_prob


def tokenize_text(text):
    return [
        *re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWER)),
        None,
    ]


def reference_unigram_scores(rows, train_rows):
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize_text(text)]
        score = sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        yield doc_id, len(token_counts), np.count_nonzero(
            token_counts
        ), smoothed_total - len(counts) - 1, score


def test_batched_scoring_across_windows_matches_sequential_scoring(network):
    rng = np.random.default_rng(1)
    documents = [
        [*rng.integers(1, 9, length), END] for length in (0, 3, 15_000, 3, 5000)
    ]
    batched_scores = log_likelihoods(
        network,
        np.concatenate(documents),
        lengths_to_offsets(list(map(len, documents))),
    )
    assert batched_scores == pytest.approx(
        [score_tokens_sequentially(network, tokens) for tokens in documents]
    )


def test_backpropagation_matches_numerical_gradients(network):
    rng = np.random.default_rng(2)
    window = (*rng.integers(0, 9, (2, 6, 5)), rng.normal(size=(5, 4)))
    params = network.flatten()
    numerical_gradients = [
        (
            compute_gradients(network.like(params + step), *window)[0]
            - compute_gradients(network.like(params - step), *window)[0]
        )
        / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert compute_gradients(network, *window)[1].flatten() == pytest.approx(
        numerical_gradients, abs=1e-7
    )


def test_sharded_training_learns_long_range_dependency_regardless_of_partitioning(
    spark,
):
    train_df = make_df(
        spark,
        [
            (n, ["red and so on rose ", "blue and so on sky "][n % 2])
            for n in range(30_000)
        ],
    )
    config = TrainingConfig(classes=3, shard_tokens=40_000, rate=0.02)
    model = train_language_model(train_df, config)
    scores = collect_by_id(
        score_documents(
            make_df(spark, enumerate(["red and so on rose", "red and so on sky"])),
            model,
        )
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score > scores[1].score + 0.5
    retrained_model = train_language_model(train_df.repartition(7), config)
    assert model.network.flatten() == pytest.approx(retrained_model.network.flatten())


def test_handles_edge_cases_and_words_outside_broadcast_vocabulary(spark):
    train_rows = [
        (1, "a A\tb\x0bc É é\xa0d"),
        (2, None),
        (3, "a b e"),
        (3, "a b e"),
        (4, "x" * 100),
    ]
    rows = [*train_rows, (None, ""), (5, "unseen a e c"), (6, "a new " * 10_000)]
    model = train_language_model(
        make_df(spark, train_rows), TrainingConfig(classes=2, common_words=3)
    )
    scores = score_documents(make_df(spark, rows), model)
    assert_same_rows(scores.drop("score"), reference_unigram_scores(rows, train_rows))
    # "a" and "b" are in the network vocabulary. The smoothing denominator for other words is
    # 12: five distinct words, their six occurrences, and one count reserved for unseen words.
    rare_words_log_prob = math.log10(1 / 12 * 3 / 12 * 2 / 12)
    expected = (
        score_tokens_sequentially(model.network, [1, 2, 1, 1, END]) / math.log(10)
        + rare_words_log_prob
    )
    assert scores.where("doc_id = 5").first().score == pytest.approx(expected, rel=1e-5)
    assert score_documents(make_df(spark, []), model).count() == 0


def test_model_trained_on_empty_data_returns_finite_score(spark):
    scored = score_documents(
        make_df(spark, [(1, "a b")]), train_language_model(make_df(spark, []))
    ).first()
    assert scored[:-1] == (1, 3, 0, 0, 0.0) and -math.inf < scored.score < 0


def test_job_matches_reference_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark,
):
    rows = query_sample_rows("SELECT doc_id, text FROM documents")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = jobs.language_model_scores(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(
        scores.drop("held_out", "score"), reference_unigram_scores(rows, train_rows)
    )
    held_out = scores.where("held_out").toPandas()
    assert (
        len(held_out) == len(rows) - len(train_rows)
        and (held_out.score > held_out.base_score).mean() > 0.9
    )
