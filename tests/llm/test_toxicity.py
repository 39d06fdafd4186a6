"""Test the clause grammar on examples and model accuracy on held-out data. The abusive sentences are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

from campaign_lift.llm import jobs
from campaign_lift.llm.toxicity import (
    ToxicityModel,
    match_clauses,
    score_toxicity,
    train_toxicity_model,
)
from campaign_lift.llm.transducers import Factor, build_abuse_grammar
from tests.llm.support import (
    collect_by_id,
    make_df,
    generate_random_words,
    query_sample_rows,
)
from tests.support import assert_same_rows, get_sample_data_dir

LABELS_SCHEMA = "doc_id long, toxic int"
GRAMMAR = build_abuse_grammar()


@pytest.mark.parametrize(
    ("text", "factors", "toxic"),
    [
        ("You are an IDIOT", Factor.INSULT | Factor.TARGETED, True),
        ("what an idiot", Factor.INSULT, False),
        ("garbage collection is slow", Factor.RUDE, False),
        (
            "you aren’t an idiot",
            Factor.INSULT | Factor.TARGETED | Factor.NEGATED,
            False,
        ),
        ("It is not. You idiot", Factor.INSULT | Factor.TARGETED, True),
        (
            "not that it matters at all, you idiot",
            Factor.INSULT | Factor.TARGETED,
            True,
        ),
        (
            "a caller said “you idiot”",
            Factor.INSULT | Factor.TARGETED | Factor.REPORTED,
            False,
        ),
        ("I'll hurt you", Factor.THREAT | Factor.TARGETED, True),
        (
            "I will never hurt you",
            Factor.THREAT | Factor.TARGETED | Factor.NEGATED,
            False,
        ),
        ("ich werde dich töten", Factor.THREAT | Factor.TARGETED, True),
        ("you can kill the process", Factor.NONE, False),
    ],
)
def test_scores_clauses_by_grammatical_structure(text, factors, toxic):
    model = ToxicityModel()
    clauses = match_clauses(pa.array([text]), model.lexicon, GRAMMAR)
    assert clauses[0].nonzero()[0].tolist() == ([factors] if factors else [])
    assert (model.scores(clauses)[0] >= 0.7) == toxic


def test_training_learns_new_insults_and_negation_but_ignores_cooccurring_words(spark):
    filler_words = iter(generate_random_words(1, 900))
    rows = [(f"grok {next(filler_words)}", 1) for _ in range(40)] + [
        (f"grok tulip {next(filler_words)}", 1) for _ in range(40)
    ]
    rows += [
        (f"{prefix} {next(filler_words)}", 0)
        for prefix in ["fine"] * 600 + ["tulip"] * 5 + ["not grok"] * 12
    ]
    texts, labels = zip(*rows, strict=True)
    model = train_toxicity_model(
        make_df(spark, enumerate(texts)),
        make_df(spark, enumerate(labels), LABELS_SCHEMA),
    )
    scores = score_toxicity(
        make_df(spark, enumerate(["a grok", "never a grok", "a tulip"])), model
    )
    assert_same_rows(scores.select("doc_id", "predicted"), [(0, 1), (1, 0), (2, 0)])


def test_handles_null_duplicate_large_and_empty_inputs(spark):
    documents = make_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "calm. " * 200_000 + "you idiot"),
            *[(None, "you idiot")] * 2,
        ],
    )
    labels = make_df(
        spark, [(1, 0), (2, None), (None, 1), (3, 0), (3, 1)], LABELS_SCHEMA
    )
    scores = score_toxicity(documents, train_toxicity_model(documents, labels))
    assert_same_rows(
        scores.drop("score"),
        [(1, 0, 0), (2, 0, 0), (3, 1, 1), (None, 1, 1), (None, 1, 1)],
    )
    baseline_score = scores.filter("doc_id = 1").first().score
    assert (
        0 < baseline_score < 0.1
        and score_toxicity(documents, threshold=0).filter("predicted = 0").isEmpty()
    )
    untrained_model = train_toxicity_model(documents.limit(0), labels.limit(0))
    assert untrained_model.factors == pytest.approx(ToxicityModel().factors)
    assert score_toxicity(documents.limit(0), untrained_model).count() == 0


def test_job_has_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    scores = collect_by_id(jobs.toxicity_scores(spark, get_sample_data_dir("sf0.1")))
    labels = [
        row
        for row in query_sample_rows("SELECT doc_id, toxic FROM labels", "sf0.1")
        if scores[row[0]].held_out
    ]
    clean_preds, toxic_preds = (
        [scores[doc_id].predicted for doc_id, label in labels if label == target]
        for target in (0, 1)
    )
    assert sum(toxic_preds) >= 0.85 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.01 * len(clean_preds)
