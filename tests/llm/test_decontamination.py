"""Test spaced-seed overlap detection against a brute-force comparison of all windows. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from campaign_lift.llm import jobs
from campaign_lift.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import make_df, generate_random_words, query_sample_rows
from tests.support import assert_same_rows, get_sample_data_dir

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlaps(documents, items):
    for doc_id, text in documents:
        for item_id, passage in items:
            doc_words, item_words = tokenize_words(text), tokenize_words(passage)
            width, max_mismatches = (
                (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
            )
            matches = [
                (start, mismatches)
                for start in range(len(doc_words) - width + 1)
                for offset in range(len(item_words) - width + 1)
                if (
                    mismatches := sum(
                        doc_words[start + i] != item_words[offset + i]
                        for i in range(width)
                    )
                )
                <= max_mismatches
            ]
            if matches and width >= 8:
                yield doc_id, item_id, matches[0][0], matches[-1][0] + width, min(
                    mismatches for _, mismatches in matches
                )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    items = [
        (length, " ".join(generate_random_words(length, length)))
        for length in (7, 8, 12, 13, 14, 20, 30)
    ]
    documents = []
    for doc_id in range(250):
        edit_rate = rng.choice([0, 0.1, 0.2, 0.3])
        passage = [
            word if rng.random() >= edit_rate else "other"
            for word in rng.choice(items)[1].split()
        ]
        prefix, suffix = (
            generate_random_words(doc_id + seed_offset, rng.choice([0, 1, 9]))
            for seed_offset in (100, 500)
        )
        documents.append(
            (doc_id, rng.choice([" ", ",\n"]).join(prefix + passage + suffix).title())
        )
    expected = list(brute_force_overlaps(documents, items))
    assert {row[-1] for row in expected} == {0, 1, 2} and len(expected) < 200
    assert_same_rows(
        find_overlaps(make_df(spark, documents), make_df(spark, items, ITEMS_SCHEMA)),
        expected,
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


def test_handles_null_duplicate_large_and_empty_inputs(spark):
    passage = " ".join(generate_random_words(1, 15))
    long_text = "filler " * 200_000 + passage
    documents = make_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (4, passage),
            (4, passage),
            (None, passage),
        ],
    )
    benchmark = make_df(
        spark, [(None, passage), (None, passage), (2, None), (3, "")], ITEMS_SCHEMA
    )
    assert_same_rows(
        flag_contaminated(documents, benchmark).drop("end_word"),
        [
            (1, False, 0, None),
            (2, False, 0, None),
            (3, True, 1, 200_000),
            (4, True, 1, 0),
            (None, True, 1, 0),
        ],
    )
    assert_same_rows(
        drop_contaminated(documents, benchmark), documents.filter("doc_id < 3")
    )
    assert drop_contaminated(documents, benchmark.limit(0)).count() == 6
    assert flag_contaminated(documents.limit(0), benchmark).count() == 0


def test_job_flags_documents_containing_a_benchmark_item(spark):
    def normalize_text(text):
        return f" {' '.join(tokenize_words(text))} "

    passages = [
        normalize_text(text)
        for (text,) in query_sample_rows("SELECT text FROM benchmark")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in query_sample_rows("SELECT doc_id, text FROM documents")
    }
    expected = [
        (doc_id, any(passage in text for passage in passages))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        jobs.benchmark_overlaps(spark, get_sample_data_dir("sf0.01")).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
