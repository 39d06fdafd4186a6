"""Test URL rules on examples and the classifier on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from campaign_lift.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, train_url_model
from tests.llm.support import make_df, generate_random_words, get_executed_plan
from tests.support import assert_same_rows

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def generate_labeled_urls(seed, count):
    rng = random.Random(seed)
    for name in generate_random_words(seed, count):
        blocked = rng.random() < 0.4
        topic = rng.choice(
            ["casino", "pills", "warez"]
            if blocked
            else ["garden", "library", "news", "wiki"]
        )
        yield rng.choice(
            [f"https://{name}{topic}.test/{name}", f"http://{name}.test/{topic}/1"]
        ), blocked


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        make_df(spark, [(None, True), ("http://a.test", None)], LABELLED)
    )


def test_classifies_held_out_urls_accurately_without_shuffle(spark):
    model = train_url_model(
        make_df(spark, generate_labeled_urls(1, 600), LABELLED), max_examples=300
    )
    held_out = list(generate_labeled_urls(2, 300))
    predictions = classify_urls(
        make_df(spark, enumerate(url for url, _ in held_out), PAGES), model
    )
    assert "Exchange" not in get_executed_plan(predictions)
    assert (
        sum(
            (row.verdict == BLOCK) == held_out[row.page_id][1]
            for row in predictions.collect()
        )
        >= 294
    )


def test_longest_matching_rule_applies_and_unmatched_urls_fall_back_to_model(
    spark, untrained
):
    long_path = "/" + "x" * 200_000
    cases = [
        (
            "HTTP://M.Example.COM/en/A?b=/c#d",
            "m.example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("x://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("x://example.com?/en/", "example.com", "", None, ALLOW),
        ("://É.com:80/a\nb://c", "É.com:80", "/a\nb://c", None, ALLOW),
        (f"x://com{long_path}", "com", long_path, "com/", ALLOW),
        *[(url, "", "", None, ALLOW) for url in ("example.com/en/", "", None, None)],
    ]
    pages = make_df(spark, [(None, url) for url, *_ in cases], PAGES)
    assert_same_rows(
        classify_urls(pages, untrained, RULES),
        [(None, *expected, 0.5) for _, *expected in cases],
    )
    assert classify_urls(pages.limit(0), untrained).count() == 0


def test_first_rule_takes_precedence_when_lengths_tie(spark, untrained):
    rules = [UrlRule(BLOCK, "a.test"), UrlRule(ALLOW, "test", "/ab")]
    assert (
        classify_urls(make_df(spark, [(1, "x://a.test/ab")], PAGES), untrained, rules)
        .first()
        .verdict
        == BLOCK
    )
