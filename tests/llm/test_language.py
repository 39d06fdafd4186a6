"""Test language identification on held-out documents and each evidence source on synthetic pages."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, trim

from campaign_lift.llm import jobs
from campaign_lift.llm.language import (
    TextModel,
    extract_document_evidence,
    identify_language,
    filter_by_language,
    extract_page_evidence,
    train_text_model,
)
from campaign_lift.llm.tables import DOCUMENTS
from campaign_lift.sources.tables import read_table
from tests.llm.support import collect_by_id, make_df, query_sample_rows
from tests.support import assert_same_rows, get_sample_data_dir

EVIDENCE_SCHEMA = "id string, text string, declared string, host string"
FRENCH = "les des une avec pour qui est elle " * 9
SPANISH = "los las para con del por una ción " * 9


@pytest.fixture(scope="module")
def documents(spark):
    return read_table(spark, get_sample_data_dir("sf0.01"), DOCUMENTS)


@pytest.fixture(scope="module")
def model(documents):
    return train_text_model(documents.filter("doc_id % 2 = 0"), max_examples=300)


def test_identifies_held_out_documents_without_labels(documents, model):
    held_out = documents.filter("doc_id % 2 = 1")
    predictions = identify_language(
        extract_document_evidence(held_out.withColumn("lang", lit(""))), "doc_id", model
    )
    assert (
        predictions.join(held_out, "doc_id")
        .filter("accepted AND language = lang")
        .count()
        >= 0.99 * held_out.count()
    )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    rows = [(f"french {n}", FRENCH, "fr", "a.paris.example") for n in range(40)]
    rows += [(f"spanish {n}", SPANISH, "es", "a.madrid.example") for n in range(40)]
    cases = {
        ("la", None, "a.paris.example"): "fr",
        ("la", None, "a.madrid.example"): "es",
        ("la", None, "new.paris.example"): "fr",
        ("la", None, "new.madrid.example"): "es",
        ("la", None, "unseen.fr"): "fr",
        ("la", None, "unseen.mx"): "es",
        ("la", "fr-CA", "one.test"): "fr",
        ("la", "ES", "two.test"): "es",
        (SPANISH, "fr", "a.paris.example"): "es",
    }
    rows += [(str(i), *case) for i, case in enumerate(cases)]
    predictions = collect_by_id(
        identify_language(make_df(spark, rows, EVIDENCE_SCHEMA), "id", model)
    )
    assert [predictions[str(i)].language for i in range(len(cases))] == list(
        cases.values()
    )


def test_handles_null_unrecognized_duplicate_and_large_inputs(spark, model):
    texts = [
        None,
        "",
        "12 + 34",
        "Это предложение написано по-русски, и модель его не знает.",
    ]
    rows = [("odd", text, "fr", None) for text in texts] + [
        (None, FRENCH * 3000, "?", "")
    ] * 2
    predictions = identify_language(
        make_df(spark, rows, EVIDENCE_SCHEMA), "id", model
    ).select("id", "language", "accepted")
    assert_same_rows(
        predictions, [("odd", "und", False)] * 4 + [(None, "fr", True)] * 2
    )


def test_tie_resolves_to_first_language_and_is_not_accepted(spark, model):
    tied_model = TextModel(
        ("aa", "bb"), model.log_ratios[[model.languages.index("fr")] * 2]
    )
    predictions = identify_language(
        make_df(spark, [("tie", FRENCH, None, None)], EVIDENCE_SCHEMA), "id", tied_model
    )
    assert_same_rows(predictions, [("tie", "aa", 0.5, "aa", False)])


def test_filter_keeps_only_requested_languages(spark, model):
    schema = "doc_id long, text string, lang string, source string"
    df = make_df(
        spark,
        [(1, FRENCH, None, None), (2, SPANISH, "fr", "a"), (3, None, "fr", "a")],
        schema,
    )
    assert_same_rows(filter_by_language(df, model, ["fr"]), df.filter("doc_id = 1"))


def test_extracts_visible_text_declared_language_and_host_from_pages(spark):
    html = "<HTML xml:lang='de-AT'><script>var a='</p>';</script><!-- x --><p>Guten&nbsp;Tag</p>"
    rows = [(1, "http://me@WWW.Example.at:80/x", html), (2, None, None)]
    pages = make_df(spark, rows, "page_id long, url string, html string")
    evidence = extract_page_evidence(pages).withColumn("text", trim("text"))
    assert_same_rows(
        evidence, [(1, "Guten Tag", "de-AT", "www.example.at"), (2, None, None, "")]
    )


def test_job_predictions_match_url_language_for_nearly_all_pages(spark):
    predictions = collect_by_id(
        jobs.page_languages(spark, get_sample_data_dir("sf0.01"))
    )
    pages = query_sample_rows("SELECT page_id, url FROM pages")
    assert sum(
        f"/{predictions[page_id].language}/" in url for page_id, url in pages
    ) >= 0.98 * len(pages)
