"""End-to-end pipeline tests on sample and synthetic documents. The password is a dummy value."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from campaign_lift.llm.encoding import resolve_tokenizer_path
from campaign_lift.llm.jobs import TOKENIZER_FILENAME
from campaign_lift.llm.tables import DOCUMENTS
from campaign_lift.sources.workspace import materialize
from tests.llm.support import make_df, query_sample_rows
from tests.support import get_sample_data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose():
    """Return a factory that generates texts with no shared passages from the sample's English words."""
    texts = query_sample_rows(
        "SELECT text FROM documents WHERE lang = 'en' ORDER BY doc_id LIMIT 9",
        "sf0.001",
    )
    words = [word for (text,) in texts for word in text.split() if word.isalpha()]
    return lambda seed, count=200: " ".join(
        np.random.default_rng(seed).choice(words, count)
    )


def test_each_stage_processes_previous_stage_output(spark, prose):
    passage = query_sample_rows("SELECT text FROM benchmark", "sf0.001")[0][0]
    clean_texts = {1: prose(1), 2: prose(2, 40_000), 3: prose(3), None: prose(4)}
    texts_with_secrets = {4: f"{prose(5)} password=0123456789abcdefgh {prose(6)}"}
    dropped_by_stage = {
        "language_id": {
            10: None,
            11: "",
            12: "Этот текст написан на языке, которого нет в корпусе.",
        },
        "near_dedup": {20: clean_texts[1], 21: f"{clean_texts[1]} the end"},
        "decontamination": {30: f"{prose(7)} {passage} {prose(8)}"},
        "secret_scan": {},
    }
    texts = (
        clean_texts
        | texts_with_secrets
        | {
            doc_id: text
            for dropped in dropped_by_stage.values()
            for doc_id, text in dropped.items()
        }
    )
    rows = [
        (doc_id, text, None if doc_id in (3, 12) else "en", None, None)
        for doc_id, text in texts.items()
    ]
    docs, expected_ids = make_df(spark, [*rows, rows[2]], SCHEMA), set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, get_sample_data_dir("sf0.001")))
        expected_ids -= set(dropped_by_stage[name])
        assert (
            docs.schema == DOCUMENTS.schema
            and {row.doc_id for row in docs.collect()} == expected_ids
        )

    expected_texts = clean_texts | {
        4: texts_with_secrets[4].replace("0123456789abcdefgh", "[SECRET]")
    }
    assert sorted((row.text, row.n_chars) for row in docs.collect()) == sorted(
        (t, len(t)) for t in expected_texts.values()
    )
    pieces = (
        corpus_pipeline.pack(spark, docs, get_sample_data_dir("sf0.001"))
        .orderBy("start")
        .collect()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    for doc_id, text in expected_texts.items():
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
