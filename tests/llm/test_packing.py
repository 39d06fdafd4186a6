"""Test that sequence packing preserves the tokenizer output and that cut costs match an exhaustive search."""

from __future__ import annotations

import zlib
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from campaign_lift.llm import jobs
from campaign_lift.llm.encoding import WordEncoder, resolve_tokenizer_path
from campaign_lift.llm.packing import PackingRule, find_optimal_cuts, pack_documents
from tests.llm.support import make_df, query_sample_rows
from tests.support import assert_same_rows, get_sample_data_dir

FRAGMENTS = [
    *"aB1.,'é\u0301Σ😀 \n\t\xa0\u2003\x1c\x85",
    "'s",
    "word",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILENAME])
def tokenizers(request):
    path = resolve_tokenizer_path(request.param)
    reference_tokenizer = Tokenizer.from_file(path)
    return (
        WordEncoder(path),
        lambda text: reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
    )


def assert_round_trip(pieces, documents, encode, max_tokens):
    """Assert that the pieces, sorted by sequence and offset, reconstruct the documents in the given order."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    remaining = iter(pieces)
    for doc_id, text in documents:
        ids = np.array([*encode(text), 1], "<u4")
        start = 0
        while start < len(ids):
            piece = next(remaining)
            assert (piece.doc_id, piece.start, piece.doc_tokens) == (
                doc_id,
                start,
                len(ids),
            )
            assert piece.ids_crc32 == zlib.crc32(ids[start : start + piece.length])
            start += piece.length
        assert start == len(ids)
    assert next(remaining, None) is None
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        n_tokens = padding = 0
        for piece in sequence:
            assert piece.offset == n_tokens
            n_tokens = n_tokens + piece.length
            padding = padding + piece.padding
        assert n_tokens <= max_tokens and padding == (
            0 if n_tokens.bit_count() == 1 else max_tokens - n_tokens
        )


@pytest.mark.parametrize(
    "tokenizers", [jobs.TOKENIZER_FILENAME, "byte_bpe_50k.json"], indirect=True
)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    encoder, encode = tokenizers
    tokens = encoder.encode(pa.array(texts))
    assert [
        tokens.ids[start:end].tolist() for start, end in pairwise(tokens.offsets)
    ] == list(map(encode, texts))


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(segments):
    positions = np.cumsum([0, *(length for length, _ in segments)]).tolist()
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in segments)], strict=True)
    )

    def compute_cost(cuts):
        padding = 10 - np.diff(cuts)
        return (
            padding.sum() + sum(map(penalties.get, cuts))
            if padding.min() >= 0
            else np.inf
        )

    interior = positions[1:-1]
    candidates = [
        (0, *subset, positions[-1])
        for size in range(len(segments))
        for subset in combinations(interior, size)
    ]
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert tuple(cuts) in candidates and compute_cost(cuts) == min(
        map(compute_cost, candidates)
    )


def test_splits_long_documents_at_sentence_boundaries(spark, tokenizers):
    rule = PackingRule(max_tokens=30, forced_stride=30)
    pieces = pack_documents(
        make_df(spark, [(1, "one two three four five six. " * 9)]), tokenizers[0], rule
    ).collect()
    assert len(pieces) == 3 and all(piece.start % 7 == 0 for piece in pieces)


def test_handles_edge_cases_regardless_of_row_order(spark, tokenizers):
    encoder, encode = tokenizers
    rows = [
        (None, "no id"),
        (-(2**62), None),
        (2, ""),
        *[(3, "again")] * 2,
        (4, "endless " * 30_000),
        (2**62, "é"),
    ]
    pieces = pack_documents(make_df(spark, rows), encoder, shard_bytes=40)
    assert_round_trip(pieces.collect(), rows, encode, 2048)
    assert pieces.filter("crc32(ids) <> ids_crc32").isEmpty()
    assert_same_rows(
        pack_documents(
            make_df(spark, rows[::-1]).repartition(5), encoder, shard_bytes=40
        ),
        pieces,
    )
    assert pack_documents(make_df(spark, []), encoder).count() == 0


def test_job_packs_all_tokens_with_low_padding_overhead(spark, tokenizers):
    pieces = jobs.packed_pieces(spark, get_sample_data_dir("sf0.01")).collect()
    assert_round_trip(
        pieces,
        query_sample_rows("SELECT doc_id, text FROM documents ORDER BY doc_id"),
        tokenizers[1],
        2048,
    )
    assert sum(piece.padding for piece in pieces) < 0.02 * sum(
        piece.length for piece in pieces
    )
