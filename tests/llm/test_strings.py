"""Test vectorized string splitting and hashing against plain Python."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from campaign_lift.llm.strings import (
    hashed_ngrams,
    plain_words,
    split_batches,
    spaced_words,
    to_bytes,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aaaaaaaaaaaabB1é😀 \n\x00.“\xa0", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_splitting_matches_regex(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    for split, pattern in [(plain_words, "[ab1é😀]+"), (spaced_words, "[^ \n]+")]:
        words, expected = split(column), [
            re.findall(pattern, (text or "").lower()) for text in texts
        ]
        strings = words.strings().to_pylist()
        assert [
            strings[start:end]
            for start, end in zip(words.offsets, words.offsets[1:], strict=False)
        ] == expected
        hashes = words.hashes().tolist()
        assert (
            len(set(zip(strings, hashes, strict=True)))
            == len(set(strings))
            == len(set(hashes))
        )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_ngrams_do_not_cross_text_boundaries(texts):
    def get_buckets(batch):
        return hashed_ngrams(*to_bytes(pa.array(batch, pa.string())), 4, 16)[0].tolist()

    assert get_buckets(texts) == [
        bucket for text in texts for bucket in get_buckets([text])
    ]


def test_splits_batches_at_row_boundaries():
    batch = pa.record_batch({"text": ["a" * 30, None, "b", "c" * 9, "", "d"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch, batch[:0]], max_bytes=10)
    ]
    assert chunks == [["a" * 30], [None, "b", "c" * 9], ["", "d"]]
