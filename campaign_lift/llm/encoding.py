"""Encode text columns as token ids, running the tokenizer once per distinct word."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from campaign_lift.functions.shipping import register_module_by_value
from campaign_lift.llm.strings import Texts, classify_bytes, to_bytes, to_strings

register_module_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 48 << 20
_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.large_list(pa.uint32())}
)
_WORDS_PER_CALL = 5_000
_SENTENCE_END_PATTERN = r"""[.!?。！？…]["'’”»)\]]*\s*$"""
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_NON_SPACE_START_TABLE = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)
_ASCII_LETTER_TABLE = bytes(bytes([byte]).isalpha() for byte in range(256))
_PUNCTUATION_TABLE = bytes(byte in b".,;:!?" for byte in range(256))
_PROBE_TEXT = "It's 3.50,  isn't it?\n\nÉté (naïve) \t end.\nNext"


class TokenBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with text and sentence start offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_starts: np.ndarray


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, filename)


class WordEncoder:
    """Encode text word by word using a ``tokenizers`` file and a bounded cache.

    Texts are split before the last space or newline in a whitespace run, and between a letter and
    punctuation. This matches encoding the full text for any tokenizer that pre-tokenizes at those
    boundaries; other tokenizers are rejected. The file is read when the encoder is constructed, so
    executors do not need access to it.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache = _CACHE_SCHEMA.empty_table()
        if (
            self.encode(pa.array([_PROBE_TEXT])).ids.tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"the tokens of {path} depend on neighbouring words")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_cache": _CACHE_SCHEMA.empty_table()}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Texts) -> TokenBatch:
        """Tokenize without adding special tokens. Sentences end at terminal punctuation or a newline."""
        data, text_offsets = to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = ((data == ord(" ")) | (data == ord("\n")))[
            :-1
        ] & classify_bytes(data, _NON_SPACE_START_TABLE)[1:]
        is_boundary[1:-1] |= (
            classify_bytes(data, _ASCII_LETTER_TABLE)[:-1]
            & classify_bytes(data, _PUNCTUATION_TABLE)[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_strings(data, word_offsets).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        ids = ids_per_word.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
        token_offsets = ids_per_word.offsets.to_numpy()
        is_sentence_end = pc.match_substring_regex(
            words.dictionary, _SENTENCE_END_PATTERN
        ).take(words.indices)
        is_sentence_start = is_sentence_end.to_numpy(zero_copy_only=False)[:-1] | (
            data[word_offsets[1:-1]] == ord("\n")
        )
        return TokenBatch(
            ids,
            token_offsets[np.searchsorted(word_offsets, text_offsets)],
            token_offsets[1:-1][is_sentence_start],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, tokenizing only cache misses."""
        cache_hits = self._cache.filter(pc.is_in(self._cache["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        chunks = (
            cache_misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        new_entries = pa.Table.from_batches(
            map(self._tokenize, chunks), _CACHE_SCHEMA
        ).combine_chunks()
        self._cache = pa.concat_tables([self._cache, new_entries])
        if self._cache.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since words seen first tend to be the most frequent.
            self._cache = self._cache.take(np.arange(len(self._cache) // 2))
        lookup_table = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup_table["ids"]
            .combine_chunks()
            .take(pc.index_in(words, lookup_table["word"]))
        )

    def _tokenize(self, words: pa.Array) -> pa.RecordBatch:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.record_batch(
            {"word": words, "ids": [encoding.ids for encoding in encodings]},
            schema=_CACHE_SCHEMA,
        )
