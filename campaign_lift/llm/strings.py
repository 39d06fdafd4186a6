"""Tokenise and hash Arrow text columns within a Spark task, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from campaign_lift.functions.shipping import register_module_by_value

register_module_by_value(__name__)

Texts = pa.Array | pa.ChunkedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_ALPHANUMERIC_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def to_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each segment of ``values`` to a binary value, which Spark transfers far faster than an array."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_segments(
    binaries: Texts, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of ``pack_segments`` into the original values and offsets."""
    data, offsets = to_bytes(binaries)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, not counting each slice's last row."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(np.diff(row_offsets // max_bytes, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def classify_bytes(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte to a boolean using a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


def letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 word bytes: all except ASCII, Latin-1, general and CJK spaces and punctuation."""
    word_mask = classify_bytes(data, _ALPHANUMERIC_TABLE)
    latin1_starts = np.flatnonzero(data[:-1] == 0xC2)
    three_byte_starts = np.flatnonzero(data[:-2] >> 1 == 0xE2 >> 1)
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    word_mask[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                three_byte_starts,
                three_byte_starts + 1,
                three_byte_starts + 2,
            ]
        )
    ] = False
    return word_mask


class Words(NamedTuple):
    """Tokenised texts. Word i is ``data[starts[i]:ends[i]]``; ``offsets`` holds the index of each text's first word."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        return to_strings(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        chunk_offsets = lengths_to_offsets((lengths[long_word_indices] - 1) // 8)
        chunk_segments = segment_ids(chunk_offsets)
        word_indices = long_word_indices[chunk_segments]
        byte_offsets = 8 * (
            np.arange(len(chunk_segments)) - chunk_offsets[chunk_segments] + 1
        )
        tail_chunks = (
            uint64_view[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_word_indices] += segment_sums(
            mix64(tail_chunks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            chunk_offsets,
        )
        return hashes


def plain_words(texts: Texts) -> Words:
    """Tokenise texts into lower-cased alphanumeric words."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    return _find_word_spans(data, offsets, letter_mask(data))


def spaced_words(texts: Texts) -> Words:
    """Split texts on ASCII whitespace, lower-casing only A to Z."""
    data, offsets = to_bytes(pc.ascii_lower(texts))
    return _find_word_spans(data, offsets, classify_bytes(data, _NON_WHITESPACE_TABLE))


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    prev_in_word = np.concatenate([[False], word_mask])
    next_in_word = np.concatenate([word_mask, [False]])
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return Words(data, word_mask, starts, ends, np.searchsorted(starts, offsets))


def hashed_ngrams(
    data: np.ndarray, offsets: np.ndarray, size: int, num_bits: int, salt: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's ``size``-byte n-grams into ``2 ** num_bits`` buckets; return bucket ids and per-text offsets."""
    num_windows = max(len(data) - size + 1, 0)
    hashes = np.full(num_windows, (salt << 16) + (size << 8), np.uint32)
    is_valid_start = np.ones(len(data), bool)
    for shift in range(size):
        hashes += data[shift : shift + num_windows]
        hashes *= np.uint32(GOLDEN_GAMMA >> np.uint64(32))
    for lookback in range(1, size):
        is_valid_start[offsets[offsets >= lookback] - lookback] = False
    buckets = (hashes[is_valid_start[:num_windows]] >> np.uint32(32 - num_bits)).astype(
        np.intp
    )
    return buckets, lengths_to_offsets(np.maximum(np.diff(offsets) - size + 1, 0))
