"""Vectorized tokenization over a single byte buffer, avoiding a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.kernels.arrays import slice_by_cost

_SLICE_BYTES = 2 << 20


def byte_mask(byte_values: Iterable[int]) -> bytes:
    """Build a 256-entry lookup table that flags the given byte values, for use with ``matches``."""
    byte_set = set(byte_values)
    return bytes(value in byte_set for value in range(256))


NON_WHITESPACE = byte_mask(set(range(256)) - set(string.whitespace.encode()))
# Every byte of a non-ASCII character counts as part of a word.
ALPHANUMERIC = byte_mask(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)


def matches(data: bytes, mask: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(mask), bool)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with a few megabytes of ``text`` each; a longer text is never split.

    Unused memory is released after each slice, since Arrow would otherwise hold it in every worker.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in slice_by_cost(sizes, _SLICE_BYTES):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the bytes and offsets, including the end offset, of a string array with no nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes, starts: np.ndarray) -> pa.Array:
    """Split ``data`` into a binary array at the given start offsets."""
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)]
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in their original order.

    ``codes`` indexes into ``distinct``, and ``counts`` holds the number of words in each text.
    """

    codes: np.ndarray
    distinct: pa.Array
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is missing."""
        return (
            pc.index_in(self.distinct, vocabulary).fill_null(-1).to_numpy()[self.codes]
        )


def split_words(texts: pa.Array, word_mask: bytes) -> EncodedWords:
    """Tokenize texts into maximal runs of the bytes in ``word_mask``, lowercasing ASCII letters."""
    data, offsets = get_bytes_and_offsets(texts)
    is_word_byte = matches(data, word_mask)
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_data = np.frombuffer(data.lower(), np.uint8)[is_word_byte].tobytes()
    words = split_bytes(
        word_data, np.flatnonzero(is_word_start[is_word_byte])
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    return EncodedWords(words.indices.to_numpy(), words.dictionary, counts)


def count_code_pairs(
    text_indexes: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, code) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(text_indexes << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
