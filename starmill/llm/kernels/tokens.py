"""Kernels for tokenizing text, chunking token ids and computing their checksums."""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmill.kernels.arrays import (
    to_list_array,
    flatten_list_column,
    list_lengths,
    lengths_to_offsets,
    slice_by_cost,
    concat_ranges,
)
from starmill.llm.kernels.text import (
    byte_mask,
    split_bytes,
    get_bytes_and_offsets,
    matches,
    iter_text_slices,
)

_BLANK = byte_mask(b" \n")
_LETTER = byte_mask(string.ascii_letters.encode())
_STOP = byte_mask(b".,")
# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_WIDE_BLANK_LEADS = {0xC2, 0xE1, 0xE2, 0xE3}
_MEMO_BYTES = 40 << 20
# Small tokenizer calls keep their results in the CPU cache, which halves the runtime.
_BYTES_PER_CALL = 400
_TRIAL_TEXT = "One, two.  Three's 45\n\nsix \n séven\xa0 (eight).\tNine "


class CachingEncoder:
    """Tokenizer wrapper that caches ids per word, with the same output as encoding whole texts.

    Texts are split before a space or newline that precedes a word, and between a letter and a comma
    or period. Tokenizers that separate words from punctuation never merge across these boundaries.
    If a check on a sample text fails, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        unsafe_bytes = _WIDE_BLANK_LEADS | {
            token.content.encode()[0] for token in added_tokens
        }
        self._word_lead = byte_mask(set(range(0x21, 0x100)) - unsafe_bytes)
        self._memo = self._encoded(pa.array([], pa.large_binary()))
        self._recalled = np.zeros(0, bool)
        self._by_word = True
        expected_ids = self._tokenizer.encode(_TRIAL_TEXT, add_special_tokens=False).ids
        self._by_word = (
            self.encode(pa.array([_TRIAL_TEXT]), 0)[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text counts."""
        data, text_offsets = get_bytes_and_offsets(texts)
        word_starts = self._word_starts(data, text_offsets)
        words = split_bytes(data, word_starts).dictionary_encode()
        cache_indices = self._recall(words.dictionary)
        # Growing the cache leaves the previous copy in Arrow's memory pool.
        pa.default_memory_pool().release_unused()
        packed_ids, word_offsets = get_bytes_and_offsets(
            self._memo["ids"].take(cache_indices).take(words.indices)
        )
        token_offsets = word_offsets[np.searchsorted(word_starts, text_offsets)] // 4
        ids = np.insert(np.frombuffer(packed_ids, np.int32), token_offsets[1:], end_id)
        return ids, np.diff(token_offsets) + 1

    def _word_starts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and data:
            is_boundary[:-2] = (
                matches(data, _BLANK)[:-1] & matches(data, self._word_lead)[1:]
            )
            is_boundary[1:-1] |= matches(data, _LETTER)[:-1] & matches(data, _STOP)[1:]
            # Trailing whitespace does not belong to the first word of the next text.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary[:-1])

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses.

        When the cache is full, words with no hit since the previous eviction are evicted.
        """
        if self._memo.nbytes > _MEMO_BYTES:
            self._memo = self._memo.filter(self._recalled)
            self._recalled = np.zeros(len(self._memo), bool)
        word_indices = pc.index_in(self._memo["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._memo) + np.arange(len(new_words))
        self._memo = pa.concat_batches([self._memo, self._encoded(new_words)])
        self._recalled = np.pad(
            self._recalled | (word_indices >= 0), (0, len(new_words))
        )
        return cache_indices

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        ids, starts = array("i"), array("q")
        for word_slice in slice_by_cost(
            pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
        ):
            decoded = [
                word.decode(errors="replace")
                for word in words[word_slice].to_numpy(False)
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                starts.append(len(ids))
                ids.fromlist(encoding.ids)
        packed_ids = split_bytes(ids.tobytes(), ids.itemsize * np.array(starts))
        return pa.record_batch({"word": words, "ids": packed_ids})


def _get_worker_encoder(shared: dict) -> CachingEncoder:
    """Get or create the encoder on the broadcast value, so a worker reuses its cache across tasks."""
    if "encoder" not in shared:
        shared["encoder"] = CachingEncoder(shared["definition"])
    return shared["encoder"]


def encode_in_order(
    batches: Iterable[pa.RecordBatch], shared: dict, end_id: int
) -> Iterator[dict]:
    """Yield each document's token ids and its token ``offset`` within the task's output."""
    task_offset = 0
    for batch in iter_text_slices(batches):
        ids, counts = _get_worker_encoder(shared).encode(batch["text"], end_id)
        yield {
            "doc_id": batch["doc_id"],
            "offset": task_offset + lengths_to_offsets(counts)[:-1],
            "n_tokens": counts,
            "ids": to_list_array(ids, counts),
        }
        task_offset += len(ids)


def encode_as_pieces(
    batches: Iterable[pa.RecordBatch],
    shared: dict,
    end_id: int,
    window: int,
    id_bytes: int,
) -> Iterator[dict]:
    """Tokenize each document and split it into full-window chunks plus a remainder.

    ``rank`` is a chunk's index among the task's chunks of the same length.
    """
    next_rank = np.zeros(window + 1, np.int64)
    for batch in iter_text_slices(batches):
        ids, counts = _get_worker_encoder(shared).encode(batch["text"], end_id)
        n_chunks = -(-counts // window)
        row_indices = np.repeat(np.arange(len(counts)), n_chunks)
        starts = window * concat_ranges(np.zeros_like(counts), n_chunks)
        lengths = np.minimum(window, counts[row_indices] - starts)
        histogram = np.bincount(lengths, minlength=window + 1)
        ranks = np.empty_like(lengths)
        ranks[np.argsort(lengths, kind="stable")] = concat_ranges(next_rank, histogram)
        next_rank += histogram
        packed_ids = ids.astype(f"<u{id_bytes}").tobytes()
        yield {
            "doc_id": batch["doc_id"].take(row_indices),
            "row": batch["row"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": counts[row_indices],
            "rank": ranks,
            "ids": split_bytes(packed_ids, id_bytes * lengths_to_offsets(lengths)[:-1]),
        }


def checksums(
    batches: Iterable[pa.RecordBatch], id_bytes: int | None
) -> Iterator[dict]:
    """Add the CRC-32 of ``ids``, a list column or a binary column with ``id_bytes`` bytes per id."""
    for batch in batches:
        if id_bytes:
            packed_ids, byte_offsets = get_bytes_and_offsets(batch["ids"])
            ids, offsets = (
                np.frombuffer(packed_ids, f"<u{id_bytes}"),
                byte_offsets // id_bytes,
            )
        else:
            ids, offsets = flatten_list_column(batch, "ids"), lengths_to_offsets(
                list_lengths(batch, "ids")
            )
        crcs = [
            zlib.crc32(ids[start:end].astype("<u4"))
            for start, end in pairwise(offsets.tolist())
        ]
        yield dict(zip(batch.schema.names, batch.columns)) | {
            "ids_crc32": np.array(crcs, np.int64)
        }
