"""Encoding of texts as word ids from a small vocabulary, and approximate template matching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from starmill.kernels.arrays import (
    to_list_array,
    column,
    flatten_list_column,
    list_lengths,
    lengths_to_offsets,
)
from starmill.llm.kernels.text import ALPHANUMERIC, split_words, iter_text_slices

_START_BITS = 32


def numbered_words(
    batches: Iterable[pa.RecordBatch], vocabulary: list[bytes]
) -> Iterator[dict]:
    """Encode each text's ``words`` as 1-based vocabulary ids, with 0 for unknown words."""
    vocabulary_array = pa.array(vocabulary, pa.large_binary())
    for batch in iter_text_slices(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        word_ids = to_list_array(words.places_in(vocabulary_array) + 1, words.counts)
        yield {"doc_id": batch["doc_id"], "n_words": words.counts, "words": word_ids}


def find_approximate_matches(
    template: np.ndarray, words: np.ndarray, max_edits: int
) -> list[tuple]:
    """Return the start, end and edit distance of the best non-overlapping matches.

    Uses Sellers' algorithm, computing one row of the DP table at a time. Each cell packs the edit
    distance into its high bits and the match start into its low bits.
    """
    edit_cost = 1 << _START_BITS
    positions = np.arange(len(words) + 1)
    dp_row = positions
    for word in template:
        next_row = dp_row + edit_cost
        next_row[1:] = np.minimum(
            next_row[1:], dp_row[:-1] + edit_cost * (words != word)
        )
        dp_row = (
            np.minimum.accumulate(next_row - edit_cost * positions)
            + edit_cost * positions
        )
    distances, starts = np.divmod(dp_row, edit_cost)
    ends = np.flatnonzero(distances <= max_edits)
    matches = []
    is_matched = np.zeros(len(words), bool)
    for end in ends[np.argsort(distances[ends], stable=True)].tolist():
        if not is_matched[starts[end] : end].any():
            is_matched[starts[end] : end] = True
            matches.append((starts[end], end, distances[end]))
    return matches


def verified_spans(
    batches: Iterable[pa.RecordBatch], templates: list[list]
) -> Iterator[dict]:
    """Yield matches of each candidate's ``template`` in its ``words``, offset by ``low``."""
    patterns = list(map(np.array, templates))
    for batch in batches:
        spans = np.split(
            flatten_list_column(batch, "words"),
            lengths_to_offsets(list_lengths(batch, "words"))[1:-1],
        )
        template_ids, max_edits = column(batch, "template"), column(batch, "max_edits")
        matches = [
            (i, *match)
            for i in range(batch.num_rows)
            for match in find_approximate_matches(
                patterns[template_ids[i]], spans[i], max_edits[i]
            )
        ]
        row_indexes, starts, ends, distances = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        span_offsets = column(batch, "low")[row_indexes]
        yield {
            "row": column(batch, "row")[row_indexes],
            "template": template_ids[row_indexes],
            "first_word": span_offsets + starts,
            "end_word": span_offsets + ends,
            "similarity": 1 - distances / column(batch, "length")[row_indexes],
        }
