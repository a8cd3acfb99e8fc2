"""Language-agnostic text features based on byte, word and line statistics."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.kernels.arrays import matrix_to_list_array
from starmill.llm.kernels.boosting import Forest
from starmill.llm.kernels.text import (
    NON_WHITESPACE,
    EncodedWords,
    byte_mask,
    get_bytes_and_offsets,
    split_words,
    count_code_pairs,
    iter_text_slices,
)

_NON_NEWLINE = byte_mask(set(range(256)) - set(b"\r\n"))
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "bracket": b"\"'()[]{}<>",
    "symbol": b"#$%&*+-/=@\\^_`|~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_SHORT_WORD = 3
_LONG_WORD = 15
_SHORT_LINE = 30
_LONG_LINE = 1000


def _byte_class_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    n = len(texts)
    sizes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    class_lookup = bytearray(256)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        for byte in class_bytes:
            class_lookup[byte] = class_id
    flat_indexes = np.repeat(n_classes * np.arange(n), sizes)
    flat_indexes += np.frombuffer(data.translate(class_lookup), np.uint8)
    ratios = np.bincount(flat_indexes, minlength=n * n_classes).reshape(
        n, n_classes
    ).T / np.maximum(1, sizes)
    return {"bytes": sizes} | {
        f"{name}_share": ratio for name, ratio in zip(_BYTE_CLASSES, ratios[1:])
    }


def _text_unit_features(
    name: str, units: EncodedWords, short_threshold: int, long_threshold: int
) -> dict[str, np.ndarray]:
    """Compute count, length and repetition features for the words or lines of each text."""
    n = len(units.counts)
    text_indexes = units.owners()
    codes = units.codes
    lengths = pc.binary_length(units.distinct).to_numpy()[codes]
    pair_text_indexes, _, pair_counts = count_code_pairs(text_indexes, codes)
    max_counts = np.zeros(n, np.int64)
    np.maximum.at(max_counts, pair_text_indexes, pair_counts)
    repeats_previous = (codes[1:] == codes[:-1]) & (
        text_indexes[1:] == text_indexes[:-1]
    )
    sums = {
        f"{name}_length": np.bincount(text_indexes, lengths, n),
        f"short_{name}_share": np.bincount(text_indexes, lengths <= short_threshold, n),
        f"long_{name}_share": np.bincount(text_indexes, lengths >= long_threshold, n),
        f"distinct_{name}_share": np.bincount(pair_text_indexes, minlength=n),
        f"doubled_{name}_share": np.bincount(text_indexes[1:], repeats_previous, n),
        f"commonest_{name}_share": max_counts,
    }
    means = {
        feature: total / np.maximum(1, units.counts) for feature, total in sums.items()
    }
    return {f"{name}s": units.counts} | means


def compute_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all features for each text. Every feature is 0 for an empty text."""
    word_features = _text_unit_features(
        "word", split_words(texts, NON_WHITESPACE), _SHORT_WORD, _LONG_WORD
    )
    line_features = _text_unit_features(
        "line", split_words(texts, _NON_NEWLINE), _SHORT_LINE, _LONG_LINE
    )
    return _byte_class_features(texts) | word_features | line_features


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_features(texts).values())).astype(
        np.float32
    )


def described(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in iter_text_slices(batches):
        features = matrix_to_list_array(_build_feature_matrix(batch["text"]))
        yield {"doc_id": batch["doc_id"], "label": batch["label"], "figures": features}


def scores(texts: pa.Array, forest: Forest) -> pa.Array:
    slices = iter_text_slices(pa.table({"text": texts}).to_batches())
    return pa.array(
        np.concatenate(
            [[], *(forest.predict(_build_feature_matrix(s["text"])) for s in slices)]
        )
    )
