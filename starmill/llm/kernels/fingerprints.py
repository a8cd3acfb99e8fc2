"""SimHash fingerprinting, Golay bucket keys and Hamming-distance checks of candidate pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash

from starmill.kernels.arrays import column
from starmill.llm.kernels.golay import find_nearby_codeword_indexes
from starmill.llm.kernels.links import (
    split_tile_blocks,
    build_spanning_edges,
    iter_complete_tiles,
)

_SEGMENT_EDGES = (0, 22, 43, 64)
_INDEX_BITS, _TABLE_BITS = 12, 6
_NEIGHBOR_WINDOW_ROWS = 16
_MAX_COMPARISON_CELLS = 1 << 18


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the text's SimHash: the bits set in more than half of its XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def with_fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_words: int, seed: int
) -> Iterator[dict]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        fingerprints = [
            fingerprint(text.as_py(), shingle_words, seed) for text in texts
        ]
        yield dict(zip(batch.schema.names, batch.columns)) | {
            "fingerprint": fingerprints
        }


def golay_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indexes and keys such that fingerprints within ``max_distance`` bits share a key.

    A key combines the Golay index of one of three segments, which tolerates two bit errors, with
    one exact-match band of the remaining bits. With up to eight errors, some segment has at most
    two, and using one more band than there are errors guarantees an error-free band. With up to
    four errors, three bands suffice: either a segment has two errors and leaves two for the bands,
    or another segment (and so a band within it) has none, or every segment has one.
    """
    n_bands = 3 if max_distance <= 4 else max_distance + 1
    bits = fingerprints.view(np.uint64)
    for segment, (low, high) in enumerate(pairwise(_SEGMENT_EDGES)):
        rotated = (bits >> low | bits << 1 << 63 - low).view(np.int64)
        width = high - low
        row_indexes, codeword_indexes = find_nearby_codeword_indexes(
            rotated & (1 << width) - 1
        )
        band_offsets = (width + (64 - width) * i // n_bands for i in range(n_bands + 1))
        for table_id, (start, end) in enumerate(
            pairwise(band_offsets), segment * n_bands
        ):
            band = rotated[row_indexes] >> start & (1 << end - start) - 1
            yield row_indexes, (
                band << _INDEX_BITS | codeword_indexes
            ) << _TABLE_BITS | table_id


def keyed(batches: Iterable[pa.RecordBatch], max_distance: int) -> Iterator[dict]:
    for batch in batches:
        fingerprints = column(batch, "node")
        for row_indexes, keys in golay_keys(fingerprints, max_distance):
            yield {"bucket": keys, "node": fingerprints[row_indexes]}


def _find_close_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of fingerprints within Hamming distance ``max_distance``.

    Most tiles are tiny, so comparing each row with the next few covers them all at once.
    """
    for rows, tile_offsets in iter_complete_tiles(batches):
        fingerprints, sides, tile_sizes = (
            column(rows, "node"),
            column(rows, "side"),
            np.diff(tile_offsets),
        )
        bits = fingerprints.view(np.uint64)
        for lag in range(1, min(_NEIGHBOR_WINDOW_ROWS, tile_sizes.max())):
            is_close = np.bitwise_count(bits[lag:] ^ bits[:-lag]) <= max_distance
            yield fingerprints[lag:][is_close], fingerprints[:-lag][is_close]
        for tile in np.flatnonzero(tile_sizes > _NEIGHBOR_WINDOW_ROWS):
            start, end = tile_offsets[tile : tile + 2]
            left, right = (
                start + block for block in split_tile_blocks(sides[start:end])[:2]
            )
            for chunk in np.array_split(
                left, 1 + len(left) * len(right) // _MAX_COMPARISON_CELLS
            ):
                i, j = np.nonzero(
                    np.bitwise_count(bits[chunk, None] ^ bits[right]) <= max_distance
                )
                yield fingerprints[chunk[i]], fingerprints[right[j]]


def verified_links(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[dict]:
    return build_spanning_edges(_find_close_pairs(batches, max_distance))
