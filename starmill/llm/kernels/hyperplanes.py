"""Random-hyperplane LSH, with exact cosine similarity checks within each bucket."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmill.kernels.arrays import (
    to_list_array,
    column,
    flatten_list_column,
    list_lengths,
    to_matrix,
    lengths_to_offsets,
    matrix_to_list_array,
)
from starmill.llm.kernels.links import (
    split_tile_blocks,
    label_components,
    iter_complete_tiles,
)
from starmill.llm.kernels.text import split_bytes, get_bytes_and_offsets

MOST_BITS, MOST_TABLES = 32, 1 << 12
_ROUNDING_TOLERANCE = 1e-12


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, applying max-abs scaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class SignHasher:
    """LSH with ``tables`` sets of ``bits`` random hyperplanes, for vectors of any dimension."""

    def __init__(self, bits: int, tables: int, seed: int) -> None:
        self.bits = bits
        self.tables = tables
        self._seed = seed
        self._planes: dict[int, np.ndarray] = {}

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sign bit for every hyperplane of every table."""
        dim = unit_vectors.shape[1]
        if dim not in self._planes:
            rng = np.random.default_rng([self._seed, dim])
            self._planes[dim] = rng.standard_normal((dim, self.tables * self.bits))
        return unit_vectors @ self._planes[dim] > 0

    def signatures(self, signs: np.ndarray) -> np.ndarray:
        """Pack the sign bits into one integer per table."""
        return signs.reshape(-1, self.tables, self.bits) @ (1 << np.arange(self.bits))


def _group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector dimension, yielding the rows and their normalized vectors."""
    for batch in batches:
        dims = list_lengths(batch, "vector")
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            yield rows, normalize_rows(to_matrix(rows, "vector", dim))


def sketched(batches: Iterable[pa.RecordBatch], hasher: SignHasher) -> Iterator[dict]:
    """Yield each node's sign-bit ``sketch`` and its ``buckets`` (dimension, signature, table)."""
    for rows, unit_vectors in _group_by_dimension(batches):
        signs = hasher.signs(unit_vectors)
        keys = unit_vectors.shape[1] << MOST_BITS | hasher.signatures(signs)
        packed = np.packbits(signs, axis=1)
        yield {
            "node": rows["node"],
            "sketch": split_bytes(
                packed.tobytes(), packed.shape[1] * np.arange(len(packed))
            ),
            "buckets": matrix_to_list_array(
                keys * MOST_TABLES + np.arange(hasher.tables)
            ),
        }


def _cosine_at_angle_fraction(fraction: float, threshold: float) -> float:
    """Return the cosine of a fraction of the threshold angle, ``arccos(threshold)``."""
    return np.cos(fraction * np.arccos(threshold))


def find_dense_cluster_centers(
    samples: pa.Table, threshold: float, min_samples: int, max_clusters: int
) -> list[np.ndarray]:
    """Return up to ``max_clusters`` cluster centres as unit vectors.

    Each cluster has at least ``min_samples`` samples within a radius of half the threshold angle.
    """
    centres = []
    for _, unit_vectors in _group_by_dimension(samples.combine_chunks().to_batches()):
        is_close = unit_vectors @ unit_vectors.T >= _cosine_at_angle_fraction(
            0.5, threshold
        )
        while (
            len(centres) < max_clusters
            and (counts := is_close.sum(axis=1)).max() >= min_samples
        ):
            members = is_close[counts.argmax()].copy()
            centres.append(
                normalize_rows(unit_vectors[members].sum(axis=0, keepdims=True))[0]
            )
            is_close[:, members] = False
    return centres


def with_crowds(
    batches: Iterable[pa.RecordBatch], centres: list[np.ndarray], threshold: float
) -> Iterator[dict]:
    """Add each vector's dense cluster (``crowd``, or -1) and the clusters to probe (``visit``).

    Members lie within half the threshold angle of their centre, so a vector more than 1.5 times
    that angle from the centre cannot match any of them. For each pair of clusters, only the
    higher-numbered one probes the other.
    """
    cluster_ids = np.arange(len(centres))
    for rows, unit_vectors in _group_by_dimension(batches):
        min_cosines = np.full(len(unit_vectors), -1.0)
        cosines = np.column_stack(
            [
                unit_vectors @ c if len(c) == unit_vectors.shape[1] else min_cosines
                for c in centres
            ]
        )
        is_member = (
            cosines > _cosine_at_angle_fraction(0.5, threshold) + _ROUNDING_TOLERANCE
        )
        assignments = np.where(
            is_member.any(axis=1), is_member.argmax(axis=1), len(centres)
        )
        probe_mask = (
            cosines > _cosine_at_angle_fraction(1.5, threshold) - _ROUNDING_TOLERANCE
        ) & (cluster_ids < assignments[:, None])
        yield dict(zip(rows.schema.names, rows.columns)) | {
            "crowd": np.where(assignments < len(centres), assignments, -1),
            "visit": to_list_array(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1)),
        }


def _first_collision_pairs(
    is_close: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    earlier_signatures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the close pairs that did not collide in an earlier table, to avoid double counting."""
    for buckets in earlier_signatures.T:
        is_close &= buckets[left, None] != buckets[right]
        if not is_close.any():
            break
    i, j = np.nonzero(is_close)
    return left[i], right[j]


def likely_entries(
    batches: Iterable[pa.RecordBatch], hasher: SignHasher, max_flips: int
) -> Iterator[dict]:
    """Yield candidate rows whose sketch is within ``max_flips`` bits of another in the same tile.

    Pairs that already collided in an earlier table are skipped.
    """
    n_bits = hasher.tables * hasher.bits
    for rows, tile_offsets in iter_complete_tiles(batches):
        sides = column(rows, "side")
        table_ids = column(rows, "bucket") % MOST_TABLES
        packed = np.frombuffer(
            get_bytes_and_offsets(rows["sketch"].combine_chunks())[0], np.uint8
        )
        sketches = packed.reshape(rows.num_rows, -1)
        is_candidate = np.zeros(rows.num_rows, bool)
        for start, end in pairwise(tile_offsets.tolist()):
            signs = np.unpackbits(sketches[start:end], axis=1, count=n_bits)
            left, right, is_diagonal = split_tile_blocks(sides[start:end])
            sign_vectors = 2 * signs.astype(np.float32) - 1
            is_close = (
                sign_vectors[left] @ sign_vectors[right].T >= n_bits - 2 * max_flips
            )
            if (is_close := np.triu(is_close, 1) if is_diagonal else is_close).any():
                earlier_signatures = hasher.signatures(signs)[:, : table_ids[start]]
                for endpoints in _first_collision_pairs(
                    is_close, left, right, earlier_signatures
                ):
                    is_candidate[start + endpoints] = True
        yield dict(zip(rows.schema.names, rows.filter(is_candidate).columns))


def verified_links(
    batches: Iterable[pa.RecordBatch], hasher: SignHasher, threshold: float
) -> Iterator[dict]:
    """Verify the candidate pairs in each tile by exact cosine similarity.

    Yields each matched ``node`` with its count of new matches (``links``) and the representative
    of its connected component within the tile (``partner``).
    """
    for rows, tile_offsets in iter_complete_tiles(batches):
        nodes, copies, sides = (
            column(rows, name) for name in ("node", "copies", "side")
        )
        table_ids = column(rows, "bucket") % MOST_TABLES
        values = flatten_list_column(rows, "vector")
        vector_offsets = lengths_to_offsets(list_lengths(rows, "vector"))
        for start, end in pairwise(tile_offsets.tolist()):
            n, tile = end - start, slice(start, end)
            unit_vectors = normalize_rows(
                values[vector_offsets[start] : vector_offsets[end]].reshape(n, -1)
            )
            left, right, is_diagonal = split_tile_blocks(sides[tile])
            is_close = unit_vectors[left] @ unit_vectors[right].T >= threshold
            if (is_close := np.triu(is_close, 1) if is_diagonal else is_close).any():
                earlier_signatures = hasher.signatures(hasher.signs(unit_vectors))[
                    :, : table_ids[start]
                ]
                i, j = _first_collision_pairs(is_close, left, right, earlier_signatures)
                match_counts = np.bincount(i, copies[tile][j], n) + np.bincount(
                    j, copies[tile][i], n
                )
                has_match = match_counts > 0
                representatives = nodes[tile][label_components(n, i, j)[has_match]]
                yield {
                    "node": nodes[tile][has_match],
                    "links": match_counts[has_match],
                    "partner": representatives,
                }
