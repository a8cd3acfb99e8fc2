"""Helpers to stream sorted tiles from record batches and reduce their pairs to spanning edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from starmill.kernels.arrays import column

_PENDING_LINKS = 1 << 20


def _tile_offsets(rows: pa.Table) -> np.ndarray:
    is_boundary = (np.diff(column(rows, "bucket")) != 0) | (
        np.diff(column(rows, "tile")) != 0
    )
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [rows.num_rows]])


def iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of complete tiles with their row offsets, including the final end offset."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*buffered, batch])
        offsets = _tile_offsets(rows)[:-1]
        buffered = rows.slice(offsets[-1]).to_batches()
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
    if buffered:
        rows = pa.Table.from_batches(buffered)
        yield rows, _tile_offsets(rows)


def split_tile_blocks(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indexes of a tile's two blocks, and whether they are the same block."""
    return np.flatnonzero(sides <= 0), np.flatnonzero(sides >= 0), sides[0] == 0


def label_components(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``n`` nodes with the smallest node in its connected component."""
    roots = np.arange(n)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def _to_star_edges(pairs: list[np.ndarray]) -> np.ndarray:
    nodes, endpoints = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    roots = nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
    return np.stack([nodes, roots])[:, nodes != roots]


def build_spanning_edges(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[dict]:
    """Reduce the pairs to about one edge (``a``, ``b``) per node, preserving connectivity."""
    buffered = [np.zeros((2, 0), np.int64)]
    buffer_size = 0
    for src, dst in pairs:
        buffered.append(np.stack([src, dst]))
        buffer_size += len(src) + 1
        if buffer_size > _PENDING_LINKS:
            star_edges = _to_star_edges(buffered)
            if 2 * star_edges.shape[1] > _PENDING_LINKS:
                yield dict(zip("ab", star_edges))
                star_edges = star_edges[:, :0]
            buffered = [star_edges]
            buffer_size = star_edges.shape[1]
    yield dict(zip("ab", _to_star_edges(buffered)))
