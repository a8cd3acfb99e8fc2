"""Top-k maximum inner product search over one query shard and one candidate block."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.kernels.arrays import (
    column,
    search_sorted,
    to_matrix,
    to_struct_list_array,
)

_QUERY_BATCH_SIZE = 256
_FIRST_BAND, _WIDEST_BAND = 256, 1024
# Relative tolerance for floating-point error in a bound or a matrix product.
_PRUNING_TOLERANCE = 1e-9


class SearchParams(NamedTuple):
    """Top-``k`` search settings. If ``decimals`` is set, scores are compared at that precision.

    The search is exact unless ``hit_share`` and ``score_share`` are both below 1. It then stops
    once a ``hit_share`` fraction of all results is guaranteed to be in the true top k, and every
    other result is guaranteed to score at least ``score_share`` times the true score at its rank.
    """

    k: int
    decimals: int | None = None
    hit_share: float = 1.0
    score_share: float = 1.0


def _bucket_by_norm(norms: np.ndarray) -> list[np.ndarray]:
    """Bucket candidate indices by descending norm, with indices ascending within each bucket."""
    order = np.argsort(-norms, kind="stable")
    buckets, start = [], 0
    while start < len(norms):
        size = min(max(start, _FIRST_BAND), _WIDEST_BAND)
        buckets.append(np.sort(order[start : start + size]))
        start += size
    return buckets


def _round_scores(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    return scores if decimals is None else np.round(scores, decimals)


def _top_k_indices(scores: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` column indices above each row's threshold, padded with -1.

    Ties are broken by lowest index.
    """
    top_idx = np.full((len(scores), k), -1)
    rows = np.arange(len(scores))
    for i in range(k):
        best = scores.argmax(axis=1)
        is_above = scores[np.arange(len(rows)), best] > thresholds[rows]
        if not is_above.all():
            rows = rows[is_above]
            best = best[is_above]
            scores = scores[is_above]
        if not len(rows):
            break
        top_idx[rows, i] = best
        scores[np.arange(len(rows)), best] = -np.inf
    return top_idx


def _search_top_k(
    queries: np.ndarray,
    vectors: np.ndarray,
    buckets: list[tuple[np.ndarray, float]],
    excluded: np.ndarray | None,
    wanted: SearchParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top-k vectors for each query.

    A dot product is bounded by the product of the norms (Cauchy-Schwarz), so a query stops at the
    first bucket whose maximum norm is too small to improve its results.
    """
    k, decimals = wanted.k, wanted.decimals
    indices = np.full((len(queries), k), -1)
    scores = np.full((len(queries), k), -np.inf)
    norms = np.linalg.norm(queries, axis=1)
    for bucket, max_norm in buckets:
        if np.mean(scores >= norms[:, None] * max_norm) >= wanted.hit_share:
            max_norm *= wanted.score_share
        upper_bounds = norms * max_norm
        thresholds = _round_scores(scores[:, -1], decimals) - _PRUNING_TOLERANCE * (
            1 + upper_bounds
        )
        active_rows = np.flatnonzero(upper_bounds > thresholds)
        if not len(active_rows):
            break
        bucket_scores = _round_scores(
            queries[active_rows] @ vectors[bucket].T, decimals
        )
        if excluded is not None:
            bucket_scores[excluded[bucket][:, active_rows].T] = -np.inf
        top_idx = _top_k_indices(bucket_scores, thresholds[active_rows], k)
        rows = active_rows[top_idx[:, 0] >= 0]
        top_idx = top_idx[top_idx[:, 0] >= 0]
        # Recompute with a fixed summation order so that scores do not depend on batching.
        rescored = np.cumsum(queries[rows, None] * vectors[bucket[top_idx]], axis=2)[
            :, :, -1
        ]
        merged_scores = np.hstack(
            [scores[rows], np.where(top_idx < 0, -np.inf, rescored)]
        )
        merged_idx = np.hstack(
            [indices[rows], np.where(top_idx < 0, -1, bucket[top_idx])]
        )
        best = np.lexsort((merged_idx, -_round_scores(merged_scores, decimals)))[:, :k]
        indices[rows] = np.take_along_axis(merged_idx, best, axis=1)
        scores[rows] = np.take_along_axis(merged_scores, best, axis=1)
    return indices, scores


def highest_products(
    queries: pa.Table, movies: pa.Table, rank: int, wanted: SearchParams
) -> Iterator[dict]:
    """Find the top-k movies by dot product for each query, breaking ties by lowest movie id.

    ``queries`` has one row with ``features`` per ``id``, plus one row with ``barred_id`` for each
    movie to exclude from that query's results.
    """
    exclusions = queries.filter(pc.is_valid(queries.column("barred_id"))).sort_by("id")
    queries = queries.filter(pc.is_null(queries.column("barred_id"))).sort_by("id")
    movies = movies.sort_by("movie_id")
    ids = column(queries, "id")
    query_vectors = to_matrix(queries, "features", rank)
    movie_ids = column(movies, "movie_id")
    vectors = to_matrix(movies, "features", rank)
    norms = np.linalg.norm(vectors, axis=1)
    buckets = [(bucket, norms[bucket].max()) for bucket in _bucket_by_norm(norms)]

    excluded_rows, has_query = search_sorted(ids, column(exclusions, "id"))
    excluded_movies, has_movie = search_sorted(
        movie_ids, column(exclusions, "barred_id")
    )
    excluded_rows = excluded_rows[has_query & has_movie]
    excluded_movies = excluded_movies[has_query & has_movie]

    indices = np.empty((len(ids), wanted.k), np.int64)
    scores = np.empty((len(ids), wanted.k))
    for start in range(0, len(ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        first, last = np.searchsorted(excluded_rows, [batch.start, batch.stop])
        excluded = None
        if last > first:
            excluded = np.zeros((len(movie_ids), _QUERY_BATCH_SIZE), bool)
            excluded[excluded_movies[first:last], excluded_rows[first:last] - start] = (
                True
            )
        indices[batch], scores[batch] = _search_top_k(
            query_vectors[batch], vectors, buckets, excluded, wanted
        )

    is_match = indices >= 0
    matches = {"movie_id": movie_ids[indices[is_match]], "score": scores[is_match]}
    yield {"id": ids, "matches": to_struct_list_array(is_match.sum(axis=1), **matches)}
