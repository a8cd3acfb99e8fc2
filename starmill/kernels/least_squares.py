"""Batched regularised least squares for low-dimensional factor vectors.

Each vector is fitted from its *moments* (sufficient statistics): the weighted sum of ``z z^T`` over
its ratings, plus the unweighted sums of ``TOTALS``. Here ``z`` is the partner vector (the movie's
when fitting a user, and vice versa) with the rating appended. Moments are additive, so each task
can aggregate its own rows, however many ratings a user or movie has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmill.kernels.arrays import (
    serialize_arrays,
    column,
    find_runs,
    to_matrix,
    factorize_column,
    lengths_to_offsets,
    matrix_to_list_array,
    slice_by_cost,
    concat_ranges,
    deserialize_arrays,
)

TOTALS = ("weight", "n_ratings", "scatter")
VALUES = ("rating", *TOTALS)

_PAIR = ["user_id", "movie_id"]
_NUMBERS_AT_ONCE = 1 << 18
_NUMBERS_POOLED = 1 << 22
# Small enough to fit in the CPU cache.
_NUMBERS_IN_CACHE = 1 << 16
# Minimum batch size and maximum rank at which a vectorised solve beats solving each system in turn.
_MANY_SYSTEMS, _LOW_RANK = 100, 24
_TOLERANCE = 1e-12
_FULL_EXCHANGES = 3

Batches = Iterable[pa.RecordBatch]


class LeastSquaresProblem(NamedTuple):
    """Minimise the weighted squared error plus ``reg`` * total weight * squared L2 norm."""

    rank: int
    reg: float
    nonnegative: bool

    @property
    def n_moments(self) -> int:
        return (self.rank + 1) * (self.rank + 2) // 2 + len(TOTALS)


def _solve_ldl(
    systems: np.ndarray, targets: np.ndarray, free: np.ndarray
) -> np.ndarray:
    """Solve positive definite systems for their ``free`` variables, fixing the others at zero.

    The last axis is the batch axis, so each LDL^T factorisation step is vectorised across systems.
    """
    rank, count = targets.shape
    if count < _MANY_SYSTEMS or rank > _LOW_RANK:
        reduced = np.where(
            free.T[:, :, None] & free.T[:, None, :], systems.T, np.eye(rank)
        )
        return np.linalg.solve(reduced, (targets * free).T[:, :, None])[:, :, 0].T
    factor, (inv_diag, x) = np.empty(systems.shape), np.empty((2, rank, count))
    for j in range(rank):
        multipliers = factor[:j, j] * inv_diag[:j]
        factor[j, j:] = systems[j, j:] - np.einsum(
            "kin,kn->in", factor[:j, j:], multipliers
        )
        x[j] = targets[j] - np.einsum("kn,kn->n", x[:j], multipliers)
        inv_diag[j] = free[j] / factor[j, j]
    for j in reversed(range(rank)):
        x[j] = (
            x[j] - np.einsum("in,in->n", factor[j, j + 1 :], x[j + 1 :])
        ) * inv_diag[j]
    return np.where(free, x, 0)


def solve_nonnegative(systems: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise ``x^T A x / 2 - b^T x`` over ``x >= 0`` for positive definite matrices ``A``.

    Uses block principal pivoting (Kim and Park, 2011). All variables that violate the optimality
    conditions are exchanged at once while this reduces the violation count. Otherwise only the
    last one is exchanged, which guarantees termination.
    """
    count, rank = targets.shape
    solutions, pending = np.zeros((count, rank)), np.arange(count)
    system, target, free = systems.T, targets.T, targets.T > 0
    min_violated, retries = np.full(count, rank + 1), np.full(count, _FULL_EXCHANGES)
    for _ in range(100 * rank):
        x = _solve_ldl(system, target, free)
        gradient = np.einsum("ijn,jn->in", system, x) - target
        solutions[pending] = x.T
        violated = np.where(free, x, gradient) < -_TOLERANCE * (
            1 + np.abs(target).max(axis=0)
        )
        unsolved = np.flatnonzero(violated.any(axis=0))
        if not len(unsolved):
            return np.maximum(solutions, 0)
        system = (
            system.take(unsolved, axis=-1)
            if rank <= _LOW_RANK
            else system.T[unsolved].T
        )
        pending, target, free, violated, min_violated, retries = (
            arr.take(unsolved, axis=-1)
            for arr in (pending, target, free, violated, min_violated, retries)
        )
        n_violated = violated.sum(axis=0)
        retries = np.where(n_violated < min_violated, _FULL_EXCHANGES, retries - 1)
        min_violated = np.minimum(min_violated, n_violated)
        free ^= violated & ((violated.cumsum(axis=0) == n_violated) | (retries >= 0))
    raise ArithmeticError(
        "the non-negative fit did not settle; the vectors are badly scaled"
    )


def _normalize_moments(
    moments: np.ndarray, problem: LeastSquaresProblem
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Gram matrices, right-hand sides and squared ratings, divided by total weight."""
    rank = problem.rank
    weight = moments[:, -len(TOTALS)]
    indices = np.zeros((rank + 1, rank + 1), np.int64)
    indices[np.triu_indices(rank + 1)] = np.arange(problem.n_moments - len(TOTALS))
    indices = np.maximum(indices, indices.T)
    normalized = moments / np.where(weight > 0, weight, np.inf)[:, None]
    # Keep the batch axis contiguous in memory for the vectorised low-rank solver.
    means = (
        normalized.T.take(indices, axis=0).T
        if rank <= _LOW_RANK
        else normalized.take(indices, 1)
    )
    return means[:, :rank, :rank], means[:, :rank, rank], means[:, rank, rank]


def _solve_normal_equations(
    gram: np.ndarray, target: np.ndarray, problem: LeastSquaresProblem
) -> np.ndarray:
    systems = gram.copy(order="K")
    diagonal = np.arange(problem.rank)
    systems[:, diagonal, diagonal] += problem.reg
    if problem.nonnegative:
        return solve_nonnegative(systems, target)
    return _solve_ldl(systems.T, target.T, np.ones(target.T.shape, bool)).T


def _fit_from_moments(
    ids: np.ndarray, moments: np.ndarray, problem: LeastSquaresProblem
) -> dict:
    """Fit factor vectors from fully aggregated moments and return the output columns."""
    weight, n_ratings, scatter = moments[:, -len(TOTALS) :].T
    gram, target, mean_square = _normalize_moments(moments, problem)
    x = _solve_normal_equations(gram, target, problem)
    mse = mean_square + np.einsum(
        "ni,ni->n", x, np.einsum("nij,nj->ni", gram, x) - 2 * target
    )
    return {
        "id": ids,
        "n_ratings": np.rint(n_ratings).astype(np.int64),
        "total_weight": weight,
        "features": matrix_to_list_array(x),
        "squared_error": weight * np.maximum(mse, 0) + scatter,
        "penalty": problem.reg * weight * np.einsum("ni,ni->n", x, x),
        "partner_penalty": problem.reg * weight * np.einsum("nii->n", gram),
    }


def _pad_groups(
    lengths: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort contiguous groups of ``entries`` by length and pad similar lengths to match, using -1.

    Returns the group order, the padded lengths and the concatenated padded entries.
    """
    order = np.argsort(lengths, kind="stable")
    sorted_lengths = lengths[order]
    starts, counts = find_runs(np.ceil(8 * np.log2(sorted_lengths)))
    padded_lengths = np.repeat(sorted_lengths[starts + counts - 1], counts)
    padded = np.full(padded_lengths.sum(), -1)
    source = concat_ranges(lengths_to_offsets(lengths)[order], sorted_lengths)
    padded[concat_ranges(lengths_to_offsets(padded_lengths)[:-1], sorted_lengths)] = (
        entries[source]
    )
    return order, padded_lengths, padded


class _RatingGroups(NamedTuple):
    """Ratings grouped by user or movie (``owners``), in the ``_pad_groups`` layout.

    For each rating, ``partner`` indexes ``vectors``, and ``value`` indexes ``stars`` and
    ``weights``. Padding entries have a zero vector and a zero rating.
    """

    owners: np.ndarray
    lengths: np.ndarray
    totals: np.ndarray
    vectors: np.ndarray
    partner: np.ndarray
    value: np.ndarray
    stars: np.ndarray
    weights: np.ndarray


def _append_padding_row(vectors: np.ndarray) -> np.ndarray:
    return np.pad(vectors, [(0, 1), (0, 0)])


def _append_padding_value(
    stars: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.append(stars, 0.0), np.append(weights, 1.0)


def _iter_stacked_groups(
    groups: _RatingGroups,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield group indices, ``z`` and weighted ``z`` for each batch of equal-length groups."""
    rank = groups.vectors.shape[1]
    offsets = lengths_to_offsets(groups.lengths)
    # An extra column avoids NumPy's symmetric matmul path, which is slow for short groups.
    width = rank + 2
    is_weighted = (groups.weights != 1).any()
    augmented = np.pad(groups.vectors, [(0, 0), (0, width - rank)])
    for start, count in zip(*find_runs(groups.lengths), strict=True):
        batch_size = max(
            1, _NUMBERS_IN_CACHE // ((groups.lengths[start] + width) * width)
        )
        for batch_start in range(start, start + count, batch_size):
            group_idx = np.arange(
                batch_start, min(batch_start + batch_size, start + count)
            )
            rows = slice(offsets[batch_start], offsets[batch_start + len(group_idx)])
            value_idx = groups.value[rows].reshape(len(group_idx), -1)
            z = augmented.take(groups.partner[rows].reshape(value_idx.shape), axis=0)
            z[:, :, rank] = groups.stars.take(value_idx)
            yield group_idx, z, (
                z * groups.weights.take(value_idx)[:, :, None] if is_weighted else z
            )


def _iter_gram_matrices(
    groups: _RatingGroups,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield group indices and the upper triangles of their weighted ``z z^T`` sums.

    Equal-length groups share one batched matrix product.
    """
    size = groups.vectors.shape[1] + 1
    upper_idx = np.ravel_multi_index(np.triu_indices(size), (size, size + 1))
    for group_idx, z, weighted in _iter_stacked_groups(groups):
        products = weighted[:, :, :-1].transpose(0, 2, 1) @ z
        yield group_idx, products.reshape(len(group_idx), -1).take(upper_idx, 1)


def _iter_moments(groups: _RatingGroups) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield owners and their moments in batches large enough to solve efficiently."""

    def concat_moments(
        chunks: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        group_idx, products = map(np.concatenate, zip(*chunks, strict=True))
        return groups.owners[group_idx], np.hstack([products, groups.totals[group_idx]])

    buffer, size = [], 0
    for group_idx, products in _iter_gram_matrices(groups):
        buffer.append((group_idx, products))
        size += products.size
        if 2 * size >= _NUMBERS_AT_ONCE:
            yield concat_moments(buffer)
            buffer, size = [], 0
    if buffer:
        yield concat_moments(buffer)


def _solve_group_factors(
    groups: _RatingGroups, problem: LeastSquaresProblem
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield owners and their fitted vectors. Each group must contain all of its owner's ratings.

    Unconstrained high-rank problems are solved without moments. With fewer ratings than features,
    the solution is a linear combination of the partner vectors, so the smaller dual system gives
    the same minimum.
    """
    rank = problem.rank
    if problem.nonnegative or rank <= _LOW_RANK:
        for owners, moments in _iter_moments(groups):
            yield owners, _solve_normal_equations(
                *_normalize_moments(moments, problem)[:2], problem
            )
        return
    weight = groups.totals[:, :1]
    ridge = problem.reg * np.where(weight > 0, weight, 1)
    for group_idx, z, weighted in _iter_stacked_groups(groups):
        partners = weighted[:, :, :rank].transpose(0, 2, 1)
        use_dual = z.shape[1] < rank
        if use_dual:
            systems = z[:, :, :rank] @ partners
            targets = z[:, :, rank, None]
        else:
            products = partners @ z
            systems = products[:, :, :rank]
            targets = products[:, :, rank, None]
        np.einsum("nii->ni", systems)[:] += ridge[group_idx]
        x = np.linalg.solve(systems, targets)
        yield groups.owners[group_idx], (partners @ x if use_dual else x)[:, :, 0]


def _iter_joined_moments(
    batch: pa.RecordBatch, rank: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(column(batch, "id"), kind="stable")
    values = np.column_stack([column(batch, name) for name in VALUES]).astype(
        np.float64
    )
    ids = column(batch, "id")[order]
    vectors = to_matrix(batch, "features", rank)
    starts, lengths = find_runs(ids)
    totals = np.add.reduceat(values[order, 1:], starts)
    group_order, lengths, rows = _pad_groups(lengths, order)
    ratings = (
        _append_padding_row(vectors),
        rows,
        rows,
        *_append_padding_value(*values[:, :2].T),
    )
    return _iter_moments(
        _RatingGroups(ids[starts[group_order]], lengths, totals[group_order], *ratings)
    )


def partial_moments(batches: Batches, problem: LeastSquaresProblem) -> Iterator[dict]:
    """Compute moments per ``id`` for each batch of ratings joined to their partner vectors."""
    for batch in batches:
        for ids, moments in _iter_joined_moments(batch, problem.rank):
            yield {"id": ids, "moments": matrix_to_list_array(moments)}


def fit_joined(batches: Batches, problem: LeastSquaresProblem) -> Iterator[dict]:
    """Fit a vector per ``id`` from ratings joined to their partner vectors.

    The input must be sorted by ``id`` and contain all ratings for each id.
    """
    boundary_moments: dict[int, np.ndarray] = {}
    for batch in batches:
        boundary_ids = column(batch, "id")[[0, -1]]
        for ids, moments in _iter_joined_moments(batch, problem.rank):
            is_boundary = np.isin(ids, boundary_ids)
            yield _fit_from_moments(ids[~is_boundary], moments[~is_boundary], problem)
            for owner, partial in zip(
                ids[is_boundary].tolist(), moments[is_boundary], strict=True
            ):
                boundary_moments[owner] = boundary_moments.get(owner, 0) + partial
    if boundary_moments:
        yield _fit_from_moments(
            np.array([*boundary_moments]),
            np.array([*boundary_moments.values()]),
            problem,
        )


def fit_moments(batches: Batches, problem: LeastSquaresProblem) -> Iterator[dict]:
    """Sum partial moments and fit a vector per ``id``. The input must be sorted by ``id``."""
    ids = np.zeros(0, np.int64)
    moments = np.zeros((0, problem.n_moments))
    for batch in batches:
        if len(ids) > 1:
            yield _fit_from_moments(ids[:-1], moments[:-1], problem) | {
                "moments": matrix_to_list_array(moments[:-1])
            }
        partials = np.vstack(
            [moments[-1:], to_matrix(batch, "moments", problem.n_moments)]
        )
        ids, starts = np.unique(
            np.append(ids[-1:], column(batch, "id")), return_index=True
        )
        moments = np.add.reduceat(partials, starts)
    if len(ids):
        yield _fit_from_moments(ids, moments, problem) | {
            "moments": matrix_to_list_array(moments)
        }


def _to_weighted_pairs(ratings: pa.RecordBatch) -> pa.Table:
    """Convert each rating to a weighted user-movie pair; ``weight`` defaults to 1."""
    ones = np.ones(ratings.num_rows)
    weight = ratings["weight"] if "weight" in ratings.schema.names else ones
    values = dict(zip(VALUES, (ratings["rating"], weight, ones, 0 * ones), strict=True))
    return pa.table({name: ratings[name] for name in _PAIR} | values)


def _merge_duplicate_pairs(pairs: pa.Table) -> pa.Table:
    """Aggregate to one row per user-movie pair, preserving its contribution to the objective."""
    stars, weight, n_ratings, scatter = (column(pairs, name) for name in VALUES)
    terms = weight * stars, weight, n_ratings, weight * stars * stars + scatter
    rows = pa.table([*pairs.select(_PAIR).columns, *terms], [*_PAIR, *VALUES])
    sums = rows.group_by(_PAIR, use_threads=False).aggregate(
        [(name, "sum") for name in VALUES]
    )
    stars, weight, n_ratings, sum_squares = (
        column(sums, f"{name}_sum") for name in VALUES
    )
    mean = stars / np.where(weight != 0, weight, np.inf)
    values = mean, weight, n_ratings, np.maximum(sum_squares - mean * stars, 0)
    return pa.table([*sums.select(_PAIR).columns, *values], rows.column_names)


def packed_ratings(batches: Batches, held_rows: int) -> Iterator[dict]:
    """Apply ``pack_histories`` to raw ratings, which must be partitioned by user.

    Duplicate pairs sum to the same moments whether or not they are merged. They are merged only
    once the buffer exceeds ``held_rows``, so task memory is bounded by the distinct pair count.
    """
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(_to_weighted_pairs(batch))
        n_rows += batch.num_rows
        if n_rows > held_rows:
            buffer = [_merge_duplicate_pairs(pa.concat_tables(buffer))]
            n_rows = buffer[0].num_rows
            held_rows = max(held_rows, 2 * n_rows)
    return pack_histories(batch for pairs in buffer for batch in pairs.to_batches())


def pack_histories(batches: Batches) -> Iterator[dict]:
    """Pack weighted pairs, which must be partitioned by user, into one ``histories`` row.

    Everything independent of the factor vectors is precomputed once for all iterations: ratings
    are sorted and padded both by user and by movie. Each is encoded as a compact integer whose high
    bits index the partner and whose low bits index the (rating, weight) combination.
    """
    if not (nonempty_batches := list(filter(len, batches))):
        return
    pairs = pa.Table.from_batches(nonempty_batches)
    users, movies, (stars, star_idx), (weights, weight_idx) = (
        factorize_column(pairs, name) for name in (*_PAIR, "rating", "weight")
    )
    values, value_idx = factorize_column(
        pa.table({"value": star_idx * len(weights) + weight_idx}), "value"
    )
    arrays = [
        *_append_padding_value(
            stars[values // len(weights)], weights[values % len(weights)]
        )
    ]
    bits = len(values).bit_length()
    total_columns = [column(pairs, name) for name in TOTALS]
    for (ids, owner_idx), (partner_ids, partner_idx) in (
        (users, movies),
        (movies, users),
    ):
        codes = np.append(
            partner_idx << bits | value_idx, len(partner_ids) << bits | len(values)
        )
        totals = np.column_stack(
            [np.bincount(owner_idx, terms) for terms in total_columns]
        )
        order, lengths, rows = _pad_groups(
            np.bincount(owner_idx),
            np.argsort(_downcast_counts(owner_idx), kind="stable"),
        )
        arrays += [
            ids,
            _downcast_counts(order),
            _downcast_counts(lengths),
            totals[order],
            _downcast_counts(codes)[rows],
        ]
    yield {"histories": [serialize_arrays(*arrays)]}


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


class _PackedHistories(NamedTuple):
    """The per-user or per-movie arrays written by ``pack_histories``, with ascending ``ids``."""

    stars: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    order: np.ndarray
    lengths: np.ndarray
    totals: np.ndarray
    codes: np.ndarray

    def groups(self, partner_vectors: np.ndarray) -> _RatingGroups:
        """Decode the ratings and attach ``partner_vectors``; owners are indices into ``ids``."""
        bits = (len(self.stars) - 1).bit_length()
        owners = self.order, self.lengths.astype(np.int64), self.totals
        ratings = (
            self.codes >> bits,
            self.codes & ((1 << bits) - 1),
            self.stars,
            self.weights,
        )
        return _RatingGroups(*owners, _append_padding_row(partner_vectors), *ratings)


def _histories(
    batches: Batches, movies: pa.Table, rank: int
) -> Iterator[tuple[np.ndarray, _RatingGroups, np.ndarray, _PackedHistories]]:
    """Unpack each row into user ids, user groups, indices into ``movies`` and movie histories."""
    movie_ids = column(movies, "movie_id")
    vectors = to_matrix(movies, "features", rank)
    for stars, weights, *arrays in deserialize_arrays(batches, "histories"):
        halves = arrays[: len(arrays) // 2], arrays[len(arrays) // 2 :]
        by_user, by_movie = (_PackedHistories(stars, weights, *half) for half in halves)
        movie_idx = np.searchsorted(movie_ids, by_movie.ids)
        yield by_user.ids, by_user.groups(
            vectors.take(movie_idx, 0)
        ), movie_idx, by_movie


def fit_users(
    batches: Batches, movies: pa.Table, problem: LeastSquaresProblem
) -> Iterator[dict]:
    """Fit user vectors from rating histories. ``movies`` must be sorted by ascending id."""
    for user_ids, groups, *_ in _histories(batches, movies, problem.rank):
        for user_idx, moments in _iter_moments(groups):
            yield _fit_from_moments(user_ids[user_idx], moments, problem)


def _fit_user_chunks(
    batches: Batches, movies: pa.Table, problem: LeastSquaresProblem
) -> Iterator[_RatingGroups]:
    """Fit user vectors and yield them with their ratings grouped by movie index."""
    for user_ids, groups, movie_idx, by_movie in _histories(
        batches, movies, problem.rank
    ):
        user_vectors = np.empty((len(user_ids), problem.rank))
        for user_idx, vectors in _solve_group_factors(groups, problem):
            user_vectors[user_idx] = vectors
        yield by_movie.groups(user_vectors)._replace(owners=movie_idx[by_movie.order])


def _aggregate_movie_moments(
    shares: Iterable[_RatingGroups],
    movies: pa.Table,
    problem: LeastSquaresProblem,
    blocks: int,
    is_final: bool,
) -> Iterator[dict]:
    """Aggregate the moments for one block of movies.

    If ``is_final``, the input must contain all their ratings, and fitted vectors are yielded instead.
    """
    movie_ids = column(movies, "movie_id")
    block_size = -(-movies.num_rows // blocks)
    sums = np.zeros((block_size, problem.n_moments))
    movie_idx = np.full(block_size, -1)
    for groups in shares:
        for rated_idx, moments in _iter_moments(groups):
            sums[rated_idx // blocks] += moments
            movie_idx[rated_idx // blocks] = rated_idx
    rated_idx = movie_idx[movie_idx >= 0]
    for rows in slice_by_cost(
        np.full(len(rated_idx), 2 * problem.n_moments), _NUMBERS_AT_ONCE
    ):
        ids = movie_ids[rated_idx[rows]]
        moments = sums[rated_idx[rows] // blocks]
        if is_final:
            yield _fit_from_moments(ids, moments, problem)
        else:
            yield {"id": ids, "moments": matrix_to_list_array(moments)}


def movie_moments(
    batches: Batches, movies: pa.Table, problem: LeastSquaresProblem, is_final: bool
) -> Iterator[dict]:
    """Fit user vectors and sum their contributions to each movie's moments in a single pass."""
    return _aggregate_movie_moments(
        _fit_user_chunks(batches, movies, problem), movies, problem, 1, is_final
    )


def _compact_indices(indices: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of which of ``count`` rows are used, and ``indices`` remapped to those rows."""
    is_used = np.zeros(count, bool)
    is_used[indices] = True
    return is_used, _downcast_counts(lengths_to_offsets(is_used))[indices]


def shares_by_block(
    batches: Batches, movies: pa.Table, problem: LeastSquaresProblem, blocks: int
) -> Iterator[dict]:
    """Fit user vectors, then serialise the ratings and user vectors each movie block needs."""
    for groups in _fit_user_chunks(batches, movies, problem):
        movie_idx, lengths, totals, vectors, user_idx, value_idx, stars, weights = (
            groups
        )
        block_ids = movie_idx % blocks
        starts = lengths_to_offsets(lengths)
        order = np.argsort(block_ids, kind="stable")
        for group_idx in filter(
            len, np.split(order, lengths_to_offsets(np.bincount(block_ids))[1:])
        ):
            rows = concat_ranges(starts[group_idx], lengths[group_idx])
            user_mask, local_user_idx = _compact_indices(user_idx[rows], len(vectors))
            value_mask, local_value_idx = _compact_indices(value_idx[rows], len(stars))
            ratings = (
                vectors[user_mask],
                local_user_idx,
                local_value_idx,
                stars[value_mask],
                weights[value_mask],
            )
            chunk = (
                movie_idx[group_idx],
                lengths[group_idx],
                totals[group_idx],
                *ratings,
            )
            yield {
                "block": block_ids[group_idx[:1]],
                "shares": [serialize_arrays(*chunk)],
            }


def _merge_chunks(shares: list[_RatingGroups]) -> _RatingGroups:
    """Merge rating chunks into a single chunk with one group per owner."""
    owners, lengths, totals, vectors, partner_idx, value_idx, stars, weights = map(
        np.concatenate, zip(*shares, strict=True)
    )
    n_rows, n_vectors, n_values = np.array(
        [(len(chunk.partner), len(chunk.vectors), len(chunk.stars)) for chunk in shares]
    ).T
    order = np.argsort(owners, kind="stable")
    starts, _ = find_runs(owners[order])
    entries = concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])
    group_order, lengths, rows = _pad_groups(
        np.add.reduceat(lengths[order], starts), entries
    )
    partner_idx, value_idx = (
        np.append(indices + np.repeat(lengths_to_offsets(sizes)[:-1], n_rows), -1)[rows]
        for indices, sizes in ((partner_idx, n_vectors), (value_idx, n_values))
    )
    totals = np.add.reduceat(totals[order], starts)
    ratings = (
        _append_padding_row(vectors),
        partner_idx,
        value_idx,
        *_append_padding_value(stars, weights),
    )
    return _RatingGroups(
        owners[order[starts[group_order]]], lengths, totals[group_order], *ratings
    )


def _coalesce_chunks(shares: Iterable[_RatingGroups]) -> Iterator[_RatingGroups]:
    """Coalesce small chunks, since a movie needs a full row of moments for each chunk it is in."""
    buffer, size = [], 0
    for chunk in shares:
        buffer.append(chunk)
        size += sum(arr.size for arr in chunk)
        if size >= _NUMBERS_POOLED:
            merged = _merge_chunks(buffer)
            buffer = []
            size = 0
            yield merged
    if buffer:
        yield _merge_chunks(buffer)


def block_moments(
    batches: Batches,
    movies: pa.Table,
    problem: LeastSquaresProblem,
    blocks: int,
    is_final: bool,
) -> Iterator[dict]:
    """Aggregate moments from a partition holding the serialised chunks of a single movie block."""
    shares = map(_RatingGroups._make, deserialize_arrays(batches, "shares"))
    if problem.rank > _LOW_RANK:
        shares = _coalesce_chunks(shares)
    return _aggregate_movie_moments(shares, movies, problem, blocks, is_final)
