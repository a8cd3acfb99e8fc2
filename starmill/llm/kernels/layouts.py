"""Sequence packing planned from a histogram of chunk lengths.

The cost depends on the context window size, not the corpus size (Krell et al., 2021).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from starmill.kernels.arrays import concat_ranges

_TOLERANCE = 1e-9
_STEPS_PER_LENGTH = 8


class PackingLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences.

    ``pieces`` counts each sequence's chunks by length, and ``free`` is its unused capacity.
    """

    pieces: Counter
    repeats: int
    free: int


def enumerate_length_combinations(total: int, max_parts: int) -> np.ndarray:
    """Return all integer partitions of ``total`` into at most ``max_parts`` parts.

    Each row is in descending order and padded with zeros.
    """
    combinations = np.zeros((1, 0), np.int64)
    remaining = np.array([total])
    last_parts = np.array([total])
    for n_slots in range(max_parts, 0, -1):
        min_sizes = -(-remaining // n_slots)
        n_options = np.minimum(remaining, last_parts) - min_sizes + 1
        last_parts = concat_ranges(min_sizes, n_options)
        combinations = np.column_stack(
            [np.repeat(combinations, n_options, axis=0), last_parts]
        )
        remaining = np.repeat(remaining, n_options) - last_parts
    return combinations


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the combinations' repeat counts to the histogram by non-negative least squares.

    Uses the Lawson-Hanson active-set method, which selects at most one combination per length.
    """
    scale = max(1, histogram.max())
    target = histogram[1:] / scale
    active = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    basis = np.zeros((len(target), 0))
    for _ in range(_STEPS_PER_LENGTH * len(target)):
        gains = np.append(0, target - basis @ repeats)[combinations].sum(axis=1)
        best = gains.argmax()
        if gains[best] <= _TOLERANCE or best in active:
            break
        length_counts = np.bincount(combinations[best], minlength=len(histogram))[1:]
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        basis = np.column_stack([basis, length_counts])
        while (
            unconstrained := np.linalg.solve(basis.T @ basis, basis.T @ target)
        ).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            basis = basis[:, keep_mask]
        repeats = unconstrained
    return np.bincount(active, repeats * scale, len(combinations))


def _fill_combination(
    length_bins: list[int], repeats: int, remaining: list[int], bin_width: int
) -> Iterator[PackingLayout]:
    """Fill a combination of length bins, consuming chunks from ``remaining`` while available."""
    while repeats:
        chunk_counts = Counter()
        for length_bin in length_bins:
            lengths = range(length_bin * bin_width, (length_bin - 1) * bin_width, -1)
            length = next((n for n in lengths if remaining[n] > chunk_counts[n]), None)
            if length is None:
                return
            chunk_counts[length] += 1
        n_filled = min(
            repeats, *(remaining[length] // n for length, n in chunk_counts.items())
        )
        for length, n in chunk_counts.items():
            remaining[length] -= n * n_filled
        repeats -= n_filled
        yield PackingLayout(
            chunk_counts, n_filled, len(remaining) - 1 - sum(chunk_counts.elements())
        )


def _pack_best_fit_decreasing(
    layouts: list[PackingLayout], remaining: list[int]
) -> list[PackingLayout]:
    """Pack the remaining chunks, longest first, where they leave the least unused capacity."""
    window_size = len(remaining) - 1
    by_free_space = attrgetter("free")
    layouts = sorted(
        [*layouts, PackingLayout(Counter(), sum(remaining), window_size)],
        key=by_free_space,
    )
    for length in range(window_size, 0, -1):
        n_pending = remaining[length]
        while n_pending:
            chunk_counts, repeats, free_space = layouts.pop(
                bisect_left(layouts, length, key=by_free_space)
            )
            per_sequence = min(free_space // length, n_pending)
            n_filled = min(repeats, n_pending // per_sequence)
            new_layout = PackingLayout(
                chunk_counts + Counter({length: per_sequence}),
                n_filled,
                free_space - per_sequence * length,
            )
            insort(layouts, new_layout, key=by_free_space)
            if n_filled < repeats:
                insort(
                    layouts,
                    PackingLayout(chunk_counts, repeats - n_filled, free_space),
                    key=by_free_space,
                )
            n_pending -= per_sequence * n_filled
    return [layout for layout in layouts if layout.pieces]


def plan_layouts(
    histogram: np.ndarray, max_parts: int, bin_width: int
) -> list[PackingLayout]:
    """Return layouts that pack every chunk exactly once.

    ``histogram`` counts chunks by length, from 0 to the window size. The solver works on lengths
    rounded up to multiples of ``bin_width``. Its repeat counts are rounded, and leftover chunks
    are packed greedily by their exact lengths.
    """
    n_bins = (len(histogram) - 1) // bin_width
    binned_histogram = np.append(
        0, histogram[1 : n_bins * bin_width + 1].reshape(n_bins, bin_width).sum(axis=1)
    )
    combinations = enumerate_length_combinations(n_bins, max_parts)
    repeats = np.rint(solve_repeats(combinations, binned_histogram)).astype(np.int64)
    remaining, layouts = histogram.tolist(), []
    # Fill combinations with the longest chunks first, since short leftovers are easier to pack.
    for index in np.flatnonzero(repeats)[::-1]:
        length_bins = [
            length_bin for length_bin in combinations[index].tolist() if length_bin
        ]
        layouts += _fill_combination(
            length_bins, int(repeats[index]), remaining, bin_width
        )
    return _pack_best_fit_decreasing(layouts, remaining)
