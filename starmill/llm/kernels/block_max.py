"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starmill.kernels.arrays import lengths_to_offsets, concat_ranges

# Upper bounds and scores are summed in the same order, so this is only a safety margin.
_ROUNDING_TOLERANCE = 1e-12
_FIRST_WAVE, _WAVE_GROWTH = 4, 4


class BlockMaxIndex(NamedTuple):
    """Posting lists split into segments at shared block boundaries, with each segment's max weight.

    The segments of term ``t`` span ``term_edges[t]:term_edges[t + 1]``. Segment ``s`` belongs to
    block ``blocks[s]``, and its postings span ``edges[s]:edges[s + 1]``.
    """

    term_edges: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    edges: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int,
    ) -> BlockMaxIndex:
        """Index the postings, with upper bounds shared by ``block_size`` consecutive examples."""
        order = np.lexsort((example_ids, terms))
        example_ids = example_ids[order]
        terms = terms[order]
        weights = weights[order]
        keys, starts = np.unique(
            terms << 32 | example_ids // block_size, return_index=True
        )
        term_offsets = lengths_to_offsets(np.bincount(keys >> 32, minlength=n_terms))
        max_weights = np.maximum.reduceat(weights, starts)
        offsets = np.append(starts, len(weights))
        return cls(
            term_offsets, keys & 0xFFFFFFFF, max_weights, offsets, example_ids, weights
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of up to ``k`` examples with the top positive cosine similarity.

        Ties go to the lower id. Blocks are scored in descending order of upper bound, until no
        remaining bound reaches the k-th best score.
        """
        n_segments = self.term_edges[terms + 1] - self.term_edges[terms]
        segments = concat_ranges(self.term_edges[terms], n_segments)
        query_weights = np.repeat(weights, n_segments)
        blocks = self.blocks[segments]
        upper_bounds = np.bincount(blocks, query_weights * self.maxima[segments])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        batch_size = _FIRST_WAVE
        while len(pending):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending[:batch_size]] = True
            segment_mask = block_mask[blocks]
            example_ids, scores = self._cosines(
                segments[segment_mask], query_weights[segment_mask]
            )
            top_ids = np.append(top_ids, example_ids)
            top_scores = np.append(top_scores, scores)
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            pending = pending[batch_size:]
            batch_size = batch_size * _WAVE_GROWTH
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] + _ROUNDING_TOLERANCE >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _cosines(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.edges[segments + 1] - self.edges[segments]
        postings = concat_ranges(self.edges[segments], sizes)
        example_ids, inverse = np.unique(self.examples[postings], return_inverse=True)
        return example_ids, np.bincount(
            inverse, np.repeat(query_weights, sizes) * self.weights[postings]
        )
