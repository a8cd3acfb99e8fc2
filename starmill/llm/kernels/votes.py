"""Kernels for term counts, TF-IDF vectors and calibrated k-nearest-neighbor (kNN) voting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmill.kernels.arrays import (
    ArrowData,
    to_list_array,
    column,
    flatten_list_column,
    list_lengths,
    lengths_to_offsets,
    to_struct_list_array,
)
from starmill.llm.kernels.block_max import BlockMaxIndex
from starmill.llm.kernels.boosting import sigmoid
from starmill.llm.kernels.text import (
    ALPHANUMERIC,
    split_words,
    count_code_pairs,
    iter_text_slices,
)

_NEWTON_STEPS = 100
_CALIBRATION_RIDGE = 1.0


class VotingParams(NamedTuple):
    """Parameters for weighted kNN voting.

    Each of the ``neighbors`` nearest examples has weight ``(1 - cosine distance) ** sharpness``.
    The base rate acts as a prior with weight ``prior_weight``, which limits the influence of a few
    distant examples. ``block`` is the number of examples that share an upper bound in the index.
    """

    neighbors: int = 15
    sharpness: float = 3.0
    prior_weight: float = 0.05
    block: int = 64


def term_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """For each batch slice and term, sum the non-text columns over the rows containing the term."""
    for batch in iter_text_slices(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        row_indices, codes, _ = count_code_pairs(words.owners(), words.codes)
        sum_columns = (name for name in batch.schema.names if name != "text")
        sums = {
            name: np.bincount(codes, column(batch, name)[row_indices])
            for name in sum_columns
        }
        yield {"term": words.distinct} | sums


def with_term_counts(
    batches: Iterable[pa.RecordBatch], vocabulary: list[bytes]
) -> Iterator[dict]:
    """Add each text's ``terms`` (as vocabulary indices), their ``counts`` and ``n_words``."""
    vocab_array = pa.array(vocabulary, pa.large_binary())
    for batch in iter_text_slices(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        term_ids = words.places_in(vocab_array)
        row_indices, terms, counts = count_code_pairs(
            words.owners()[term_ids >= 0], term_ids[term_ids >= 0]
        )
        lengths = np.bincount(row_indices, minlength=batch.num_rows)
        vectors = {
            "terms": to_list_array(terms, lengths),
            "counts": to_list_array(counts, lengths),
        }
        yield dict(zip(batch.schema.names, batch.columns)) | vectors | {
            "n_words": words.counts
        }


def compute_tfidf_vectors(
    batch: ArrowData, idf: np.ndarray, dilution: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse TF-IDF vectors as arrays of row indices, term ids and weights.

    Weights are ``(1 + ln count) * idf``, L2-normalized per row. The norm includes an extra
    component for the rest of the text, shared with no other text, whose square is
    ``dilution * sqrt(n_words)``.
    """
    row_indices = np.repeat(np.arange(batch.num_rows), list_lengths(batch, "terms"))
    terms = flatten_list_column(batch, "terms").astype(np.int64)
    weights = (1 + np.log(flatten_list_column(batch, "counts"))) * idf[terms]
    row_indices, terms, weights = (
        values[weights > 0] for values in (row_indices, terms, weights)
    )
    squared_residual = dilution * np.sqrt(column(batch, "n_words"))
    norms = np.sqrt(
        squared_residual + np.bincount(row_indices, weights**2, batch.num_rows)
    )
    return row_indices, terms, weights / norms[row_indices]


class LabeledExamples(NamedTuple):
    """Labeled examples and their search index, with ids and labels stored in index order."""

    doc_ids: np.ndarray
    labels: np.ndarray
    idf: np.ndarray
    dilution: float
    base_rate: float
    index: BlockMaxIndex

    @classmethod
    def of(
        cls,
        examples: ArrowData,
        idf: np.ndarray,
        dilution: float,
        base_rate: float,
        block: int,
    ) -> LabeledExamples:
        """Index the examples, sorted by highest-weighted term to keep the block bounds tight."""
        row_indices, terms, weights = compute_tfidf_vectors(examples, idf, dilution)
        sort_keys = np.zeros((2, examples.num_rows))
        weight_order = np.argsort(weights, stable=True)
        sort_keys[:, row_indices[weight_order]] = (
            weights[weight_order],
            terms[weight_order],
        )
        order = np.lexsort(sort_keys)
        index = BlockMaxIndex.build(
            np.argsort(order)[row_indices], terms, weights, len(idf), block
        )
        doc_ids, labels = (
            column(examples, name)[order] for name in ("doc_id", "label")
        )
        return cls(doc_ids, labels, idf, dilution, base_rate, index)

    def plain(self) -> tuple:
        """Convert to plain tuples that a task can unpickle without importing this package."""
        return (*self[:-1], tuple(self.index))

    def poll(
        self, batch: ArrowData, voting: VotingParams, without_self: bool = False
    ) -> dict:
        """Return each row's kNN vote log-odds as ``margin`` and its neighbors as ``evidence``."""
        row_indices, terms, weights = compute_tfidf_vectors(
            batch, self.idf, self.dilution
        )
        n, k = batch.num_rows, voting.neighbors
        offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n))
        neighbor_counts = np.zeros(n, np.int64)
        results = [(np.zeros(0, np.int64), np.zeros(0))]
        for row in np.unique(row_indices).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            neighbors, cosines = self.index.nearest(
                terms[row_slice], weights[row_slice], k + without_self
            )
            if without_self:
                non_self = np.flatnonzero(
                    self.doc_ids[neighbors] != batch["doc_id"][row].as_py()
                )[:k]
                neighbors = neighbors[non_self]
                cosines = cosines[non_self]
            results.append((neighbors, cosines))
            neighbor_counts[row] = len(neighbors)
        neighbors, cosines = map(np.concatenate, zip(*results))
        query_rows = np.repeat(np.arange(n), neighbor_counts)
        vote_weights = cosines**voting.sharpness
        labels = self.labels
        pos_votes = (
            np.bincount(query_rows, vote_weights * labels[neighbors], n)
            + voting.prior_weight * self.base_rate
        )
        neg_votes = np.bincount(query_rows, vote_weights * (1 - labels[neighbors]), n)
        neg_votes = neg_votes + voting.prior_weight * (1 - self.base_rate)
        evidence = to_struct_list_array(
            neighbor_counts,
            doc_id=self.doc_ids[neighbors],
            label=labels[neighbors],
            cosine=np.minimum(cosines, 1),
        )
        return {"margin": np.log(pos_votes / neg_votes), "evidence": evidence}


class Calibration(NamedTuple):
    """A linear map from vote log-odds to calibrated log-odds, and the log loss of its fit."""

    loss: float
    slope: float
    shift: float


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling, regularized toward the identity so that a few labels change little."""
    features = np.column_stack([margins, np.ones(len(margins))])
    identity_coefs = np.array([1.0, 0.0])
    coefs = identity_coefs
    for _ in range(_NEWTON_STEPS):
        p = sigmoid(features @ coefs)
        gradient = features.T @ (labels - p) + _CALIBRATION_RIDGE * (
            identity_coefs - coefs
        )
        hessian = (features.T * (p * (1 - p))) @ features + _CALIBRATION_RIDGE * np.eye(
            2
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / max(1, np.abs(features @ step).max(initial=0))
    logits = features @ coefs
    return Calibration(
        float((np.logaddexp(0, logits) - labels * logits).sum()), *coefs.tolist()
    )


def scored(
    batches: Iterable[pa.RecordBatch],
    plain: tuple,
    voting: VotingParams,
    line: Calibration,
) -> Iterator[dict]:
    examples = LabeledExamples(*plain[:-1], BlockMaxIndex(*plain[-1]))
    for batch in batches:
        result = examples.poll(batch, voting)
        score = sigmoid(line.slope * result["margin"] + line.shift)
        yield {
            "doc_id": batch["doc_id"],
            "score": score,
            "evidence": result["evidence"],
        }
