"""Nearest-neighbour toxicity scoring, with the labelled neighbours returned as evidence."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import total
from starmill.functions.numbers import hash_bucket
from starmill.kernels.arrays import column
from starmill.llm.documents import doc_id, text
from starmill.llm.kernels import votes
from starmill.llm.kernels.votes import Calibration, LabeledExamples, VotingParams
from starmill.llm.labels import sample_examples
from starmill.operators.joins import Lookup
from starmill.operators.shards import map_batches
from starmill.workspace import drop_staged, stage

_CALIBRATION_FOLDS = 5
# Total and toxic example counts; the "blind" variants exclude the calibration fold.
_COUNT_COLUMNS = ("n", "toxic", "blind_n", "blind_toxic")
_VECTOR_SCHEMA = (
    "doc_id long, content long, n_words long, terms array<int>, counts array<int>"
)
_EVIDENCE_TYPE = "array<struct<doc_id: long, label: double, cosine: double>>"


def _content_key() -> Column:
    return F.xxhash64(text()).alias("content")


def _is_calibration_row() -> Column:
    return hash_bucket("content", _CALIBRATION_FOLDS) == 0


def _base_rate(n_toxic: float, n_examples: float) -> float:
    """Return the toxic rate, smoothed to favour non-toxic when there are no examples."""
    return (n_toxic + 0.5) / (n_examples + 2)


@dataclass(frozen=True)
class ToxicityScorer:
    """Compares texts by cosine similarity of their TF-IDF vectors over discriminative terms.

    With the full vocabulary, neighbours would match on topic rather than tone. A word is therefore
    selected only if examples containing it have at least ``min_odds_ratio`` times the baseline odds
    of being toxic, and the difference is significant under the Bayesian information criterion.
    Other words only increase the vector norm, by the value in ``dilutions`` that calibrates best.

    Collected and broadcast data is limited to the ``max_terms`` most significant words and a random
    sample of ``max_examples`` labelled documents, with at most ``max_postings`` postings in total.
    """

    voting: VotingParams = VotingParams()
    min_odds_ratio: float = 4.0
    dilutions: tuple[float, ...] = (4.0, 10.0, 25.0)
    max_terms: int = 20_000
    max_examples: int = 100_000
    max_postings: int = 2_000_000
    seed: int = 42

    def score(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``evidence`` per row, given 0/1 ``labels`` (1 is toxic).

        Document frequencies are computed over all documents, and the neighbour search is exact and
        uses the full text. ``evidence`` lists the nearest examples with their labels and cosine
        similarities. Their vote is calibrated to a probability on a 20% holdout of the examples,
        using leave-one-out voting and terms selected without the holdout.

        A text with no selected terms, such as a null or empty one, has no evidence and scores close
        to the toxic rate of such texts. Identical texts get the same score and count as one example
        with their mean label. Rows with null ids are also scored. Other columns are ignored, and
        empty input returns no rows. With no usable labels, every text scores 0.25.
        """
        rows = documents.select(doc_id(), _content_key(), text())
        sampled_labels = sample_examples(labels, self.max_examples, self.seed)
        vocabulary, base_rate = self._vocabulary(sampled_labels.join(rows))
        terms = vocabulary["term"].to_pylist()
        vectors = stage(
            map_batches(rows, votes.with_term_counts, _VECTOR_SCHEMA, vocabulary=terms)
        )
        doc_counts = (
            vectors.frame.select(F.explode("terms")).groupBy("col").count().toArrow()
        )
        doc_freqs = np.bincount(
            column(doc_counts, "col"), column(doc_counts, "count"), len(terms)
        )
        idf = 1 + np.log((1 + vectors.n_rows) / (1 + doc_freqs))

        examples = self._collected(sampled_labels.join(vectors.frame))
        holdout = examples.filter(examples["calibrates"])

        def build_index(mask_col: str, dilution: float) -> LabeledExamples:
            weights = idf * column(vocabulary, mask_col)
            return LabeledExamples.of(
                examples, weights, dilution, base_rate, self.voting.block
            )

        def calibrate(dilution: float) -> Calibration:
            predictions = build_index("is_blind_term", dilution).poll(
                holdout, self.voting, without_self=True
            )
            return votes.fit_calibration(
                predictions["margin"], column(holdout, "label")
            )

        calibration, dilution = min(
            (calibrate(dilution), dilution) for dilution in self.dilutions
        )
        return map_batches(
            vectors.frame.drop("content"),
            votes.scored,
            f"doc_id long, score double, evidence {_EVIDENCE_TYPE}",
            plain=rows.sparkSession.sparkContext.broadcast(
                build_index("is_term", dilution).plain()
            ),
            voting=self.voting,
            line=calibration,
        )

    def _significance(
        self, n_col: str, toxic_col: str, totals: dict[str, float]
    ) -> Column:
        """Return the log-likelihood gain of a word's toxic rate over the base rate.

        The result is null unless the word passes both the odds ratio and significance thresholds.
        """
        rate = _base_rate(totals[toxic_col], totals[n_col])
        n_nontoxic = F.col(n_col) - F.col(toxic_col)
        gain = sum(
            F.ifnull(
                observed * F.log(F.try_divide(observed, F.col(n_col) * prior)), F.lit(0)
            )
            for observed, prior in ((F.col(toxic_col), rate), (n_nontoxic, 1 - rate))
        )
        meets_odds_ratio = (
            F.col(toxic_col) * (1 - rate) >= self.min_odds_ratio * n_nontoxic * rate
        )
        return F.when(meets_odds_ratio & (gain > math.log(totals[n_col] + 1)), gain)

    def _vocabulary(self, labelled: DataFrame) -> tuple[pa.Table, float]:
        """Return the terms selected with or without the calibration fold, and the base rate."""
        label = F.col("label")
        is_train = (~_is_calibration_row()).cast("double")
        texts = labelled.groupBy("content", "text").agg(F.avg(label).alias("label"))
        count_exprs = dict(
            zip(_COUNT_COLUMNS, (F.lit(1.0), label, is_train, is_train * label))
        )
        examples, _, totals = stage(
            texts.withColumns(count_exprs).select("text", *_COUNT_COLUMNS),
            **{name: total(name) for name in _COUNT_COLUMNS},
        )
        schema = ", ".join(
            ["term binary", *(f"{name} double" for name in _COUNT_COLUMNS)]
        )
        term_counts = (
            map_batches(examples, votes.term_frequencies, schema).groupBy("term").sum()
        )
        gain = self._significance("n", "toxic", totals)
        train_gain = self._significance("blind_n", "blind_toxic", totals)
        max_gain = F.greatest(gain, train_gain)
        selected_terms = (
            term_counts.toDF("term", *_COUNT_COLUMNS)
            .where(max_gain.isNotNull())
            .orderBy(max_gain.desc(), "term")
            .limit(self.max_terms)
            .select("term", gain.isNotNull(), train_gain.isNotNull())
            .toDF("term", "is_term", "is_blind_term")
            .toArrow()
        )
        drop_staged(examples)
        return selected_terms.sort_by("term"), _base_rate(totals["toxic"], totals["n"])

    def _collected(self, labelled: DataFrame) -> pa.Table:
        """Collect one vector per distinct labelled text, in hash order, up to ``max_postings``."""
        grouped = labelled.groupBy("content", "n_words", "terms", "counts")
        deduplicated = grouped.agg(
            F.avg("label").alias("label"), F.min("doc_id").alias("doc_id")
        )
        texts = stage(deduplicated).frame
        sizes = texts.select("content", F.size("terms").alias("size"))
        sampled = sizes.orderBy("content").limit(self.max_examples)
        postings = sampled.withColumn(
            "size", F.sum("size").over(Window.orderBy("content"))
        )
        selected = Lookup.staged(
            postings.where(F.col("size") <= self.max_postings), "content"
        )
        examples = (
            selected.join(texts, "semi")
            .withColumn("calibrates", _is_calibration_row())
            .toArrow()
        )
        drop_staged(texts, selected.frame)
        return examples.sort_by("content")
