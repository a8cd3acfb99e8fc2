"""A quality classifier using gradient-boosted trees over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.kernels.arrays import column, to_matrix
from starmill.llm.documents import doc_id, text
from starmill.llm.kernels import statistics
from starmill.llm.kernels.boosting import BoostingParams, Forest, fit_forest
from starmill.llm.labels import sample_examples
from starmill.operators.shards import map_batches

FEATURE_NAMES = tuple(statistics.compute_text_features(pa.array([""])))


@dataclass(frozen=True)
class QualityModel:
    """Text quality model that uses only the byte, word and line features in ``FEATURE_NAMES``."""

    forest: Forest

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        boosting: BoostingParams = BoostingParams(),
        seed: int = 42,
    ) -> QualityModel:
        """Train on ``labels``, which has ``doc_id`` and ``label`` (1 for good, 0 for bad).

        At most ``max_examples`` labeled documents are sampled. Features are extracted in Spark, so
        no text is collected to the driver. Rows are deduplicated by id, and multiple labels for an
        id are averaged. If there are no valid labels, every text scores 0.5.
        """
        sampled_labels = sample_examples(labels, max_examples, seed)
        examples_df = sampled_labels.join(documents.select(doc_id(), text()))
        schema = "doc_id long, label double, figures array<float>"
        features_df = map_batches(examples_df, statistics.described, schema)
        deduplicated_df = features_df.groupBy("doc_id", "label").agg(
            F.min("figures").alias("figures")
        )
        training_table = deduplicated_df.toArrow().sort_by("doc_id")
        features = to_matrix(training_table, "figures", len(FEATURE_NAMES))
        return cls(fit_forest(features, column(training_table, "label"), boosting))

    def score(self) -> Column:
        """Return the probability that the whole ``text`` is good, treating null as empty.

        Identical texts get the same score, and no other column is read.
        """
        forest = self.forest
        score_texts = statistics.scores

        def quality_score(texts: pa.Array) -> pa.Array:
            return score_texts(texts, forest)

        return F.arrow_udf(quality_score, "double")(text())

    def keep_good(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged and without a shuffle."""
        return documents.where(self.score() >= threshold)
