"""Holdout splitting and sampling of labeled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.numbers import hash_uniform
from starmill.llm.documents import doc_id
from starmill.operators.joins import Lookup
from starmill.workspace import drop_staged, stage

_NUM_FOLDS = 5
_OVERSAMPLING_MARGIN = 100


def is_held_out() -> Column:
    """Flag a deterministic 20% holdout by the CRC-32 of the id string; null ids are held out too."""
    return F.ifnull(
        F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, F.lit(True)
    )


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` (as ``label``) for documents outside the holdout set."""
    return labels.where(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def sample_examples(labels: DataFrame, max_examples: int, seed: int) -> Lookup:
    """Sample up to ``max_examples`` ids by hash, each with its mean ``label``.

    Rows with a null id or a label other than 0 or 1 are dropped.
    """
    label = F.col("label").cast("double")
    sample_key = hash_uniform(seed, "doc_id")
    valid_df = labels.where(F.isnotnull("doc_id") & label.isin(0, 1))
    mean_labels = stage(valid_df.groupBy(doc_id()).agg(F.avg(label).alias("label")))
    candidates_df = mean_labels.frame.where(
        sample_key * mean_labels.n_rows < 2 * max_examples + _OVERSAMPLING_MARGIN
    )
    examples = Lookup.staged(
        candidates_df.orderBy(sample_key, "doc_id").limit(max_examples), "doc_id"
    )
    drop_staged(mean_labels.frame)
    return examples
