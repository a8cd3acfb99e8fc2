"""License detection using n-gram matching and diagonal voting."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.figures import create_metrics_df
from starmill.llm.documents import doc_id, row_number, text
from starmill.llm.kernels import alignment
from starmill.llm.kernels.text import ALPHANUMERIC, split_words
from starmill.llm.license_templates import TEMPLATES, Template
from starmill.operators.joins import Lookup
from starmill.operators.shards import map_batches
from starmill.workspace import stage

# Base and prime modulus of the polynomial hash; their product fits in 63 bits.
_BASE, _MODULUS = 1_000_003, (1 << 42) - 11
_TEMPLATE_COLUMNS = ("template", "length", "max_edits")


def _hash_ngrams(df: DataFrame, k: int, *keep_cols: str) -> DataFrame:
    """Return the position (``place``) and Rabin-Karp hash of every ``k``-gram in ``words``."""
    ngram_hash = F.lit(0).cast("long")
    for offset in range(k):
        ngram_hash = (
            ngram_hash * _BASE + F.get("words", F.col("place") + offset)
        ) % _MODULUS
    exploded_df = df.select(
        *keep_cols, "words", F.posexplode("words").alias("place", "word")
    )
    return exploded_df.select(*keep_cols, "place", ngram_hash.alias("gram")).where(
        F.isnotnull("gram")
    )


def _find_candidate_spans(hits_df: DataFrame, k: int) -> DataFrame:
    """Merge diagonals at most ``max_edits`` apart and return spans with enough votes to align."""
    diagonal = F.col("diagonal")
    max_edits = F.col("max_edits")
    length = F.col("length")
    votes_df = hits_df.groupBy("row", *_TEMPLATE_COLUMNS, "diagonal").count()
    window_spec = Window.partitionBy("row", "template").orderBy("diagonal")
    is_new_band = F.ifnull(
        diagonal - F.lag(diagonal).over(window_spec) > max_edits, F.lit(True)
    )
    bands_df = votes_df.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window_spec)
    )
    merged_df = bands_df.groupBy("row", *_TEMPLATE_COLUMNS, "band").agg(
        F.sum("count").alias("votes"),
        F.greatest(F.min(diagonal) - max_edits, F.lit(0)).alias("low"),
        (F.max(diagonal) + length + max_edits).alias("high"),
    )
    # Each edit affects at most k of the template's n-grams, so a match must contain the rest.
    candidates_df = merged_df.where(F.col("votes") >= length - k + 1 - k * max_edits)
    return candidates_df.select("row", *_TEMPLATE_COLUMNS, "low", "high")


def _max_edits(template: Template, length: int, k: int) -> int:
    edits = math.floor(round((1 - template.min_similarity) * length, 9))
    if not 0 <= k * edits <= length - k:
        raise ValueError(
            f"a match of {template.wording!r} might share no {k} words in a row"
        )
    return edits


def _collect_spans(templates: Sequence[Template]) -> Column:
    label = F.lit([template.label for template in templates])[F.col("template")].alias(
        "label"
    )
    span = F.struct("first_word", "end_word", "template", label, "similarity")
    return F.sort_array(F.collect_set(span)).alias("spans")


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` matching a license template for each row.

    Words are alphanumeric sequences. Documents are joined to templates on their word ``k``-gram
    hashes, and each hit votes for a diagonal: its text position minus its template position.
    Diagonals that insertions or deletions could connect are merged, and candidates with enough
    votes are verified by edit distance. There are no false negatives. Each span has ``first_word``
    (zero-based), ``end_word`` (exclusive), the ``template`` index, ``label`` and ``similarity``.

    Null or empty texts have no words or spans. Duplicate rows and rows with a null id each get
    their own result. Other columns are ignored, and empty input returns no rows.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    spark = documents.sparkSession
    template_words = split_words(
        pa.array([template.wording for template in templates]), ALPHANUMERIC
    )
    word_ids = [
        ids.tolist()
        for ids in np.split(
            template_words.codes + 1, np.cumsum(template_words.counts)[:-1]
        )
    ]
    templates_df = create_metrics_df(
        spark,
        "template int, length int, max_edits int, words array<int>",
        (
            {
                "template": i,
                "length": len(w),
                "max_edits": _max_edits(t, len(w), k),
                "words": w,
            }
            for i, (t, w) in enumerate(zip(templates, word_ids))
        ),
    )
    template_ngrams_df = _hash_ngrams(
        templates_df, k, *_TEMPLATE_COLUMNS
    ).withColumnRenamed("place", "template_place")

    encoded_df = map_batches(
        documents.select(doc_id(), text()),
        alignment.numbered_words,
        "doc_id long, n_words long, words array<int>",
        vocabulary=template_words.distinct.to_pylist(),
    )
    texts_df = stage(encoded_df.select(row_number(), "*")).frame
    hits_df = Lookup.of(template_ngrams_df, "gram").join(
        _hash_ngrams(texts_df, k, "row")
    )
    votes_df = hits_df.selectExpr(
        "row", *_TEMPLATE_COLUMNS, "place - template_place diagonal"
    )
    candidates_df = Lookup.staged(_find_candidate_spans(votes_df, k), "row").join(
        texts_df.select("row", "words")
    )
    verified_df = map_batches(
        candidates_df.withColumn("words", F.expr("slice(words, low + 1, high - low)")),
        alignment.verified_spans,
        "row long, template int, first_word long, end_word long, similarity double",
        templates=word_ids,
    )
    result_df = texts_df.join(
        verified_df.groupBy("row").agg(_collect_spans(templates)), "row", "left"
    )
    return result_df.select(
        "doc_id", "n_words", F.ifnull("spans", F.array()).alias("spans")
    )
