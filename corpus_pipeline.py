"""From raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return rows of the input documents with every column preserved, regardless of its
name. Every stage treats null text as empty, reads long text without truncation, accepts rows with
a null id or source, and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmill.config import Spark
from starmill.llm import queries
from starmill.llm.exact_dedup import DigestIndex
from starmill.session import build_session
from starmill.workspace import drop_staged, create_scratch_dir, stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out low-quality ones.

    Identical texts are kept or dropped together. With no usable labels, all documents are kept.
    """
    return queries.train_quality_model(docs, sf_dir).keep_good(
        docs, queries.MIN_QUALITY
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id.

    Duplicate rows collapse to one. A row with a null id is kept only if no duplicate has an id.
    """
    return DigestIndex(spark, create_scratch_dir(spark)).keep_new(
        docs, batch="documents"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each connected component.

    Texts with no words form one group. Duplicate rows and null ids are handled as in exact dedup.
    """
    return queries.NEAR_DUPLICATE_SIMHASH.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; a document sampled twice yields duplicate rows.

    Null sources count as one source, ordered last. Duplicate rows are counted individually.
    """
    return queries.MIXTURE.mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's token ids into sequences, recording the segments in each sequence.

    Duplicate rows are packed individually. An empty text contributes only its end token id.
    """
    return queries.build_training_sequences(docs).sequences


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        previous_docs = docs
        docs = stage(transform(spark, docs, sf_dir)).frame
        drop_staged(previous_docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    run(build_session(Spark()), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
