"""Exact deduplication against a persistent digest index. Runs entirely in the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.limits import shuffle_partition_count
from starmill.llm.documents import (
    content_hash,
    doc_id,
    filter_documents,
    row_number,
    text,
)
from starmill.llm.groups import select_canonical_rows
from starmill.operators.joins import Lookup
from starmill.sources import files
from starmill.workspace import drop_staged, stage

# Matches any run of whitespace other than a single space.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_INDEX_SCHEMA = "digest binary, keep_id long, batch string"


def text_digest() -> Column:
    """Return the SHA-256 of the UTF-8 text, with each whitespace run collapsed to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text(), _WHITESPACE_PATTERN, " "), 256)
    ).alias("digest")


class DigestIndex:
    """Index of all text digests seen so far, stored as Parquet bucketed and sorted by digest.

    Each batch is repartitioned to match the buckets and sort-merge joined, so the index is never
    shuffled. ``buckets`` is fixed when the index is created; allow about ten million digests per
    bucket. Batches must be added one at a time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = files.join_path(folder, "digests")
        layout_path = files.join_path(folder, "layout.json")
        if not files.exists(spark, layout_path):
            fs, path = files.resolve_hadoop_path(spark, self.folder)
            fs.mkdirs(path)
            files.write_json(
                spark,
                layout_path,
                {"buckets": buckets or shuffle_partition_count(spark)},
            )
        self.buckets = int(files.read_json(spark, layout_path)["buckets"])

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index as a table, since Spark bucketing requires the catalog."""
        table_name = f"starmill_digests_{uuid.uuid4().hex}"
        fs, path = files.resolve_hadoop_path(self.spark, self.folder)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_INDEX_SCHEMA}) USING parquet CLUSTERED BY (digest) "
            f"SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :folder",
            args={"folder": fs.makeQualified(path).toString()},
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def unseen(self, groups_df: DataFrame, table_name: str) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, with one partition per bucket."""
        bucketed_df = groups_df.repartition(self.buckets, "digest")
        return bucketed_df.join(
            self.spark.table(table_name).hint("merge"), "digest", "anti"
        )

    def add(self, documents_df: DataFrame, batch: str) -> DataFrame:
        """Append a batch's new digests to the index and return a dedup decision for each row.

        The output columns are ``doc_id``, ``digest``, ``keep_id`` (the canonical document for this
        text), ``group_size`` (the number of batch rows with this text), ``kept`` and ``content``.
        Texts seen in an earlier batch are dropped; for a new text, the row with the smallest id is
        kept. Re-adding a batch under the same name, e.g. after a crash, is idempotent.

        Null text is treated as empty. A row with a null id is kept only if no duplicate has an id.
        Identical rows are reduced to one. Other columns are ignored, and an empty batch is a no-op.
        """
        hashed_df = stage(
            documents_df.select(doc_id(), content_hash(), row_number(), text_digest())
        ).frame
        groups_df = stage(select_canonical_rows(hashed_df, "digest")).frame
        with self.as_table() as table_name:
            entries_df = groups_df.select("digest", "first_id", F.lit(batch))
            self.unseen(entries_df, table_name).write.insertInto(table_name)
            matched_df = groups_df.join(
                self.spark.table(table_name).hint("merge"), "digest"
            )
            is_canonical = (F.col("batch") == batch) & F.col("keep_id").eqNullSafe(
                F.col("first_id")
            )
            kept_row = F.when(is_canonical, F.col("first_row")).alias("kept_row")
            group_decisions_df = matched_df.select(
                "digest", "keep_id", "group_size", kept_row
            )
            digest_lookup = Lookup.counted(
                group_decisions_df, "digest", size="group_size"
            )
        drop_staged(groups_df)
        is_kept = F.col("row").eqNullSafe(F.col("kept_row")).alias("kept")
        decisions_df = digest_lookup.shuffle_join(hashed_df)
        return decisions_df.select(
            "doc_id", "digest", "keep_id", "group_size", is_kept, "content"
        )

    def keep_new(self, documents_df: DataFrame, batch: str) -> DataFrame:
        """Add a batch to the index and return its deduplicated documents with all their columns."""
        return filter_documents(documents_df, self.add(documents_df, batch))
