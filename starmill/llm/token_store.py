"""ORC storage for token ids, supporting stripe-level reads and lookups by document id."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.llm.documents import doc_id, text
from starmill.llm.kernels import tokens
from starmill.llm.tokenizing import Vocabulary
from starmill.operators.joins import Lookup
from starmill.operators.shards import map_batches
from starmill.sources.files import join_path

_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = "part int, n_documents long, part_tokens long, part_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC write settings that control split size and data skipping.

    files: number of files, one per id range; by default Spark sizes them like any other shuffle.
    stripe_bytes: size of a stripe, the smallest unit that one task reads.
    index_stride: number of documents per row index entry and Bloom filter.
    false_positive_rate: probability that a Bloom filter fails to rule out an absent id.
    """

    files: int | None = None
    stripe_bytes: int = 16 << 20
    index_stride: int = 1000
    false_positive_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # This format version encodes all integers with RLEv2.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_stride,
            "orc.create.index": "true",
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
        }


@dataclass(frozen=True)
class TokenStore:
    """A directory holding a single stream of token ids, ordered by document id.

    ``ids`` holds the ORC files, one per range of documents. ``manifest`` is written last and
    records each file's start offset in the stream.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        layout: OrcLayout = OrcLayout(),
    ) -> TokenStore:
        """Tokenize each text without truncation, append the EOS id, and write to a new directory.

        Texts are shuffled once, before tokenization increases their size. Null or empty text is
        stored as just the EOS id. Every row is stored, including duplicates: null ids sort last,
        and ties on id are broken by a hash of the text. Other columns are ignored. Empty input
        produces an empty store.
        """
        spark = documents.sparkSession
        store = cls(spark, folder)
        tiebreakers = F.xxhash64(text()).alias("tie"), F.spark_partition_id().alias(
            "origin"
        )
        rows = documents.select(doc_id(), text(), *tiebreakers)
        # "origin" only lets a range boundary fall among duplicate rows, whose order is irrelevant.
        sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
        partitioned = rows.repartitionByRange(
            *([layout.files] if layout.files else []), *sort_keys
        )
        sorted_df = partitioned.sortWithinPartitions(*sort_keys).select(
            "doc_id", "text"
        )
        kernel_args = vocabulary.for_tasks(spark)
        encoded = map_batches(
            sorted_df, tokens.encode_in_order, _ENCODED_SCHEMA, **kernel_args
        )
        parts = encoded.withColumn("part", F.spark_partition_id())
        parts.write.options(**layout.options()).orc(store.ids_folder)

        part_sizes = (
            store._rows()
            .groupBy("part")
            .agg(
                F.count("*").alias("n_documents"),
                F.sum("n_tokens").alias("part_tokens"),
            )
        )
        part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
            "part_tokens"
        )
        part_sizes.withColumn("part_start", part_start).write.parquet(
            join_path(folder, "manifest")
        )
        return store

    @property
    def ids_folder(self) -> str:
        return join_path(self.folder, "ids")

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(f"{_ENCODED_SCHEMA}, part int").orc(
            self.ids_folder
        )

    def manifest(self) -> DataFrame:
        """Return each file's ``part`` number, document count, token count and start offset."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            join_path(self.folder, "manifest")
        )

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

        Stripes are read in parallel. Filters on ``doc_id`` are pushed down to ORC, which skips
        stripes using their statistics and row groups using the row index and Bloom filters.
        """
        part_offsets = Lookup.of(self.manifest().select("part", "part_start"), "part")
        start = (F.col("part_start") + F.col("offset")).alias("start")
        return part_offsets.join(self._rows(), "left").select(
            "doc_id", start, "n_tokens", "ids"
        )

    def lookup(self, doc_ids: Iterable[int]) -> DataFrame:
        """Look up a small set of documents, using predicate pushdown to skip most other rows."""
        return self.read().where(F.col("doc_id").isin(list(doc_ids)))
