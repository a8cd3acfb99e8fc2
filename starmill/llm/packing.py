"""Pack tokenized documents into training sequences using non-negative least squares."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.figures import create_metrics_df
from starmill.limits import partition_count
from starmill.llm.documents import doc_id, row_number, text
from starmill.llm.kernels import tokens
from starmill.llm.kernels.layouts import PackingLayout, plan_layouts
from starmill.llm.tokenizing import Vocabulary
from starmill.operators.joins import Lookup
from starmill.operators.shards import map_batches
from starmill.sources.files import join_path
from starmill.workspace import create_scratch_dir

_ORIGIN_COLUMNS = ("doc_id", "row", "start", "length", "doc_tokens")
_CHUNK_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _ORIGIN_COLUMNS), "rank long", "ids binary"]
)


class PackedSequences(NamedTuple):
    """Packed training sequences.

    The columns are ``sequence_id`` (zero-based), ``n_tokens`` (before padding), ``pieces`` and
    ``ids``. ``ids`` is a binary column of little-endian unsigned integers, each ``id_bytes`` wide.
    Each chunk in ``pieces`` has its ``offset`` in the sequence, ``doc_id``, ``row`` (which
    distinguishes duplicate documents), ``start`` in the document, ``length`` and ``doc_tokens``.
    """

    sequences: DataFrame
    id_bytes: int

    def pieces(self) -> DataFrame:
        """Explode the sequences into one row per chunk, each with its own slice of ``ids``."""
        byte_offset, byte_length = (
            self.id_bytes * F.col(name).cast("int") for name in ("offset", "length")
        )
        exploded_df = self.sequences.select("sequence_id", "ids", F.inline("pieces"))
        return exploded_df.withColumn(
            "ids", F.substring("ids", byte_offset + 1, byte_length)
        )


def pack_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    depth: int = 3,
    resolution: int = 256,
    pad_id: int = 0,
) -> PackedSequences:
    """Tokenize the texts, append the end id to each, and pack into sequences of ``window`` tokens.

    Documents are split only into full-window chunks plus one remainder. Only the histogram of chunk
    lengths is collected to the driver. Lengths are rounded up into at most ``resolution`` buckets,
    all combinations of up to ``depth`` lengths that fill a window are enumerated, and least squares
    determines how often to repeat each. Chunks left over after rounding are packed greedily. Each
    chunk is assigned to a sequence by its length and its rank within that length, so ties follow
    input order. Full-window chunks are not shuffled. Sequences are padded unless their length is a
    power of two.

    A null or empty text encodes to just the end id. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns no sequences.
    """
    spark = documents.sparkSession
    id_bytes = 2 if max(vocabulary.largest_id(), pad_id) < 1 << 16 else 4
    chunks_df = _materialize_chunks(documents, vocabulary, window, id_bytes)
    counts_df = chunks_df.groupBy("length", "task").agg(F.count("*").alias("n"))
    rank_offset = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col(
        "n"
    )
    task_offsets = Lookup.counted(
        counts_df.withColumn("earlier", rank_offset), "length", "task", size="n"
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, n in task_offsets.frame.groupBy("length").sum("n").collect():
        histogram[length] = n

    is_full = F.col("length") == window
    global_rank = F.col("earlier") + F.col("rank")
    n_full, histogram[window] = int(histogram[window]), 0
    full_df = Lookup.of(task_offsets.frame.where(is_full), "length", "task").join(
        chunks_df.where(is_full)
    )
    single_chunk = F.array(
        F.struct(F.lit(0).cast("long").alias("offset"), *_ORIGIN_COLUMNS)
    )

    layouts = plan_layouts(histogram, depth, partition_count(window, resolution))
    partial_df = (
        task_offsets.select("earlier")
        .join(chunks_df.where(~is_full))
        .withColumn("rank", global_rank)
    )
    packed_df = _assemble_sequences(
        _assign_chunks(partial_df, _build_assignment_ranges(spark, layouts, n_full))
    )
    sequences_df = packed_df.union(
        full_df.select(global_rank, "length", single_chunk, "ids")
    )
    return PackedSequences(
        sequences_df.withColumn("ids", _pad_token_ids(window, pad_id, id_bytes)),
        id_bytes,
    )


def _materialize_chunks(
    documents: DataFrame, vocabulary: Vocabulary, window: int, id_bytes: int
) -> DataFrame:
    """Tokenize and chunk the texts, writing to a scratch table to avoid recomputation."""
    spark = documents.sparkSession
    kernel_kwargs = vocabulary.for_tasks(spark) | {
        "window": window,
        "id_bytes": id_bytes,
    }
    texts_df = documents.select(doc_id(), row_number(), text())
    chunks_df = map_batches(
        texts_df, tokens.encode_as_pieces, _CHUNK_SCHEMA, **kernel_kwargs
    )
    path = join_path(create_scratch_dir(spark), "pieces")
    chunks_df.withColumn("task", F.spark_partition_id()).write.parquet(
        path, compression="zstd"
    )
    return spark.read.schema(f"{_CHUNK_SCHEMA}, task int").parquet(path)


def _build_assignment_ranges(
    spark: SparkSession, layouts: list[PackingLayout], first_sequence: int
) -> Lookup:
    """Map the rank ranges of each chunk length to sequences, with ``each`` chunks per sequence."""
    ranges, next_rank = [], Counter()
    for layout in layouts:
        for length, per_sequence in layout.pieces.items():
            rank_range = {
                "from_rank": next_rank[length],
                "to_rank": next_rank[length] + per_sequence * layout.repeats,
            }
            ranges.append(
                {
                    "length": length,
                    "each": per_sequence,
                    "first_sequence": first_sequence,
                }
                | rank_range
            )
            next_rank[length] = rank_range["to_rank"]
        first_sequence += layout.repeats
    schema = "length long, each long, first_sequence long, from_rank long, to_rank long"
    return Lookup.of(create_metrics_df(spark, schema, ranges), "length")


def _assign_chunks(chunks_df: DataFrame, ranges: Lookup) -> DataFrame:
    matched_df = ranges.join(chunks_df).where("from_rank <= rank AND rank < to_rank")
    sequence_id = F.expr("first_sequence + (rank - from_rank) div each").alias(
        "sequence_id"
    )
    return matched_df.select(sequence_id, *_ORIGIN_COLUMNS, "rank", "ids")


def _assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's chunks, longest first; they total at most one window of ids."""
    window_spec = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
    with_offsets_df = chunks_df.withColumn(
        "offset", F.sum("length").over(window_spec) - F.col("length")
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return with_offsets_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", *_ORIGIN_COLUMNS))).alias(
            "pieces"
        ),
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
    )


def _pad_token_ids(window: int, pad_id: int, id_bytes: int) -> Column:
    padded = F.rpad(
        "ids", window * id_bytes, F.lit(pad_id.to_bytes(id_bytes, "little"))
    )
    return F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
