"""Shared document column expressions, and helpers for filtering and replicating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import Lookup

# Maximum number of copies generated from a single exploded array.
_REPLICATION_BLOCK_SIZE = 1 << 16


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column, replacing nulls with an empty string."""
    return F.ifnull(F.col("text").cast("string"), F.lit("")).alias("text")


def row_number() -> Column:
    """Return a unique id that distinguishes duplicate rows. Stable only once materialised."""
    return F.monotonically_increasing_id().alias("row")


def content_hash(*extra_cols: Column) -> Column:
    """Return a hash that forms a join key with ``doc_id``, even for duplicate or null ids."""
    return F.xxhash64(F.isnull("doc_id"), F.isnull("text"), text(), *extra_cols).alias(
        "content"
    )


def _replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each ``document`` the number of times given in ``count_column``."""
    n = F.col(count_column)
    offsets = F.explode(
        F.sequence(F.lit(0), n - 1, F.lit(_REPLICATION_BLOCK_SIZE))
    ).alias("done")
    block_size = F.least(n - F.col("done"), F.lit(_REPLICATION_BLOCK_SIZE)).cast("int")
    return (
        df.where(n > 0)
        .select("document", n, offsets)
        .select("document", F.explode(F.array_repeat(F.lit(0), block_size)))
        .select("document")
    )


def _non_null_id() -> Column:
    return F.ifnull(F.col("doc_id").cast("long"), F.lit(0)).alias("id")


def wrap_documents(
    documents: DataFrame, content: Column, *extra_cols: Column
) -> DataFrame:
    """Nest all columns in a ``document`` struct to avoid name collisions, and add the join keys."""
    return documents.select(
        F.struct("*").alias("document"), _non_null_id(), content, *extra_cols
    )


def filter_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return documents marked ``kept`` in ``decisions``, matched on ``doc_id`` and ``content``."""
    default_copies = F.lit(1).alias("usual")
    copy_counts = decisions.select(
        "doc_id", "content", F.col("kept").cast("int").alias("copies"), default_copies
    )
    return replicate_documents(
        wrap_documents(documents, content_hash(), default_copies), copy_counts
    )


def replicate_documents(wrapped: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row from ``wrap_documents`` by its copy count and restore its original columns.

    ``copy_counts`` has ``doc_id``, ``content`` and ``copies`` for each row. Both DataFrames carry
    the default count in ``usual``, and only counts that differ from it are joined; as long as those
    are few, no text is shuffled. Rows with the same id and content hash are interchangeable.
    """
    join_keys = ("id", "content")
    min_copies, n_rows = F.min("copies"), F.count("*")
    overrides = Lookup.counted(
        copy_counts.groupBy(_non_null_id(), "content")
        .agg(
            min_copies.alias("each"),
            (F.sum("copies") - min_copies * n_rows).alias("extra"),
            n_rows.alias("n_rows"),
            F.max(F.col("copies") != F.col("usual")).alias("is_unusual"),
        )
        .where("is_unusual"),
        *join_keys,
        size="n_rows",
        uneven=F.count_if(F.col("extra") > 0),
    )
    with_counts = overrides.select("each").join(wrapped, "left")
    result = _replicate_rows(
        with_counts.withColumn("each", F.ifnull("each", "usual")), "each"
    )
    if overrides.measures["uneven"]:
        with_extras = overrides.where(F.col("extra") > 0).select("extra").join(wrapped)
        representative = F.min_by("document", F.col("document").cast("string")).alias(
            "document"
        )
        result = result.union(
            _replicate_rows(
                with_extras.groupBy(*join_keys, "extra").agg(representative), "extra"
            )
        )
    return result.select("document.*")
