"""Size-bounded sharding using extendible hashing on the document id."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.aggregates import total
from starmill.limits import partition_count
from starmill.llm.documents import row_number, text
from starmill.llm.running import with_prefix_sums
from starmill.operators.joins import Lookup
from starmill.workspace import drop_staged, stage

_HASH_BITS = 62
# Extra hash bits per directory page, beyond the depth a uniform distribution would need.
_SPARE_BITS, _SPARE_BITS_UNDER_SKEW = 2, 8
_ID_BYTES = 8


def _hash_address(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key.cast("long")), 64 - _HASH_BITS)


def _slot(bits: int) -> Column:
    return F.shiftright("address", _HASH_BITS - bits).alias("slot")


def _bucket_name(prefix: Column, depth: Column) -> Column:
    return F.concat(F.lit("b"), F.lpad(F.bin(prefix), depth, "0"))


def document_bytes() -> Column:
    """Return the UTF-8 byte length of the text plus eight bytes for the id."""
    return F.octet_length(text()).cast("long") + _ID_BYTES


class DirectoryPage(NamedTuple):
    """A directory level mapping each ``slot`` (the leading ``bits`` of a hash) to a ``bucket``.

    Several slots may share a bucket. A null bucket defers to the next page, which uses more bits.
    """

    bits: int
    slots: Lookup


def _build_page(
    rows: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DirectoryPage:
    """Map each slot to the shortest prefix whose rows fit in ``max_bytes`` or share one hash."""

    def aggregate_stats(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_bytes")),
            *(F.max(name).alias(name) for name in ("largest", "highest")),
            F.min("lowest").alias("lowest"),
        )

    stats = ("address lowest", "address highest", "n_bytes largest", "1L n_rows")
    slots = stage(
        aggregate_stats(rows.selectExpr("address", "n_bytes", *stats), _slot(bits))
    ).frame
    depths = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(bits)))
    )
    prefixes = depths.withColumn("prefix", F.expr(f"shiftright(slot, {bits} - depth)"))
    is_leaf = (F.col("n_bytes") <= max_bytes) | (F.col("lowest") == F.col("highest"))
    buckets = aggregate_stats(prefixes, "depth", "prefix").where(is_leaf)
    slot_buckets = (
        prefixes.select("slot", "depth", "prefix")
        .join(buckets, ["depth", "prefix"])
        .groupBy("slot")
        .agg(
            F.min(F.struct("depth", "prefix", "n_rows", "n_bytes", "largest")).alias(
                "bucket"
            )
        )
    )
    slot_lookup = Lookup.counted(
        slots.select("slot", "n_rows", "n_bytes").join(slot_buckets, "slot", "left"),
        "slot",
        size="n_rows",
        oversized=F.max(F.when(F.isnull("bucket"), F.col("n_bytes"))),
        overflowing=F.count_if(_is_oversized(max_bytes)),
    )
    drop_staged(slots)
    return DirectoryPage(bits, slot_lookup.select("bucket"))


def _is_oversized(max_bytes: int) -> Column:
    return (F.col("bucket.n_bytes") > max_bytes) & (F.col("bucket.n_rows") > 1)


def build_directory(
    sizes: DataFrame, n_bytes: int, max_bytes: int
) -> list[DirectoryPage]:
    """Build pages from ``address`` and ``n_bytes``, adding levels only for oversized slots."""
    pages, min_depth, spare_bits = [], 0, _SPARE_BITS
    while n_bytes is not None:
        bits = min(
            _HASH_BITS, min_depth + (n_bytes // max_bytes).bit_length() + spare_bits
        )
        pages.append(page := _build_page(sizes, min_depth, bits, max_bytes))
        unassigned_slots = page.slots.where(F.isnull("bucket"))
        sizes = unassigned_slots.join(
            sizes.select("address", "n_bytes", _slot(bits)), "semi"
        )
        min_depth = bits + 1
        spare_bits = _SPARE_BITS_UNDER_SKEW
        n_bytes = page.slots.measures["oversized"]
    return pages


def _split_overflow(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Split rows that share a hash into overflow parts by byte offset.

    The stride leaves room for the largest row, so a part with several rows fits in ``max_bytes``.
    """
    order_by = ("address", "row")
    size = F.col("n_bytes")
    staged = stage(rows.select("*", row_number())).frame
    offsets = with_prefix_sums(staged, order_by, before=size)
    drop_staged(staged)
    starts = offsets.groupBy("address").agg(
        F.min("before").alias("start"), F.count("*").alias("n")
    )
    part = F.expr(
        f"(before - start) div greatest(1, {max_bytes}L - bucket.largest + 1)"
    )
    joined = Lookup.counted(starts, "address", size="n").join(offsets)
    return joined.withColumn("part", part).select(rows.columns)


def assign_shards(
    documents: DataFrame, max_bytes: int, size: Column | None = None
) -> DataFrame:
    """Assign each row to a shard and co-locate each shard's rows in one partition.

    Returns ``shard``, ``depth``, ``n_bytes`` and the input row as a ``document`` struct. A shard is
    named after the common hash prefix of its ids, such as ``b0110``, and ``depth`` is the prefix
    length. A bucket is split on the next bit only while it exceeds ``max_bytes``, so as the corpus
    grows, only full shards are split. The directory is built from per-prefix aggregates, and no
    text is shuffled before the final repartition. ``size`` defaults to ``document_bytes``; nulls
    and values below 1 count as 1.

    Rows with the same id, including null, share a hash. If they exceed the limit, their bucket gets
    overflow shards, such as ``b0110-1``. A single row above the limit gets its own shard. Null text
    is treated as empty. All rows and columns are preserved, and empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_bytes = (document_bytes() if size is None else size).cast("long")
    rows = documents.select(
        F.struct("*").alias("document"),
        _hash_address(F.col("doc_id")).alias("address"),
        F.greatest(row_bytes, F.lit(1)).alias("n_bytes"),
    )
    sizes = stage(rows.drop("document"), n_bytes=total("n_bytes"))
    pages = build_directory(sizes.frame, sizes.measures["n_bytes"], max_bytes)
    drop_staged(sizes.frame)

    bucket_cols = [f"bucket_{level}" for level in range(len(pages))]
    for name, (bits, slots) in zip(bucket_cols, pages):
        rows = slots.renamed(bucket=name).join(
            rows.withColumn("slot", _slot(bits)), "left"
        )
    rows = rows.select(
        "document", "address", "n_bytes", F.coalesce(*bucket_cols).alias("bucket")
    )
    rows = rows.withColumn("part", F.lit(0).cast("long"))
    if any(page.slots.measures["overflowing"] for page in pages):
        is_oversized = _is_oversized(max_bytes)
        rows = rows.where(~is_oversized).union(
            _split_overflow(rows.where(is_oversized), max_bytes)
        )

    depth = F.col("bucket.depth")
    prefix = F.col("bucket.prefix")
    part = F.col("part")
    shard = F.concat_ws(
        "-", _bucket_name(prefix, depth), F.nullif(part, F.lit(0))
    ).alias("shard")
    # Assign partition ids explicitly: hash partitioning on so few shard names would cause skew.
    n_partitions = (
        1 << (partition_count(sizes.measures["n_bytes"], max_bytes) - 1).bit_length()
    )
    partition_id = (
        F.floor(prefix / F.pow(2, depth) * n_partitions) + part
    ) % n_partitions
    partitioned = rows.repartitionById(n_partitions, partition_id.cast("int"))
    return partitioned.select(shard, depth.alias("depth"), "n_bytes", "document")


def write_shards(
    documents: DataFrame, output_dir: str, max_bytes: int, size: Column | None = None
) -> DataFrame:
    """Write one Parquet file per ``assign_shards`` shard to a new directory and read them back.

    The result has the input columns plus ``shard``, which replaces any column of that name.
    """
    assigned = assign_shards(documents.drop("shard"), max_bytes, size).select(
        "document.*", "shard"
    )
    assigned.write.partitionBy("shard").parquet(output_dir)
    return documents.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def find_document(shards: DataFrame, doc_id: int | None) -> DataFrame:
    """Look up ``doc_id`` in written shards, using partition pruning to read only its bucket."""
    full_depth_name = _bucket_name(_hash_address(F.lit(doc_id)), F.lit(_HASH_BITS))
    matches_bucket = full_depth_name.startswith(F.substring_index("shard", "-", 1))
    return shards.where(matches_bucket & F.col("doc_id").eqNullSafe(doc_id))
