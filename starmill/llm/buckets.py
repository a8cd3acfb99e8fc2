"""Skew-tolerant self-joins within hash buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.numbers import hash_uniform
from starmill.operators.joins import Lookup

_PROBES_PER_BLOCK = 64


def build_bucket_tiles(
    nodes: DataFrame, build_entries: Callable[[DataFrame], DataFrame], block_rows: int
) -> DataFrame:
    """Assign node entries to tiles so that each pair in a bucket is compared in exactly one tile.

    ``build_entries`` returns rows with a ``bucket`` for each ``node``. A bucket of up to about
    ``block_rows`` entries forms one ``tile``. Larger buckets are hashed into blocks, and each pair
    of blocks forms a tile that any task can process. ``side`` is -1 or 1 for the two blocks, or 0
    for a block paired with itself. Bucket sizes are estimated from a sample of the nodes, which
    affects only load balancing.
    """
    fraction = min(1.0, _PROBES_PER_BLOCK / block_rows)
    blocks = F.ceil(F.count("*") / (fraction * block_rows)).alias("blocks")
    sizes = (
        build_entries(nodes.where(hash_uniform(0, "node") < fraction))
        .groupBy("bucket")
        .agg(blocks)
    )
    skewed = Lookup.staged(sizes.where(F.col("blocks") > 1), "bucket")

    entries = build_entries(nodes)
    n = F.ifnull("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("node", "bucket"), n)
    other_block = F.col("other")
    replicated = skewed.join(entries, "left").withColumn(
        "other", F.explode(F.sequence(F.lit(0), n - 1))
    )
    tile = (F.least(block, other_block) * n + F.greatest(block, other_block)).alias(
        "tile"
    )
    side = F.signum(block - other_block).cast("byte").alias("side")
    return cluster_by_tile(replicated.select(*entries.columns, tile, side))


def build_bipartite_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Like ``build_bucket_tiles``, for materialised entries paired only across opposite sides."""
    is_left = F.col("side") < 0
    block_counts = (
        F.ceil(F.count_if(side) / block_rows) for side in (is_left, ~is_left)
    )
    sizes = (
        entries.groupBy("bucket").agg(*block_counts).toDF("bucket", "lefts", "rights")
    )
    with_sizes = Lookup.staged(sizes.where("lefts > 0 AND rights > 0"), "bucket").join(
        entries
    )
    block = F.expr("pmod(xxhash64(node), if(side < 0, lefts, rights))")
    other_block = F.col("other")
    n_right = F.col("rights")
    other_blocks = F.explode(F.expr("sequence(0, if(side < 0, rights, lefts) - 1)"))
    tile = (
        F.when(is_left, block * n_right + other_block)
        .otherwise(other_block * n_right + block)
        .alias("tile")
    )
    return cluster_by_tile(
        with_sizes.withColumn("other", other_blocks).select(*entries.columns, tile)
    )


def cluster_by_tile(tiles: DataFrame) -> DataFrame:
    """Repartition and sort so that each tile's entries are contiguous within one partition."""
    return tiles.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile")
