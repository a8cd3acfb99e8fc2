"""Size limits that control partitioning and broadcasting. Rows are never dropped to meet them."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.starmill."


@dataclass(frozen=True)
class Limits:
    """Execution limits, each configurable on the session as ``spark.starmill.<name>``.

    broadcast_bytes: maximum measured size of a broadcast table.
    task_rows: number of rows held in memory per task.
    task_bytes: memory budget for running sums per task.
    tile_blocks: maximum number of similarity matrix blocks before sharding by user instead.
    tile_movies: number of movies per block when sharding by user.
    search_vectors: number of candidate vectors searched per task.
    """

    broadcast_bytes: int = 64 << 20
    task_rows: int = 2_000_000
    task_bytes: int = 256 << 20
    tile_blocks: int = 32
    tile_movies: int = 4096
    search_vectors: int = 131_072

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        return cls(
            *(
                int(spark.conf.get(CONF_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            )
        )

    @property
    def piece_rows(self) -> int:
        """Minimum number of rows that justifies a separate task."""
        return max(1, self.task_rows // 20)

    @property
    def shard_rows(self) -> int:
        """Row budget for tasks that hold multiple representations of the rows, or running sums too."""
        return max(1, self.task_rows // 4)


def partition_count(total: int, max_size: int) -> int:
    """Return the number of partitions of at most ``max_size`` needed for ``total`` (at least 1)."""
    return max(1, -(-total // max(1, max_size)))


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def shard_count(spark: SparkSession, n_rows: int, min_rows: int, max_rows: int) -> int:
    """Return the shard count for ``n_rows``, with at most ``max_rows`` per shard.

    Uses one shard per core as long as each gets about ``min_rows`` or more. Counts above the core
    count are rounded up to a multiple of it, so that tasks run in full waves.
    """
    cores = spark.sparkContext.defaultParallelism
    min_shards = partition_count(n_rows, max_rows)
    if min_shards > cores:
        return cores * partition_count(min_shards, cores)
    return max(min_shards, min(cores, partition_count(n_rows, min_rows)))
