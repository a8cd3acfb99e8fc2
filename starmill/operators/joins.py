"""Skew-tolerant joins between large DataFrames and keyed lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from starmill.functions.aggregates import total
from starmill.functions.numbers import hash_bucket
from starmill.limits import (
    Limits,
    partition_count,
    shard_count,
    shuffle_partition_count,
)
from starmill.workspace import StagedFrame, measure, stage, write_table

_ROW_OVERHEAD_BYTES = 24
_SAMPLES_PER_HOT_KEY = 1000
_MAX_SALTED_KEYS = 100_000
# Cap on the partition count, unless the session's shuffle partition count is higher.
_MAX_PARTITIONS = 1 << 15


def _value_size_expr(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return f"16 + ifnull(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            ["16", *(_value_size_expr(f"{expr}.`{f.name}`", f.dataType) for f in dtype)]
        )
    if isinstance(dtype, ArrayType):
        if isinstance(dtype.elementType, StringType | StructType | ArrayType):
            return f"24 + 4L * ifnull(octet_length(string({expr})), 0)"
        return f"24 + 8L * ifnull(array_size({expr}), 0)"
    return "8"


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Return an expression estimating each row's in-memory size in bytes."""
    sizes = (_value_size_expr(f"`{f.name}`", f.dataType) for f in frame.schema)
    return F.expr(" + ".join([f"{_ROW_OVERHEAD_BYTES}L", *sizes]))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with size statistics, joined on ``keys`` to possibly much larger DataFrames.

    If it fits in ``Limits.broadcast_bytes``, it is broadcast and the large side is not shuffled.
    Otherwise both sides are shuffled, and hot keys are salted across several tasks.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    measures: dict[str, Any] = field(default_factory=dict)
    hot: StagedFrame | None = None

    @classmethod
    def of(cls, frame: DataFrame, *keys: str, **measures: Column) -> Lookup:
        """Build a lookup by computing statistics on a DataFrame that is cheap to re-read."""
        return cls._measured(
            measure(frame, _bytes=total(estimate_row_bytes(frame)), **measures), keys
        )

    @classmethod
    def staged(cls, frame: DataFrame, *keys: str, **measures: Column) -> Lookup:
        """Materialize a DataFrame, collecting statistics in the same pass."""
        return cls._measured(
            stage(frame, _bytes=total(estimate_row_bytes(frame)), **measures), keys
        )

    @classmethod
    def counted(
        cls, frame: DataFrame, *keys: str, size: str, **measures: Column
    ) -> Lookup:
        """Stage a lookup whose ``size`` column bounds the rows per key on the join's other side."""
        spark, row_count = frame.sparkSession, F.col(size)
        lookup = cls.staged(
            frame, *keys, n_hot=F.count_if(is_hot_key(spark, row_count)), **measures
        )
        return lookup.with_counts(row_count, lookup.measures["n_hot"])

    @classmethod
    def written(
        cls, frame: DataFrame, path: str, *keys: str, **measures: Column
    ) -> Lookup:
        """Write a DataFrame to a persistent table, collecting statistics in the same pass."""
        stored = write_table(
            frame, path, _bytes=total(estimate_row_bytes(frame)), **measures
        )
        return cls._measured(stored, keys)

    @classmethod
    def _measured(cls, stored: StagedFrame, keys: tuple[str, ...]) -> Lookup:
        measures = dict(stored.measures)
        return cls(stored.frame, keys, stored.n_rows, measures.pop("_bytes"), measures)

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= Limits.of(self.frame.sparkSession).broadcast_bytes

    def select(self, *columns: Column | str) -> Lookup:
        """Select the keys and ``columns``, keeping the size statistics as an upper bound."""
        return replace(self, frame=self.frame.select(*self.keys, *columns))

    def where(self, condition: Column) -> Lookup:
        """Filter rows, keeping the size statistics as an upper bound."""
        return replace(self, frame=self.frame.where(condition))

    def with_counts(self, row_count: Column, n_hot: int) -> Lookup:
        """Derive the hot keys (at most ``n_hot``) from known counts so joins can skip sampling."""
        hot_rows = self.frame.where(is_hot_key(self.frame.sparkSession, row_count))
        return replace(
            self,
            hot=StagedFrame(_find_hot_keys(hot_rows, self.keys, row_count), n_hot, {}),
        )

    def renamed(self, **new_names: str) -> Lookup:
        keys = tuple(new_names.get(key, key) for key in self.keys)
        columns = (new_names.get(name, name) for name in self.frame.columns)
        return replace(self, frame=self.frame.toDF(*columns), keys=keys)

    def keyed_by(self, *keys: str) -> Lookup:
        return replace(self, keys=keys, hot=None)

    def distinct(self, *keys: str) -> Lookup:
        """Return a lookup of distinct ``keys``, keeping the size statistics as an upper bound."""
        return replace(
            self, frame=self.frame.select(*keys).distinct(), keys=keys, hot=None
        )

    def join(self, left: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``left`` to this table, left columns first. ``how`` is inner, left, semi or anti."""
        if not self.is_small:
            return self.shuffle_join(left, how)
        return _restore_column_order(
            left, left.join(F.broadcast(self.frame), list(self.keys), how)
        )

    def shuffle_join(self, left: DataFrame, how: str = "inner") -> DataFrame:
        """Join without broadcasting, for a lookup whose size scales with ``left``."""
        return _restore_column_order(
            left, salted_join(left, self.frame, self.keys, how, self.hot)
        )

    def members_in_parts(self, left: DataFrame, n_rows: int) -> DataFrame:
        """Semi-join ``left`` to this table, partitioned by key so grouping needs no new shuffle."""
        if self.is_small:
            return repartition_by_row_count(self.join(left, "semi"), n_rows, *self.keys)
        partitioned, lookup_keys = (
            repartition_by_row_count(side, n_rows, *self.keys)
            for side in (left, self.select().frame)
        )
        return _restore_column_order(
            left, partitioned.join(lookup_keys.hint("merge"), list(self.keys), "semi")
        )


def _restore_column_order(left: DataFrame, joined: DataFrame) -> DataFrame:
    return joined.select(
        *left.columns, *(c for c in joined.columns if c not in left.columns)
    )


def repartition_by_row_count(
    frame: DataFrame,
    n_rows: int,
    *keys: Column | str,
    partition_rows: int | None = None,
) -> DataFrame:
    """Repartition by ``keys`` so each task can aggregate its share of ``n_rows`` in memory.

    Spark sizes tasks by compressed bytes, which can put many millions of narrow rows in one task.
    """
    spark = frame.sparkSession
    limits = Limits.of(frame.sparkSession)
    n_partitions = shard_count(
        spark, n_rows, limits.piece_rows // 4, partition_rows or limits.shard_rows
    )
    return frame.repartition(
        min(n_partitions, max(_MAX_PARTITIONS, shuffle_partition_count(spark))), *keys
    )


def cluster_keys(
    spark: SparkSession, group_col: str, salt_col: str, max_group_rows: int
) -> list[Column]:
    """Return keys that partition distinct pairs by ``group_col``, salted if groups may be large.

    A group has at most ``max_group_rows`` pairs, so no sampling is needed to detect hot keys.
    """
    n_salts = partition_count(max_group_rows, Limits.of(spark).piece_rows)
    return (
        [F.col(group_col), hash_bucket(salt_col, n_salts)]
        if n_salts > 1
        else [F.col(group_col)]
    )


def is_hot_key(spark: SparkSession, row_count: Column) -> Column:
    """Check whether a key's row count exceeds the per-task limit."""
    return row_count > Limits.of(spark).task_rows


def _find_hot_keys(
    frame: DataFrame, keys: Sequence[str], row_count: Column
) -> DataFrame:
    """Return the hash and salt count of keys whose total ``row_count`` needs multiple tasks."""
    n_salts = F.ceil(F.sum(row_count) / Limits.of(frame.sparkSession).task_rows).cast(
        "int"
    )
    return (
        frame.groupBy(F.xxhash64(*keys).alias("_key"))
        .agg(n_salts.alias("_salts"))
        .where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key")
        .limit(_MAX_SALTED_KEYS)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: StagedFrame | None = None,
) -> DataFrame:
    """Shuffle join, salting hot keys in ``left`` and replicating the matching rows of ``right``.

    Hot keys are identified by hash and, unless provided, detected by sampling. This only affects
    load balance: a key that is missed, or is not among the most frequent, is joined unsalted.
    """
    if hot_keys is None:
        fraction = min(
            1.0, _SAMPLES_PER_HOT_KEY / Limits.of(left.sparkSession).task_rows
        )
        sample = left.select(*keys).sample(fraction, seed=0)
        hot_keys = stage(_find_hot_keys(sample, keys, F.lit(1 / fraction)))
    if not hot_keys.n_rows:
        return left.join(right.hint("merge"), list(keys), how)

    def with_salt_count(frame: DataFrame) -> DataFrame:
        hashed = frame.withColumn("_key", F.xxhash64(*keys))
        return hashed.join(F.broadcast(hot_keys.frame), "_key", "left").fillna(
            {"_salts": 1}
        )

    # Salts must be deterministic across task retries, which rules out random values and
    # floating-point sums. Hashing the partition id spreads out exact duplicates.
    stable_cols = [name for name, dtype in left.dtypes if "double" not in dtype]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *stable_cols), F.col("_salts")
    ).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted = with_salt_count(left).select(*left.columns, salt.alias("_salt"))
    replicated = with_salt_count(right).select(*right.columns, all_salts.alias("_salt"))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
