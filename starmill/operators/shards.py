"""Apply kernels to a DataFrame's Arrow batches or to shards whose size is bounded by the caller.

A kernel yields its output in chunks, each a dictionary of equal-length columns.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.functions.numbers import hash_bucket
from starmill.kernels import arrays
from starmill.limits import shuffle_partition_count
from starmill.workspace import StagedFrame, stage

Kernel = Callable[..., Iterable[dict]]

_TASKS_PER_SLOT = 8
# Small chunks are combined into batches of about this size before being returned to the JVM.
_BATCH_BYTES = 1 << 20
_BYTE_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_NO_BYTE_LIMIT = str(2**31 - 1)


def _wrap_kernel(kernel: Kernel, schema: pa.Schema, kwargs: dict[str, Any]) -> Callable:
    """Bind ``kwargs`` to the kernel and convert its output to record batches with ``schema``."""

    def run(*inputs: Any) -> Iterator[pa.RecordBatch]:
        resolved_kwargs = {
            key: v.value if isinstance(v, Broadcast) else v for key, v in kwargs.items()
        }
        buffer, buffer_bytes = [], 0
        for chunk in kernel(*inputs, **resolved_kwargs):
            buffer.append(
                pa.table({name: chunk[name] for name in schema.names}).cast(schema)
            )
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes >= _BATCH_BYTES:
                yield from pa.concat_tables(buffer).combine_chunks().to_batches()
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()

    return run


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_range_partition(frame: DataFrame, index: Column, n_indices: int) -> DataFrame:
    """Range-partition by an ``index`` in [0, ``n_indices``) and add a ``_partition`` column.

    Hash partitioning would cause skew when there are few distinct values.
    """
    n_partitions = min(
        n_indices, _TASKS_PER_SLOT * shuffle_partition_count(frame.sparkSession)
    )
    partition = F.call_function(
        "div", index.cast("long") * n_partitions, F.lit(n_indices)
    ).cast("int")
    return frame.withColumn("_partition", partition).repartitionById(
        n_partitions, "_partition"
    )


def _group_by_shard(frame: DataFrame, n_shards: int) -> GroupedData:
    partitioned = with_range_partition(frame, F.col("shard"), n_shards)
    # Without fresh aliases, Spark prunes a cogroup's columns if its sides share a source.
    aliased = partitioned.select(
        [F.col(name).alias(name) for name in partitioned.columns]
    )
    return aliased.groupBy("_partition", "shard")


def map_batches(
    frame: DataFrame, kernel: Kernel, schema: str, **kwargs: Any
) -> DataFrame:
    """Apply ``kernel(batches, **kwargs)`` to each partition."""
    return frame.mapInArrow(_wrap_kernel(kernel, _arrow_schema(schema), kwargs), schema)


def map_shards(
    frame: DataFrame,
    key: str,
    n_shards: int,
    kernel: Kernel,
    schema: str,
    **kwargs: Any,
) -> DataFrame:
    """Hash rows into shards by ``key`` and apply ``kernel(rows, **kwargs)`` to each ``shard``."""
    sharded = frame.withColumn("shard", hash_bucket(key, n_shards))
    partitioned = with_range_partition(sharded, F.col("shard"), n_shards).drop(
        "_partition"
    )
    ordered = partitioned.sortWithinPartitions("shard")
    return map_batches(ordered, arrays.each_shard, schema, work=kernel, **kwargs)


def stage_packed(packed: DataFrame, **measures: Column) -> StagedFrame:
    """Stage the output of a kernel whose input is many narrow numeric rows.

    The row limit already bounds the size of these Arrow batches, and checking the byte size after
    every row costs far more than writing the row. The byte limit is therefore disabled, for the
    current thread's job only.
    """
    sc = packed.sparkSession.sparkContext
    previous_limit = sc.getLocalProperty(_BYTE_LIMIT)
    sc.setLocalProperty(_BYTE_LIMIT, _NO_BYTE_LIMIT)
    try:
        return stage(packed, **measures)
    finally:
        sc.setLocalProperty(_BYTE_LIMIT, previous_limit)


def cogroup_shards(
    left: DataFrame,
    right: DataFrame,
    n_shards: int,
    kernel: Kernel,
    schema: str,
    **kwargs: Any,
) -> DataFrame:
    """Apply ``kernel(left_rows, right_rows, **kwargs)`` to each ``shard`` in either DataFrame."""
    output_schema = _arrow_schema(schema)
    run = _wrap_kernel(kernel, output_schema, kwargs)

    def process_shard(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(run(left_rows, right_rows)), output_schema)

    cogrouped = _group_by_shard(left, n_shards).cogroup(
        _group_by_shard(right, n_shards)
    )
    return cogrouped.applyInArrow(process_shard, schema)


def _grouping_args(frame: DataFrame, keys: list[str]) -> dict[str, Any]:
    """Build the arguments for a grouping kernel that collects each non-key column into an array."""
    fields = (
        f"{n} {dtype}" if n in keys else f"{n} array<{dtype}>"
        for n, dtype in frame.dtypes
    )
    value_cols = [name for name in frame.columns if name not in keys]
    return {"schema": ", ".join(fields), "keys": keys, "lists": value_cols}


def pack_rows_by_key(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Pack each batch's rows into arrays by key, making them much cheaper to send to many tasks."""
    return map_batches(frame, arrays.grouped_by_batch, **_grouping_args(frame, keys))
