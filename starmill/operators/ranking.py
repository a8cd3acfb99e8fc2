"""Per-group and global ranking without moving all rows to a single partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.workspace import stage

# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def top_k_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group sends only k rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return frame.withColumn("place", rank).where(F.col("place") <= k)


def top_k_overall(frame: DataFrame, sort_cols: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in ascending order, with a leading 1-based ``place`` column.

    Each task emits only its local top k.
    """
    entry = F.struct(*sort_cols, F.struct(*frame.columns).alias("row"))
    top_k = (
        frame.orderBy(*sort_cols)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("best"))
    )
    return top_k.select(F.posexplode("best")).select(
        (F.col("pos") + 1).alias("place"), "col.row.*"
    )


def with_row_index(
    frame: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add a 0-based row index, restarting for each value of the low-cardinality column ``within``.

    ``order_by`` must have no ties. Rows are range partitioned and numbered within each partition;
    only the row counts are collected to the driver.
    """
    label = F.col(within) if within else F.lit("")
    numbered = frame.orderBy(label, *order_by).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    staged = stage(numbered).frame
    partition = F.shiftright("_row", _ROW_BITS).cast("int")
    partition_sizes = Counter({0: 0})
    label_sizes = Counter({"": 0})
    for partition_id, label_value, n_rows in (
        staged.groupBy(partition, label).count().collect()
    ):
        partition_sizes[partition_id] += n_rows
        label_sizes[label_value] += n_rows

    labels = sorted(label_sizes)
    partition_offsets = _offsets_array(
        partition_sizes[partition_id] for partition_id in range(max(partition_sizes))
    )
    label_offsets = _offsets_array(label_sizes[label_value] for label_value in labels)
    label_index = F.array_position(F.lit(labels), label).cast("int") - 1
    global_index = partition_offsets[partition] + F.col("_row") % (1 << _ROW_BITS)
    return staged.withColumn(index_col, global_index - label_offsets[label_index]).drop(
        "_row"
    )


def _offsets_array(sizes: Iterable[int]) -> Column:
    return F.expr(
        f"array({', '.join(f'{offset}L' for offset in accumulate(sizes, initial=0))})"
    )
