"""Global prefix sums that avoid moving the whole DataFrame to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.joins import Lookup
from starmill.workspace import stage


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named integer expression in ``values``.

    ``order_by`` must have no ties. Rows are range-partitioned on it and summed within each
    partition; only the per-partition totals pass through a single task.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    staged = stage(partitioned).frame.withColumns(values)

    def exclusive_sum(name: str, window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(name).over(running_window) - F.col(name)

    partition_totals = staged.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets = (
        exclusive_sum(name, Window.orderBy("_range")).alias(f"_{name}")
        for name in values
    )
    local_window = Window.partitionBy("_range").orderBy(*order_by)
    local_sums = staged.withColumns(
        {name: exclusive_sum(name, local_window) for name in values}
    )
    joined = Lookup.staged(partition_totals.select("_range", *offsets), "_range").join(
        local_sums
    )
    global_sums = ((F.col(name) + F.col(f"_{name}")).alias(name) for name in values)
    return joined.select(*df.columns, *global_sums)
