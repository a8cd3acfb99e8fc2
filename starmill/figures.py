"""Convert small sets of metrics between Spark DataFrames and Python dicts."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_metrics(summary_df: DataFrame) -> dict[str, Any]:
    """Collect a single-row aggregate as a dict keyed by column name."""
    (row,) = summary_df.collect()
    return row.asDict()


def create_metrics_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict[str, Any]] = ()
) -> DataFrame:
    """Create a DataFrame of the metrics in ``schema``, empty by default. Reads launch no tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
