"""Aggregate expressions shared across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.ifnull(F.sum(value), F.lit(0))


def totals(*names: str) -> list[Column]:
    """Apply ``total`` to each column, keeping the original column names."""
    return [total(name).alias(name) for name in names]


def error(prediction: Column | str = "prediction") -> Column:
    prediction_col = F.col(prediction) if isinstance(prediction, str) else prediction
    return prediction_col - F.col("rating").cast("double")


def rmse_and_mae(
    prediction: Column | str = "prediction", prefix: str = ""
) -> dict[str, Column]:
    """Return RMSE and MAE by name over non-null predictions; both are null if there are none."""
    err = error(prediction)
    return {
        f"{prefix}rmse": F.sqrt(F.avg(err * err)),
        f"{prefix}mae": F.avg(F.abs(err)),
    }
