"""Operations on the sparse user-movie matrix, stored in coordinate (COO) format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.ratings import PAIR_KEYS
from starmill.operators.ranking import with_row_index
from starmill.operators.sides import SideLookups, aggregate_by_side


def build_dense_indexes(ratings: DataFrame) -> SideLookups:
    """Assign a contiguous 0-based ``index`` in id order, separately for users and movies."""
    ids = aggregate_by_side(ratings).select("side", "id")
    return SideLookups.of(with_row_index(ids, ["id"], "index", within="side"))


def shape_and_density(ratings: DataFrame) -> DataFrame:
    """Return one row with the user, movie and filled cell counts and the density in percent."""
    shape = (
        ratings.select(PAIR_KEYS)
        .distinct()
        .agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.count("*").alias("n_cells"),
        )
    )
    total_cells = F.col("n_users").cast("double") * F.col("n_movies")
    return shape.withColumn(
        "density_percent", F.try_divide(100.0 * F.col("n_cells"), total_cells)
    )
