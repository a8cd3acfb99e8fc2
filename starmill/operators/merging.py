"""Change detection for upserts into a stored table. Keys must be unique on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.ratings import PAIR_KEYS, rating_version


def _detect_changes(
    stored: DataFrame,
    offered: DataFrame,
    keys: list[str],
    value: Column,
    should_update: Column,
) -> DataFrame:
    """Return incoming inserts and updates, with their ``previous`` value and ``outcome``."""
    outcome = F.when(F.isnull("previous"), "inserted").when(should_update, "updated")
    joined = offered.join(stored.select(*keys, value.alias("previous")), keys, "left")
    return joined.withColumn("outcome", outcome).where(F.isnotnull("outcome"))


def rating_changes(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Return incoming ratings whose pair is new or whose version exceeds the stored one."""
    version = rating_version()
    return _detect_changes(
        stored, offered, PAIR_KEYS, version, version > F.col("previous")
    )


def catalog_changes(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Return incoming movies that are new or whose title or genres changed."""
    details = F.struct("title", "genres")
    return _detect_changes(
        stored, offered, ["movie_id"], details, details != F.col("previous")
    )


def get_latest_movies(movies: DataFrame) -> DataFrame:
    """Deduplicate movies, keeping the record with the highest ``line_id``."""
    latest = F.max_by(F.struct("title", "genres"), "line_id").alias("last")
    return movies.groupBy("movie_id").agg(latest).select("movie_id", "last.*")


def with_merge_outcome(
    merged: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``outcome`` column marking each merged row as inserted, updated or kept."""
    labelled = merged.join(changes.select(*keys, "outcome"), list(keys), "left")
    return labelled.fillna({"outcome": "kept"})
