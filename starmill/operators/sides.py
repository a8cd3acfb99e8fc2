"""Tables with one row per user and one per movie, keyed by ``side`` (user or movie) and ``id``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.aggregates import alias_columns, total
from starmill.functions.ratings import PAIR_KEYS
from starmill.operators.joins import Lookup, is_hot_key, estimate_row_bytes
from starmill.workspace import StagedFrame, measure, stage

SIDES = ("user", "movie")


def union_sides(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union tables keyed by ``user_id`` and ``movie_id`` into one keyed by ``side`` and ``id``."""
    labelled = [
        frame.select(F.lit(side).alias("side"), "*").withColumnRenamed(
            f"{side}_id", "id"
        )
        for side, frame in zip(SIDES, (users, movies), strict=True)
    ]
    return labelled[0].unionByName(labelled[1], allowMissingColumns=True)


def aggregate_by_side(ratings: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute ``side``, ``id``, ``n_ratings`` and ``aggregates`` per user and movie in one pass."""
    side = F.when(F.grouping("movie_id") == 1, "user").otherwise("movie")
    grouped = ratings.groupingSets([["user_id"], ["movie_id"]], *PAIR_KEYS)
    counts = grouped.agg(
        *alias_columns(side=side, n_ratings=F.count("*"), **aggregates)
    )
    return counts.select(
        "side", F.coalesce(*PAIR_KEYS).alias("id"), "n_ratings", *aggregates
    )


def select_side(frame: DataFrame, side: str) -> DataFrame:
    """Return the user or movie rows, with ``id`` renamed to ``user_id`` or ``movie_id``."""
    return (
        frame.where(F.col("side") == side)
        .drop("side")
        .withColumnRenamed("id", f"{side}_id")
    )


@dataclass(frozen=True)
class SideLookups:
    """User and movie lookups over one table, sized separately as users may far outnumber movies."""

    frame: DataFrame
    users: Lookup
    movies: Lookup
    measures: dict[str, Any]

    @classmethod
    def of(cls, frame: DataFrame, **measures: Column) -> SideLookups:
        """Build lookups without staging, for a DataFrame that is cheap to rescan."""
        return cls._measured(measure, frame, measures)

    @classmethod
    def staged(cls, frame: DataFrame, **measures: Column) -> SideLookups:
        """Materialize a DataFrame and collect its statistics in the same pass."""
        return cls._measured(stage, frame, measures)

    @classmethod
    def counted(cls, frame: DataFrame, **measures: Column) -> SideLookups:
        """Stage ``aggregate_by_side`` output, whose counts flag hot keys in joins to its input."""
        n_ratings = F.col("n_ratings")
        lookups = cls.staged(
            frame,
            n_hot=F.count_if(is_hot_key(frame.sparkSession, n_ratings)),
            **measures,
        )
        n_hot = lookups.measures["n_hot"]
        users, movies = (
            lookup.with_counts(n_ratings, n_hot)
            for lookup in (lookups.users, lookups.movies)
        )
        return replace(lookups, users=users, movies=movies)

    @classmethod
    def _measured(
        cls,
        collect_stats: Callable[..., StagedFrame],
        frame: DataFrame,
        measures: dict[str, Column],
    ) -> SideLookups:
        row_bytes = estimate_row_bytes(frame.drop("side"))
        size_aggs = {}
        for side in SIDES:
            size_aggs[f"_{side}_rows"] = F.count_if(F.col("side") == side)
            size_aggs[f"_{side}_bytes"] = total(
                F.when(F.col("side") == side, row_bytes)
            )
        table, _, stats = collect_stats(frame, **size_aggs, **measures)
        users, movies = (
            Lookup(
                select_side(table, side),
                (f"{side}_id",),
                stats[f"_{side}_rows"],
                stats[f"_{side}_bytes"],
            )
            for side in SIDES
        )
        return cls(table, users, movies, stats)

    def attach(self, rows: DataFrame, column: str, how: str = "inner") -> DataFrame:
        """Join ``user_<column>`` and ``movie_<column>`` onto ``rows``; ``how`` is inner or left."""
        with_user = self.users.select(F.col(column).alias(f"user_{column}")).join(
            rows, how
        )
        return self.movies.select(F.col(column).alias(f"movie_{column}")).join(
            with_user, how
        )
