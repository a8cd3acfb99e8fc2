"""Validate and deduplicate ratings, and filter them to active users."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.aggregates import total
from starmill.functions.numbers import hash_uniform
from starmill.functions.ratings import (
    PAIR_KEYS,
    is_valid_rating,
    rating_version,
    rejection_reason,
)
from starmill.operators.joins import (
    Lookup,
    repartition_by_row_count,
    is_hot_key,
    estimate_row_bytes,
)
from starmill.operators.sides import SideLookups, aggregate_by_side
from starmill.workspace import drop_staged, stage


class ActiveRatings(NamedTuple):
    """Ratings that passed the cold-start filter, with row and user counts."""

    frame: DataFrame
    users: Lookup
    n_rows: int
    users_before: int

    def for_reuse(self) -> DataFrame:
        """Return the ratings for repeated reads, staging them unless the users can be broadcast."""
        return self.frame if self.users.is_small else stage(self.frame).frame

    def among(self, frame: DataFrame) -> DataFrame:
        """Restrict an already filtered and projected DataFrame to the active users."""
        return self.users.join(frame, "semi")

    @property
    def users_after(self) -> int:
        return self.users.n_rows

    @property
    def user_counts(self) -> dict[str, int]:
        return {"users_before": self.users_before, "users_after": self.users_after}


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid_rating())


def get_rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows dropped by ``filter_valid_ratings``, each with a rejection ``reason``."""
    return ratings.withColumn("reason", rejection_reason()).where(F.isnotnull("reason"))


def current_ratings(ratings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest rating per user-movie pair, plus any extra aggregates.

    Timestamp ties are broken by the highest rating.
    """
    pairs = ratings.groupBy(PAIR_KEYS).agg(
        F.max(rating_version()).alias("_current"), *aggregates
    )
    extra_cols = pairs.columns[len(PAIR_KEYS) + 1 :]
    return pairs.select(*PAIR_KEYS, "_current.rating", "_current.rated_at", *extra_cols)


def materialize_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Materialize the latest ``rating`` per user-movie pair in a staging table."""
    partitioned = repartition_by_row_count(ratings, ratings.count(), *PAIR_KEYS)
    return stage(current_ratings(partitioned).drop("rated_at")).frame


def filter_active_users(ratings: DataFrame, min_ratings: int) -> ActiveRatings:
    """Keep all rows of users with at least ``min_ratings`` ratings."""
    counts = (
        ratings.where(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            (F.count("rating") >= min_ratings).alias("active"),
            F.count("*").alias("n_rows"),
        )
    )
    is_active = F.col("active")
    users, n_users, metrics = stage(
        counts,
        users=F.count_if(is_active),
        rows=total(F.when(is_active, F.col("n_rows"))),
        bytes=total(F.when(is_active, estimate_row_bytes(counts.select("user_id")))),
        hot=F.count_if(is_hot_key(ratings.sparkSession, F.col("n_rows"))),
    )
    all_users = Lookup(users, ("user_id",), metrics["users"], metrics["bytes"])
    active_users = (
        all_users.with_counts(F.col("n_rows"), metrics["hot"]).where(is_active).select()
    )
    return ActiveRatings(
        active_users.join(ratings, "semi"), active_users, metrics["rows"], n_users
    )


def compute_k_core(
    ratings: DataFrame, min_user_movies: int, min_movie_users: int
) -> DataFrame:
    """Return the largest set of pairs in which every user and movie meets its minimum degree.

    Each iteration recomputes degrees among the remaining ids. If those ids can be broadcast, only
    the counts are shuffled; otherwise the pairs are shuffled too, salted using the latest counts.
    The pairs are staged again whenever at least half of them have been pruned.
    """
    is_user = F.col("side") == "user"
    has_min_degree = F.col("n_ratings") >= F.when(is_user, min_user_movies).otherwise(
        min_movie_users
    )
    pairs = stage(ratings.select(PAIR_KEYS).distinct())
    remaining, stale_frames = pairs.frame, []
    while True:
        degrees = SideLookups.counted(
            aggregate_by_side(remaining).withColumn("enough", has_min_degree),
            thin=F.count_if(~F.col("enough")),
            pairs=total(F.when(is_user, F.col("n_ratings"))),
        )
        if degrees.measures["thin"] and 2 * degrees.measures["pairs"] <= pairs.n_rows:
            stale_frames.append(pairs.frame)
            pairs = stage(remaining)
        drop_staged(*stale_frames)
        if not degrees.measures["thin"]:
            break
        remaining = pairs.frame
        stale_frames = [degrees.frame]
        for side in (degrees.users, degrees.movies):
            remaining = side.where(F.col("enough")).select().join(remaining, "semi")
    return degrees.attach(pairs.frame, "n_ratings").toDF(
        *PAIR_KEYS, "user_movies", "movie_users"
    )


def sample_users(ratings: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample users deterministically by hashing their ids, keeping all of their ratings."""
    return ratings.where(
        F.isnotnull("user_id") & (hash_uniform(seed, "user_id") < fraction)
    )
