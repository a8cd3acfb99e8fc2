"""Split ratings into training, validation and test sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.aggregates import alias_columns
from starmill.functions.numbers import hash_uniform
from starmill.functions.ratings import BUCKETS, pair_bucket
from starmill.limits import Limits, shuffle_partition_count
from starmill.operators.sides import SideLookups, aggregate_by_side
from starmill.workspace import measure

# First buckets of the validation and test sets in the deterministic (user, movie) split.
FIRST_VALIDATION_BUCKET = 700
FIRST_TEST_BUCKET = 800

_TRAIN_TEST_NAMES = ("train", "test")


@dataclass(frozen=True)
class Split:
    """A dataset whose ``side`` column assigns each row to a subset, such as train or test."""

    frame: DataFrame
    sides: Sequence[str] = _TRAIN_TEST_NAMES

    def side(self, name: str) -> DataFrame:
        return self.frame.where(F.col("side") == name).drop("side")

    @property
    def train(self) -> DataFrame:
        return self.side("train")

    @property
    def test(self) -> DataFrame:
        return self.side("test")

    def sizes(self) -> dict[str, int]:
        return measure(self.frame, **split_row_counts(self.sides)).measures


def split_row_counts(
    split_names: Sequence[str] = _TRAIN_TEST_NAMES,
) -> dict[str, Column]:
    """Return a row count expression for each subset: ``train_rows``, ``test_rows`` and so on."""
    return {f"{name}_rows": F.count_if(F.col("side") == name) for name in split_names}


@dataclass(frozen=True, kw_only=True)
class _TimeSplit(Split):
    cutoff: int

    def side(self, name: str) -> DataFrame:
        """Filter directly on ``rated_at`` to allow Parquet predicate pushdown."""
        before_cutoff = F.col("rated_at") < self.cutoff
        return self.frame.where(
            {"train": before_cutoff, "test": ~before_cutoff}[name]
        ).drop("side")


def split_by_time(ratings: DataFrame, cutoff: int) -> Split:
    """Assign ratings before ``cutoff`` (epoch seconds) to train and the rest to test.

    Rows with a null timestamp are dropped.
    """
    side = F.when(F.col("rated_at") < cutoff, "train").otherwise("test")
    timestamped = ratings.where(F.isnotnull("rated_at"))
    return _TimeSplit(timestamped.withColumn("side", side), cutoff=cutoff)


def split_by_pair(ratings: DataFrame) -> Split:
    """Split ratings into train, validation and test sets by (user, movie) pair.

    The assignment depends only on the ids, so adding ratings never reassigns existing rows.
    """
    bucket = pair_bucket()
    side = (
        F.when(bucket < FIRST_VALIDATION_BUCKET, "train")
        .when(bucket < FIRST_TEST_BUCKET, "validation")
        .otherwise("test")
    )
    with_ids = ratings.where(F.isnotnull("user_id") & F.isnotnull("movie_id"))
    return Split(with_ids.withColumn("side", side), ("train", "validation", "test"))


def pair_fold(n_folds: int) -> Column:
    """Return the 0-based cross-validation fold, shared by all rows of a (user, movie) pair."""
    return F.floor(pair_bucket() * n_folds / BUCKETS)


def split_at_random(ratings: DataFrame, train_fraction: float, seed: int) -> Split:
    """Randomly assign each row to train or test, treating exact duplicates independently.

    The assignment hashes the seed, the row and its duplicate index. Unlike ``randomSplit``, it is
    deterministic regardless of row order, file layout, cluster size or task retries.
    """
    random_value = hash_uniform(seed, *ratings.columns, "_copy")
    side = F.when(random_value < train_fraction, "train").otherwise("test")
    return Split(
        _number_duplicates(ratings).select(*ratings.columns, side.alias("side"))
    )


def _number_duplicates(frame: DataFrame) -> DataFrame:
    """Index identical rows from 0 in ``_copy``, spreading large groups across tasks in chunks."""
    spark = frame.sparkSession
    chunk_size = F.lit(Limits.of(spark).piece_rows).cast("long")
    n_copies = F.col("count")
    chunk_start = F.col("_first")
    counts = frame.groupBy(frame.columns).count()
    small_groups = counts.where(n_copies <= chunk_size).withColumn(
        "_first", F.lit(0).cast("long")
    )
    large_groups = (
        counts.where(n_copies > chunk_size)
        .withColumn("_first", F.explode(F.sequence(F.lit(0), n_copies - 1, chunk_size)))
        .repartition(shuffle_partition_count(spark), *frame.columns, "_first")
    )
    indices = F.sequence(chunk_start, F.least(chunk_start + chunk_size, n_copies) - 1)
    return small_groups.unionByName(large_groups).withColumn(
        "_copy", F.explode(indices)
    )


def with_cold_start_status(test: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``status`` (known, new_user, new_movie or new_both) based on the ids in ``train``."""
    with_counts = SideLookups.staged(aggregate_by_side(train)).attach(
        test, "n_ratings", "left"
    )
    user_known = F.isnotnull("user_n_ratings")
    movie_known = F.isnotnull("movie_n_ratings")
    status = (
        F.when(user_known & movie_known, "known")
        .when(movie_known, "new_user")
        .when(user_known, "new_movie")
        .otherwise("new_both")
    )
    return with_counts.select(*test.columns, status.alias("status"))


def drop_cold_start_rows(test: DataFrame, train: DataFrame) -> DataFrame:
    """Keep test rows whose user and movie are in ``train``, as collaborative filtering requires."""
    return (
        with_cold_start_status(test, train)
        .where(F.col("status") == "known")
        .drop("status")
    )


def summarize_splits(method: str, split: Split) -> DataFrame:
    """Return row, user, movie and cold-start counts, mean rating and time range per subset."""
    aggregates = alias_columns(
        n_rows=F.count("*"),
        n_users=F.count_distinct("user_id"),
        n_movies=F.count_distinct("movie_id"),
        avg_rating=F.avg("rating"),
        first_rated_at=F.min("rated_at"),
        last_rated_at=F.max("rated_at"),
        n_cold=F.count_if(F.col("status") != "known"),
    )
    summary = (
        with_cold_start_status(split.frame, split.train)
        .groupBy("side")
        .agg(*aggregates)
    )
    return summary.select(F.lit(method).alias("method"), "*")
