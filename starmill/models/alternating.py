"""Alternating least squares (ALS) for user and movie factors.

The objective matches MLlib's ALS: the weighted squared error, plus ``reg`` times each vector's
total weight times its squared norm. Unlike MLlib, this implementation supports rating weights, warm
starts, fitting a single side, and splitting a movie that has more ratings than a task can hold.

Each factor vector is solved from sufficient statistics summed over its ratings, its *moments*.
Tasks aggregate map-side, so even a movie with a third of all ratings shuffles one row per task.
"""

from __future__ import annotations

from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.config import Als
from starmill.figures import collect_metrics
from starmill.functions.aggregates import alias_columns, total
from starmill.functions.numbers import hash_uniform
from starmill.functions.ratings import PAIR_KEYS
from starmill.kernels import least_squares
from starmill.kernels.least_squares import VALUES, LeastSquaresProblem
from starmill.limits import (
    Limits,
    partition_count,
    shard_count,
    shuffle_partition_count,
)
from starmill.operators.joins import Lookup, cluster_keys, repartition_by_row_count
from starmill.operators.shards import map_batches, stage_packed
from starmill.operators.sides import union_sides
from starmill.workspace import collect_and_free_shuffles, drop_staged, stage_lazily

MOMENTS = "id long, moments array<double>"
_SHARES = "block int, shares binary"
_FITTED = (
    "id long, n_ratings long, total_weight double, features array<double>, "
    "squared_error double, penalty double, partner_penalty double"
)
# Approximate size, in doubles, of one rating shuffled to a movie block.
_NUMBERS_PER_RATING = 2


def build_problem(config: Als) -> LeastSquaresProblem:
    return LeastSquaresProblem(config.rank, config.reg_param, config.nonnegative)


def aggregate_weighted_pairs(
    ratings: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Aggregate ratings to one row per user-movie pair, preserving the objective.

    Each row has the weighted mean ``rating``, total ``weight``, ``n_ratings`` and ``scatter``, the
    weighted sum of squared deviations from the mean.
    """
    rating = F.col("rating").cast("double")
    weight = F.lit(1.0) if weight is None else weight
    mean = F.ifnull(F.try_divide(F.sum(weight * rating), F.sum(weight)), F.lit(0.0))
    scatter = F.greatest(
        F.sum(weight * rating * rating) - mean * F.sum(weight * rating), F.lit(0.0)
    )
    return ratings.groupBy(PAIR_KEYS).agg(
        *alias_columns(
            rating=mean, weight=F.sum(weight), n_ratings=F.count("*"), scatter=scatter
        )
    )


def to_signed_pairs(ratings: DataFrame, sign: int = 1) -> DataFrame:
    """Convert already distinct pairs to the ``aggregate_weighted_pairs`` format.

    With ``sign`` -1, the rows retract their earlier contribution to the moments.
    """
    stat_cols = alias_columns(
        weight=F.lit(float(sign)), n_ratings=F.lit(sign), scatter=F.lit(0.0)
    )
    return ratings.select(*PAIR_KEYS, "rating", *stat_cols)


def _partition_keys(fixed_side: Lookup) -> list[Column]:
    return cluster_keys(
        fixed_side.frame.sparkSession, "id", *fixed_side.keys, fixed_side.n_rows
    )


def _join_fixed_factors(pairs: DataFrame, side: str, fixed_side: Lookup) -> DataFrame:
    joined = (
        fixed_side.select("features").join(pairs).withColumnRenamed(f"{side}_id", "id")
    )
    partitioned = joined.repartition(*_partition_keys(fixed_side))
    return partitioned.select("id", "features", *VALUES).sortWithinPartitions("id")


def compute_partial_moments(
    pairs: DataFrame, side: str, fixed_side: Lookup, problem: LeastSquaresProblem
) -> DataFrame:
    """Compute partial ``moments`` per ``id`` of one side, skipping pairs with no fixed factor."""
    sorted_df = _join_fixed_factors(pairs, side, fixed_side)
    return map_batches(
        sorted_df, least_squares.partial_moments, MOMENTS, problem=problem
    )


def solve(
    moments: DataFrame,
    side: str,
    problem: LeastSquaresProblem,
    keep_moments: bool = False,
) -> DataFrame:
    """Sum each id's partial moments and solve for its factor vector."""
    schema = f"{_FITTED}, moments array<double>" if keep_moments else _FITTED
    sorted_df = moments.repartition("id").sortWithinPartitions("id")
    fitted = map_batches(sorted_df, least_squares.fit_moments, schema, problem=problem)
    return fitted.withColumnRenamed("id", f"{side}_id")


def fit_side(
    pairs: DataFrame, side: str, fixed_side: Lookup, problem: LeastSquaresProblem
) -> DataFrame:
    """Solve for the user or movie factors with the other side held fixed.

    Moments are shuffled only if the fixed side is so large that an id's pairs must be split across
    partitions.
    """
    if len(_partition_keys(fixed_side)) > 1:
        return solve(
            compute_partial_moments(pairs, side, fixed_side, problem), side, problem
        )
    sorted_df = _join_fixed_factors(pairs, side, fixed_side)
    fitted = map_batches(sorted_df, least_squares.fit_joined, _FITTED, problem=problem)
    return fitted.withColumnRenamed("id", f"{side}_id")


def features_as_float() -> Column:
    """Cast factors, which are fitted in double precision, to single precision for storage."""
    return F.col("features").cast("array<float>")


def training_metrics() -> dict[str, Column]:
    """Return aggregates for the full objective and weighted RMSE over one side's fitted factors."""
    error = F.sum("squared_error")
    return {
        "objective": error + F.sum("penalty") + F.sum("partner_penalty"),
        "train_rmse": F.sqrt(F.try_divide(error, F.sum("total_weight"))),
    }


class AlsTrainer:
    """Runs ALS iterations, each updating all user factors and then all movie factors.

    When the movie factors are small enough to broadcast, users are fitted map-side from their
    rating histories. Duplicate pairs in a long history are merged, so the same size check bounds
    its length. Movie moments are summed in the same pass or, if too large, in movie blocks that
    each receive a user's vector once. Above the broadcast threshold, each side requires a join.
    """

    def __init__(self, ratings: DataFrame, weight: Column | None = None) -> None:
        self._spark = ratings.sparkSession
        self._ratings = ratings
        rating = F.col("rating").cast("double")
        aggs = alias_columns(
            n_ratings=F.count("*"), stars=F.sum(rating), squares=F.sum(rating * rating)
        )
        self._movies = Lookup.staged(
            ratings.groupBy("movie_id").agg(*aggs),
            "movie_id",
            n_ratings=total("n_ratings"),
            most_ratings=F.max("n_ratings"),
            mean=F.sum("stars") / F.sum("n_ratings"),
            magnitude=F.ifnull(
                F.sqrt(F.sum("squares") / F.sum("n_ratings")), F.lit(1.0)
            ),
        ).select("n_ratings")
        self.n_ratings: int = self._movies.measures["n_ratings"]
        self.mean: float | None = self._movies.measures["mean"]
        limits = Limits.of(self._spark)
        n_shards = shard_count(
            self._spark, self.n_ratings, limits.piece_rows // 4, limits.task_rows
        )
        # A task emits one row per movie whatever its input size, so fewer, larger tasks cost less.
        self._tasks = min(n_shards, shuffle_partition_count(self._spark))
        self._pairs = stage_lazily(aggregate_weighted_pairs(ratings, weight))
        values = {"rating": rating} | ({} if weight is None else {"weight": weight})
        filled = (
            F.ifnull(value, F.lit(0.0)).alias(name) for name, value in values.items()
        )
        packed_histories = map_batches(
            repartition_by_row_count(ratings, self.n_ratings, "user_id").select(
                *PAIR_KEYS, *filled
            ),
            least_squares.packed_ratings,
            "histories binary",
            held_rows=2 * limits.shard_rows,
        )
        self._histories = stage_lazily(packed_histories, stage_packed)

    def random_start(self, rank: int, seed: int) -> Lookup:
        """Initialize positive random movie factors, determined by the seed and movie ids.

        They are scaled to about the expected norm of the user factors, since ALS is slow to correct
        an imbalance between the two sides.
        """
        scale = (3 * self._movies.measures["magnitude"] / rank) ** 0.5
        features = F.transform(
            F.sequence(F.lit(1), F.lit(rank)),
            lambda i: scale * hash_uniform(seed, "movie_id", i),
        )
        return Lookup.of(
            self._movies.frame.withColumn("features", features), "movie_id"
        )

    def warm_start(self, saved: DataFrame, rank: int) -> Lookup:
        """Initialize from saved movie factors, using zeros for movies that have none."""
        joined = self._movies.frame.join(
            saved.select("movie_id", "features"), "movie_id", "left"
        )
        features = F.ifnull("features", F.array_repeat(F.lit(0.0), rank))
        n_wrong_rank = F.count_if(F.size("features") != rank)
        factors = Lookup.staged(
            joined.withColumn("features", features), "movie_id", misfits=n_wrong_rank
        )
        if factors.measures["misfits"]:
            raise ValueError(f"the saved movie vectors do not have rank {rank}")
        return factors

    def next_movies(self, movies: Lookup, problem: LeastSquaresProblem) -> Lookup:
        """Run one iteration and return the updated movie factors as a staged table."""
        if movies.is_small:
            return self._stored(self._iterate(self._collected(movies), problem))
        users = Lookup.staged(
            self._users(movies, problem).select("user_id", "features"), "user_id"
        )
        fitted = Lookup.staged(
            fit_side(self._pairs(), "movie", users, problem), "movie_id"
        )
        drop_staged(users.frame)
        return fitted

    def vectors(
        self, before: Lookup, after: Lookup, problem: LeastSquaresProblem
    ) -> DataFrame:
        """Return both sides' factors, given the movies ``before`` and ``after`` an iteration."""
        return _build_model_rows(self._users(before, problem), after.frame)

    def fit(self, config: Als, seed: int) -> DataFrame:
        """Run the configured iterations from a random initialization and return the ``vectors``."""
        problem = build_problem(config)
        before = after = self.random_start(config.rank, seed)
        if after.is_small:
            current = self._collected(after)
            for _ in range(config.max_iter):
                previous = current
                current = self._iterate(current, problem)
            return _build_model_rows(
                self._users_in_place(previous, problem), self._as_frame(current)
            )
        for _ in range(config.max_iter):
            drop_staged(before.frame)
            before = after
            after = self.next_movies(after, problem)
        return self.vectors(before, after, problem)

    def _users(self, movies: Lookup, problem: LeastSquaresProblem) -> DataFrame:
        if movies.is_small:
            return self._users_in_place(self._collected(movies), problem)
        return fit_side(self._pairs(), "user", movies, problem)

    def _collected(self, movies: Lookup) -> pa.Table:
        return movies.select("features").frame.toArrow()

    def _as_frame(self, movies: pa.Table) -> DataFrame:
        return self._spark.createDataFrame(movies)

    def _stored(self, movies: pa.Table) -> Lookup:
        return Lookup.staged(self._as_frame(movies), "movie_id")

    def _shared(self, movies: pa.Table) -> Broadcast:
        factors = movies.select(["movie_id", "features"]).sort_by("movie_id")
        return self._spark.sparkContext.broadcast(factors)

    def _users_in_place(
        self, movies: pa.Table, problem: LeastSquaresProblem
    ) -> DataFrame:
        kernel_args = {"movies": self._shared(movies), "problem": problem}
        users = map_batches(
            self._histories(), least_squares.fit_users, _FITTED, **kernel_args
        )
        return users.withColumnRenamed("id", "user_id")

    @cached_property
    def _n_users(self) -> int:
        """Approximate user count, which affects only partitioning."""
        return collect_metrics(
            self._ratings.agg(F.approx_count_distinct("user_id").alias("n"))
        )["n"]

    def _shuffled(
        self,
        movie_blocks: int,
        user_blocks: int,
        n_movies: int,
        problem: LeastSquaresProblem,
    ) -> int:
        """Estimate the number of values shuffled per iteration for the given block counts."""
        n_vectors = min(movie_blocks * self._n_users, self.n_ratings)
        block_input_size = (
            n_vectors * problem.rank + _NUMBERS_PER_RATING * self.n_ratings
        )
        moments_size = min(user_blocks * n_movies, self.n_ratings) * problem.n_moments
        return (movie_blocks > 1) * block_input_size + (user_blocks > 1) * moments_size

    def _grid(self, n_movies: int, problem: LeastSquaresProblem) -> tuple[int, int]:
        """Blocks of movies and lanes of users. Each lane emits all moments, so lanes are few.

        Moments grow with the square of the rank, and a single lane shuffles none. It is taken where
        that saves more than its further blocks cost, unless a movie is too popular for one task.
        """
        limits = Limits.of(self._spark)
        min_movie_blocks = partition_count(
            8 * n_movies * problem.n_moments, limits.task_bytes
        )
        user_blocks = min(
            self._tasks, partition_count(self.n_ratings, limits.task_rows)
        )
        movie_blocks = max(min_movie_blocks, self._tasks // user_blocks)
        user_blocks = self._tasks if movie_blocks == 1 else user_blocks
        if (
            user_blocks == 1
            or self._movies.measures["most_ratings"] > limits.shard_rows
        ):
            return movie_blocks, user_blocks
        grids = (movie_blocks, user_blocks), (max(min_movie_blocks, self._tasks), 1)
        return min(grids, key=lambda grid: self._shuffled(*grid, n_movies, problem))

    def _iterate(self, movies: pa.Table, problem: LeastSquaresProblem) -> pa.Table:
        """Run one iteration with broadcast movie factors; the result also fits in a broadcast."""
        broadcast, (movie_blocks, user_blocks) = self._shared(movies), self._grid(
            movies.num_rows, problem
        )
        rows = self._histories().coalesce(self._tasks)
        kernel = least_squares.movie_moments
        kernel_args = {"movies": broadcast, "problem": problem}
        if movie_blocks > 1:
            kernel_args["blocks"] = movie_blocks
            block_inputs = map_batches(
                rows, least_squares.shares_by_block, _SHARES, **kernel_args
            )
            cell = F.col("block") * user_blocks + F.spark_partition_id() % user_blocks
            rows = block_inputs.withColumn("cell", cell).repartitionById(
                movie_blocks * user_blocks, "cell"
            )
            kernel = least_squares.block_moments
        if user_blocks == 1:
            fitted = map_batches(rows, kernel, _FITTED, is_final=True, **kernel_args)
        else:
            partial_moments = map_batches(
                rows, kernel, MOMENTS, is_final=False, **kernel_args
            )
            fitted = solve(partial_moments, "movie", problem)
        try:
            return collect_and_free_shuffles(fitted.withColumnRenamed("id", "movie_id"))
        finally:
            broadcast.destroy()


def _build_model_rows(users: DataFrame, movies: DataFrame) -> DataFrame:
    factors = union_sides(users, movies)
    return factors.select(
        "side", "id", "n_ratings", "total_weight", features_as_float()
    )
