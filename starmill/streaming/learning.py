"""Incremental updates to the factor model from the feed, between full training runs.

Each micro-batch runs one alternating least squares (ALS) iteration over the affected users and
movies. Users whose current ratings changed are refitted on their full histories. Their old
contributions are then subtracted from the stored movie moments and their new ones added. This fits
a movie to all its ratings without rereading them, so batch cost is independent of movie popularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import concurrently
from starmill.config import DEFAULTS, Config
from starmill.figures import collect_metrics
from starmill.functions.ratings import PAIR_KEYS, RATING_COLUMNS
from starmill.models import alternating
from starmill.models.alternating import to_signed_pairs, features_as_float
from starmill.models.factors import FactorModel
from starmill.operators.cleaning import current_ratings
from starmill.operators.joins import Lookup
from starmill.operators.merging import rating_changes
from starmill.operators.metrics import rating_errors
from starmill.operators.sides import union_sides, aggregate_by_side
from starmill.sources import files, schemas
from starmill.sources.keyed_table import KeyedTable
from starmill.streaming.runner import StreamJob
from starmill.workspace import stage


def _vector_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "side string, id long, version long, features array<float>"
    return KeyedTable(spark, files.join_path(folder, "vectors"), ["side", "id"], schema)


def load_published_model(
    spark: SparkSession, folder: str, version: int | None = None
) -> FactorModel:
    """Load a model version published by ``stream_model_refresh``, defaulting to the latest."""
    before = None if version is None else version + 1
    return FactorModel.of(_vector_table(spark, folder).read(before))


class _IncrementalTrainer:
    """Incremental ALS trainer. Reads tables as of the prior version for deterministic replays."""

    def __init__(self, job: StreamJob, config: Config) -> None:
        self.job = job
        self.spark = job.spark
        self.saved = job.data.model
        rank = self.saved.rank or config.als.rank
        self.problem = alternating.build_problem(config.als)._replace(rank=rank)
        self.ratings = job.table("current_ratings", PAIR_KEYS, schemas.RATINGS.schema)
        self.moments = job.table("movie_moments", ["id"], alternating.MOMENTS)
        self.vectors = _vector_table(job.spark, job.outputs.folder)

    def start(self) -> None:
        """Initialize version 0 of each table from the saved model and the historical ratings."""
        concurrently(
            self.spark,
            lambda: self.ratings.upsert(0, current_ratings(self.job.data.valid)),
            lambda: self.vectors.upsert(
                0, self.saved.vectors.withColumn("version", F.lit(0))
            ),
        )
        if not self.moments.next_version():
            moments_df = self._shares(self.ratings.read(before=1), self.saved.users)
            self.moments.upsert(0, self._fit_movies(moments_df))

    def learn(self, batch: Lookup, version: int) -> None:
        history_df = stage(self.ratings.read(version, batch.distinct("user_id"))).frame
        changes = Lookup.staged(
            rating_changes(history_df, current_ratings(batch.frame)), *PAIR_KEYS
        )
        if not changes.n_rows:
            return
        old_ratings_df = changes.distinct("user_id").join(history_df, "semi")
        unchanged_df = changes.select().join(old_ratings_df, "anti")
        merged_df = stage(
            unchanged_df.union(changes.frame.select(RATING_COLUMNS))
        ).frame
        affected = Lookup.staged(
            aggregate_by_side(merged_df).select("side", "id"), "side", "id"
        )
        model = FactorModel.staged(self.vectors.read(version, affected).drop("version"))

        users = self._fit_users(merged_df, model)
        moments_df = (
            self.moments.read(
                version, affected.where(F.col("side") == "movie").distinct("id")
            )
            .union(self._shares(old_ratings_df, model.users, sign=-1))
            .union(self._shares(merged_df, users))
        )
        movies = stage(self._fit_movies(moments_df))

        vectors_df = union_sides(
            users.frame, movies.frame.select("id", features_as_float())
        )
        error_metrics, *_ = concurrently(
            self.spark,
            lambda: collect_metrics(rating_errors(model.predict(changes.frame))),
            lambda: self.ratings.upsert(version, changes.frame),
            lambda: self.moments.upsert(version, movies.frame),
            lambda: self.vectors.upsert(
                version, vectors_df.withColumn("version", F.lit(version))
            ),
        )
        counts = {
            "ratings": changes.n_rows,
            "users": users.n_rows,
            "movies": movies.n_rows,
        }
        report = {
            "version": version,
            "changed": counts,
            "errors_before_learning": error_metrics,
        }
        self.job.outputs.report(report, f"versions/{version:012d}")

    def _fit_users(self, ratings: DataFrame, model: FactorModel) -> Lookup:
        """Refit user vectors, keeping any existing one if none of a user's movies has a vector."""
        fitted_df = alternating.fit_side(
            to_signed_pairs(ratings), "user", model.movies, self.problem
        )
        new_vectors_df = fitted_df.select(
            "user_id", features_as_float().alias("fitted")
        )
        joined_df = new_vectors_df.join(model.users.frame, "user_id", "full")
        features = F.coalesce("fitted", "features").alias("features")
        return Lookup.staged(joined_df.select("user_id", features), "user_id")

    def _shares(self, ratings: DataFrame, users: Lookup, sign: int = 1) -> DataFrame:
        pairs_df = to_signed_pairs(ratings, sign)
        return alternating.compute_partial_moments(
            pairs_df, "movie", users, self.problem
        )

    def _fit_movies(self, moments: DataFrame) -> DataFrame:
        fitted_df = alternating.solve(moments, "movie", self.problem, keep_moments=True)
        return fitted_df.withColumnRenamed("movie_id", "id")


def stream_model_refresh(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Update user and movie vectors from each micro-batch of the feed, and publish model versions.

    Returns the latest model: ``side``, ``id``, the ``version`` that last updated the vector (0 is
    the saved model) and ``features``. Each version's report contains the prediction error on the
    batch, measured before training on it. Use ``load_published_model`` to load any version.
    """
    job = StreamJob(spark, base, config, "stream_model_refresh")
    trainer = _IncrementalTrainer(job, config)
    trainer.start()
    job.run(job.deliveries().select(RATING_COLUMNS), trainer.learn)
    return trainer.vectors.read()
