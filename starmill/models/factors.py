"""Latent factor model that predicts a rating as the dot product of user and movie vectors."""

from __future__ import annotations

import posixpath
import time
from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import concurrently
from starmill.functions.numbers import dot
from starmill.functions.ratings import PAIR_KEYS
from starmill.kernels.search import SearchParams
from starmill.kernels.sparse import TIE_DECIMALS
from starmill.operators.joins import Lookup
from starmill.operators.ranking import with_row_index
from starmill.operators.search import explode_with_rank, top_k_by_dot_product
from starmill.operators.sides import SIDES, SideLookups, union_sides, select_side
from starmill.sources import files


def _table(folder: str, side: str) -> str:
    return files.join_path(folder, f"{side}_factors.parquet")


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest saved version according to the commit markers, or 0 if there is none."""
    markers = files.glob_paths(spark, files.join_path(folder, "saves", "[0-9]*"))
    return int(posixpath.basename(markers[-1])) if markers else 0


def _slot_path(folder: str, version: int) -> str:
    """Return a version's path. Two slots alternate so a save never overwrites the active model."""
    return files.join_path(folder, f"slot_{version % 2}")


def _dimension_bounds() -> dict[str, Column]:
    return {"shortest": F.min(F.size("features")), "longest": F.max(F.size("features"))}


def extract_mllib_factors(model: ALSModel) -> DataFrame:
    """Return an MLlib ALS model's factors as ``side``, ``id`` and ``features``."""
    users = model.userFactors.toDF("user_id", "features")
    vectors = union_sides(users, model.itemFactors.toDF("movie_id", "features"))
    return vectors.withColumn("id", F.col("id").cast("long"))


def load_factors(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """Load the user or movie factors (id and ``features``) of a saved model."""
    if version := _get_latest_version(spark, folder):
        folder = _slot_path(folder, version)
    elif files.exists(spark, files.join_path(folder, "itemFactors")):
        return select_side(extract_mllib_factors(ALSModel.load(folder)), side)
    schema = f"{side}_id long, features array<float>"
    return spark.read.schema(schema).parquet(_table(folder, side))


@dataclass(frozen=True)
class FactorModel:
    """Distributed user and movie factor tables, keyed by the original 64-bit ids."""

    users: Lookup
    movies: Lookup
    rank: int

    @classmethod
    def of(cls, vectors: DataFrame) -> FactorModel:
        """Build a model from ``side``, ``id`` and ``features`` rows that are cheap to re-read."""
        return cls._checked(SideLookups.of(vectors, **_dimension_bounds()))

    @classmethod
    def staged(cls, vectors: DataFrame) -> FactorModel:
        """Materialize ``vectors`` and build a model from the result."""
        return cls._checked(SideLookups.staged(vectors, **_dimension_bounds()))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FactorModel:
        """Load a model written by ``save`` or by MLlib's ``ALSModel``."""
        if version := _get_latest_version(spark, folder):
            folder = _slot_path(folder, version)
        return cls.of(
            union_sides(*(load_factors(spark, folder, side) for side in SIDES))
        )

    @classmethod
    def _checked(cls, sides: SideLookups) -> FactorModel:
        min_dim = sides.measures["shortest"]
        max_dim = sides.measures["longest"]
        if min_dim != max_dim:
            raise ValueError(
                f"the model mixes vectors of {min_dim} to {max_dim} features"
            )
        return cls(sides.users, sides.movies, max_dim or 0)

    @property
    def vectors(self) -> DataFrame:
        return union_sides(self.users.frame, self.movies.frame)

    def save(self, folder: str) -> None:
        """Replace any model in ``folder``. If interrupted, ``load`` returns the previous model."""
        spark = self.users.frame.sparkSession
        version = _get_latest_version(spark, folder) + 1

        def write(side: str, vectors: Lookup) -> None:
            path = _table(_slot_path(folder, version), side)
            vectors.select("features").frame.write.mode("overwrite").parquet(path)

        concurrently(
            spark,
            lambda: write("user", self.users),
            lambda: write("movie", self.movies),
        )
        marker_path = files.join_path(folder, "saves", f"{version:09d}")
        files.write_json(spark, marker_path, {"rank": self.rank})

    def export_for_mllib(self, folder: str, renumber: bool = False) -> None:
        """Export the model to a new folder readable by ``ALSModel.load``.

        MLlib only supports 32-bit ids. A side with larger ids raises ``ValueError`` unless
        ``renumber`` is set, in which case it is reindexed from 0 in id order. The exported
        ``user_ids`` and ``movie_ids`` tables map each original id to its ``export_id``.
        """
        spark = self.users.frame.sparkSession
        indexed = [
            _with_export_ids(side, renumber) for side in (self.users, self.movies)
        ]
        mllib_cols = F.col("export_id").alias("id"), F.col("features").cast(
            "array<float>"
        )
        for side, name, factors in zip(
            SIDES, ("userFactors", "itemFactors"), indexed, strict=True
        ):
            factors.select(*mllib_cols).write.parquet(files.join_path(folder, name))
            factors.drop("features").write.parquet(
                files.join_path(folder, f"{side}_ids")
            )
        metadata = {
            "class": "org.apache.spark.ml.recommendation.ALSModel",
            "timestamp": time.time_ns() // 10**6,
            "sparkVersion": spark.version,
            "uid": "starmill",
            "paramMap": {"userCol": "user_id", "itemCol": "movie_id"},
            "defaultParamMap": {"coldStartStrategy": "nan"},
            "rank": self.rank,
        }
        path = files.join_path(folder, "metadata", "part-00000")
        files.write_json(spark, path, metadata, indent=None)

    def for_users(self, user_ids: DataFrame) -> FactorModel:
        """Return the model restricted to the users in ``user_ids``."""
        return replace(self, users=_filter_factors(self.users, user_ids))

    def for_movies(self, movie_ids: DataFrame) -> FactorModel:
        """Return the model restricted to the movies in ``movie_ids``."""
        return replace(self, movies=_filter_factors(self.movies, movie_ids))

    def predict(self, rows: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add an unclipped ``prediction`` column.

        Rows with no user or movie vector are dropped, or get a null prediction with ``keep_cold``.
        """
        how = "left" if keep_cold else "inner"
        joined = self.users.select(F.col("features").alias("_user")).join(rows, how)
        joined = self.movies.select(F.col("features").alias("_movie")).join(joined, how)
        return joined.select(
            *rows.columns, dot("_user", "_movie", self.rank).alias("prediction")
        )

    def recommend(
        self,
        k: int,
        seen: DataFrame | None = None,
        hit_share: float = 1,
        score_share: float = 1,
    ) -> DataFrame:
        """Return each user's top ``k`` ``recommendations`` as ranked (``movie_id``, ``score``).

        Pairs in ``seen`` are excluded. Shares below 1 allow approximate search: overall recall is
        at least ``hit_share``, and each list reaches ``score_share`` of its optimal total score.
        """
        excluded = None
        if seen is not None:
            pairs = self.movies.select().join(seen.select(PAIR_KEYS), "semi")
            known_pairs = self.users.select().members_in_parts(pairs, seen.count())
            excluded = Lookup.staged(known_pairs.distinct(), *PAIR_KEYS)
        params = SearchParams(k, hit_share=hit_share, score_share=score_share)
        top_k = top_k_by_dot_product(
            self.users, self.movies, self.rank, params, excluded
        )
        return top_k.toDF("user_id", "recommendations")


def _with_export_ids(side: Lookup, renumber: bool) -> DataFrame:
    vectors = side.select("features").frame
    original_id = F.col(*side.keys)
    if vectors.where(original_id.try_cast("int").isNull()).isEmpty():
        return vectors.withColumn("export_id", original_id.cast("int"))
    if not renumber:
        raise ValueError(
            "MLlib cannot hold this model: some ids need more than 32 bits"
        )
    indexed = with_row_index(vectors, [original_id], "export_id")
    return indexed.withColumn("export_id", F.col("export_id").cast("int"))


def _filter_factors(side: Lookup, ids: DataFrame) -> Lookup:
    keys = list(side.keys)
    return Lookup.staged(
        side.frame.join(ids.select(keys).distinct(), keys, "semi"), *keys
    )


def find_nearest_neighbors(movies: DataFrame, k: int) -> DataFrame:
    """Find each movie's ``k`` nearest neighbors by cosine similarity.

    Self-matches and zero vectors are excluded.
    """
    norm = F.col("length")
    unit_vector = F.transform("features", lambda feature: feature / norm).alias(
        "features"
    )
    nonzero = movies.withColumn("length", F.sqrt(dot("features", "features"))).where(
        norm > 0
    )
    normalized = Lookup.staged(
        nonzero.select("movie_id", unit_vector), "movie_id", **_dimension_bounds()
    )
    self_pairs = normalized.select(F.col("movie_id").alias("barred_id"))
    rank = normalized.measures["longest"] or 0
    top_k = top_k_by_dot_product(
        normalized, normalized, rank, SearchParams(k, TIE_DECIMALS), self_pairs
    )
    return explode_with_rank(top_k).toDF(
        "movie_id", "place", "neighbor_id", "similarity"
    )
