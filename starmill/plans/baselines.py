"""Jobs for the baseline models: global mean, biases, popularity and genre similarity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import concurrently
from starmill.config import DEFAULTS, Config
from starmill.models import genres, knn, popularity
from starmill.models.als import TrainingSet
from starmill.models.baselines import BiasedFactorModel, BiasModel, mean_baseline
from starmill.operators import metrics
from starmill.operators.cleaning import materialize_latest_ratings
from starmill.operators.search import explode_with_rank
from starmill.operators.splits import Split
from starmill.plans.inputs import Inputs
from starmill.sources.outputs import Outputs


def naive_baseline(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Evaluate predicting the training mean for every test rating, the baseline for all models."""
    inputs = Inputs(spark, base, config)
    return mean_baseline(
        inputs.valid_by_time.train, inputs.valid_by_time.test, inputs.active.users
    )


def bias_baseline_predictions(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Predict every test rating from the training mean and damped movie and user biases."""
    split = Inputs(spark, base, config).active_by_time
    settings = config.baselines
    model = BiasModel.fit(split.train, settings.movie_damping, settings.user_damping)
    return model.predict(split.test)


def biased_factor_predictions(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Predict test ratings, including cold starts, from biases and unconstrained latent factors."""
    split = Inputs(spark, base, config).active_by_time
    model = BiasedFactorModel.fit(split.train, config.baselines, config.seed)
    return Outputs(spark, config, "biased_factor_predictions").scored(
        model.predict(split.test)
    )


def popularity_recommendations(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Recommend to each training user the most-rated movies that they have not rated yet."""
    train = Inputs(spark, base, config).active_by_time.train
    return popularity.recommend(train, config.evaluation.top_k)


def popularity_ranking_metrics(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and graded NDCG for the popularity ranking baseline."""
    split = Inputs(spark, base, config).active_by_time
    return _evaluate_recommendations(
        popularity.recommend(split.train, config.evaluation.top_k), split, config
    )


def recommender_comparison(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compare popularity, k-NN and ALS recommendations of unseen movies on the same time split.

    Uses ranking metrics, since the model with the lowest rating error may not rank movies best.
    """
    split = Inputs(spark, base, config).active_by_time
    k = config.evaluation.top_k
    train = split.train

    def recommend_knn() -> DataFrame:
        return knn.recommend(
            materialize_latest_ratings(train), config.baselines.neighbors, k
        )

    def recommend_als() -> DataFrame:
        return explode_with_rank(
            TrainingSet(train).fit(config.als, config.seed).recommend(k, seen=train)
        )

    def evaluate(model_name: str, recommendations: DataFrame) -> DataFrame:
        return _evaluate_recommendations(recommendations, split, config).select(
            F.lit(model_name).alias("model"), "*"
        )

    results = concurrently(
        spark,
        lambda: evaluate("popularity", popularity.recommend(train, k)),
        lambda: evaluate("knn", recommend_knn()),
        lambda: evaluate("als", recommend_als()),
    )
    return reduce(DataFrame.union, results)


def _evaluate_recommendations(
    recommendations: DataFrame, split: Split, config: Config
) -> DataFrame:
    """Compute mean ranking metrics; training users without recommendations get zero hits."""
    all_users = recommendations.unionByName(
        split.train.select("user_id"), allowMissingColumns=True
    )
    scores = metrics.user_ranking_scores(all_users, split.test, config.evaluation)
    return metrics.mean_ranking_scores(scores)


def decayed_popularity(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Rank movies by both time-decayed and raw rating counts."""
    return popularity.rank_by_decayed_popularity(
        Inputs(spark, base, config).valid, config.decay
    )


def genre_similar_movies(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Find the rated movies most similar in genre to each movie without training ratings."""
    inputs = Inputs(spark, base, config)
    return genres.find_genre_proxies(
        inputs.movies(), inputs.valid_by_time.train, config.evaluation.top_k
    )


def genre_fallback_predictions(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Predict test ratings of cold-start movies from the user's ratings in similar genres."""
    inputs = Inputs(spark, base, config)
    split = inputs.active_by_time
    return genres.predict_new_movies(split.train, split.test, inputs.movies())
