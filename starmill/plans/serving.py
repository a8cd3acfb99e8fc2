"""Inference jobs that generate predictions and recommendations from a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.config import DEFAULTS, Config
from starmill.models.factors import find_nearest_neighbors, load_factors
from starmill.operators.joins import Lookup
from starmill.operators.search import explode_with_rank
from starmill.plans.inputs import Inputs
from starmill.sources.outputs import Outputs


def saved_model_predictions(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Predict test-period ratings, keeping cold-start rows if ``serving.keep_cold_rows`` is set."""
    inputs = Inputs(spark, base, config)
    return inputs.model.predict(
        inputs.valid_by_time.test, config.serving.keep_cold_rows
    )


def saved_model_recommendations(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute top-k recommendations for every user, and write them as Parquet and JSON Lines."""
    outputs = Outputs(spark, config, "saved_model_recommendations")
    recommendations = Inputs(spark, base, config).model.recommend(
        config.evaluation.top_k
    )
    output_df = outputs.table("recommendations", recommendations).frame
    outputs.json_lines("recommendations", output_df)
    return output_df


def approx_recommendations(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute approximate top-k recommendations by pruning movies with small vector norms.

    Scores are exact. For any vectors, at least ``serving.hit_share`` of all entries are in the
    exact top k, and each list's total score is at least ``serving.score_share`` of the optimum.
    """
    model = Inputs(spark, base, config).model
    settings = config.serving
    recommendations = model.recommend(
        config.evaluation.top_k,
        hit_share=settings.hit_share,
        score_share=settings.score_share,
    )
    return explode_with_rank(recommendations)


def unseen_recommendations(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Recommend the top-k catalog movies that each user has not rated."""
    inputs = Inputs(spark, base, config)
    catalog_model = inputs.model.for_movies(inputs.movies())
    return explode_with_rank(
        catalog_model.recommend(config.evaluation.top_k, seen=inputs.valid)
    )


def user_subset_recommendations(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return top-k recommendations with movie titles, only for users in the rating feed."""
    inputs = Inputs(spark, base, config)
    ranked = explode_with_rank(
        inputs.model.for_users(inputs.feed()).recommend(config.serving.lookup_k)
    )
    titles = Lookup.of(inputs.movies().select("movie_id", "title"), "movie_id")
    return titles.join(ranked, "left").select(
        "user_id", "place", "movie_id", "title", "score"
    )


def factor_similar_movies(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Find each movie's nearest neighbors by cosine similarity of the factor vectors."""
    movie_factors = load_factors(
        spark, Inputs(spark, base, config).model_folder(), "movie"
    )
    return find_nearest_neighbors(movie_factors, config.evaluation.top_k)
