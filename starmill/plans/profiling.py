"""Data profiling jobs for dataset size, users, movies, genres and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.config import DEFAULTS, Config
from starmill.operators import catalog, profiling
from starmill.plans.inputs import Inputs
from starmill.sources.outputs import Outputs


def dataset_stats(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count raw ratings, users, rated movies and titles, and compute the rating range and mean."""
    inputs = Inputs(spark, base, config)
    return profiling.dataset_stats(inputs.ratings(), inputs.movies())


def rating_distribution(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count occurrences of each rating value, including out-of-range values."""
    return profiling.rating_histogram(Inputs(spark, base, config).ratings())


def user_activity(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each user's valid rating count, movie count, mean rating and active period."""
    return profiling.user_activity(Inputs(spark, base, config).valid)


def user_activity_summary(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the minimum, maximum, exact median and mean number of ratings per user."""
    return profiling.activity_summary(Inputs(spark, base, config).ratings())


def approx_activity_quantiles(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Estimate percentiles of rating counts per user and per movie, to help choose thresholds."""
    ratings = Inputs(spark, base, config).valid
    return profiling.activity_quantiles(ratings, config.profiling.percentiles)


def approx_audience_counts(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Estimate distinct user counts per movie and across all movies (scope 'all')."""
    return profiling.audience_estimates(Inputs(spark, base, config).valid)


def movie_rating_stats(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the rating count, distinct user count and mean rating per rated catalog movie."""
    inputs = Inputs(spark, base, config)
    return profiling.movie_stats(inputs.valid, inputs.movies())


def most_rated_movies(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """List the most-rated catalog movies with their mean rating, and write them as CSV."""
    inputs = Inputs(spark, base, config)
    limits = config.profiling
    top = profiling.most_rated(
        inputs.valid, inputs.movies(), limits.top_movies, limits.min_movie_ratings
    )
    return Outputs(spark, config, "most_rated_movies").single_csv(
        "most_rated_movies", top, "place"
    )


def ratings_with_movies(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Inner join ratings with the catalog to add title and genres, and report the row count."""
    inputs = Inputs(spark, base, config)
    enriched_df = catalog.with_movie_details(inputs.ratings(), inputs.movies())
    Outputs(spark, config, "ratings_with_movies").report(
        {"rows_kept": enriched_df.count()}
    )
    return enriched_df


def release_decade_bias(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Aggregate ratings by release decade (-1 if unknown) to show bias toward older movies."""
    inputs = Inputs(spark, base, config)
    return catalog.decade_profile(inputs.valid, inputs.movies())


def genre_rating_profile(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Profile each genre by user count, volume, mean rating and share of relevant ratings."""
    inputs = Inputs(spark, base, config)
    return catalog.genre_profile(
        inputs.valid, inputs.movies(), config.evaluation.rating_threshold
    )


def movie_top_tags(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return each movie's top tags by user count, with the mean rating from those users."""
    inputs = Inputs(spark, base, config)
    return catalog.top_tags(inputs.tags(), inputs.valid, config.profiling.top_tags)
