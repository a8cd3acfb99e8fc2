"""Jobs that turn the rating history into training data: filters, splits, subsets and indexes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starmill.concurrency import concurrently
from starmill.config import DEFAULTS, Config
from starmill.functions.ratings import PAIR_KEYS
from starmill.operators import cleaning, matrix, metrics, splits
from starmill.plans.inputs import Inputs
from starmill.sources.outputs import Outputs
from starmill.workspace import stage


def preprocess_ratings(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Drop invalid ratings and cold-start users, then write a train/test split.

    Rows are split randomly unless ``preprocessing.use_time_split`` is set.
    """
    outputs = Outputs(spark, config, "preprocess_ratings")
    split, counts = Inputs(spark, base, config).prepare(outputs.path("split.parquet"))
    outputs.report(counts)
    return split.frame


def cold_start_filter(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Keep all raw rows for users who meet the minimum rating count."""
    ratings = Inputs(spark, base, config).ratings()
    active = cleaning.filter_active_users(
        ratings, config.preprocessing.min_user_ratings
    )
    Outputs(spark, config, "cold_start_filter").report(active.user_counts)
    return active.frame


def time_split(spark: SparkSession, base: str, config: Config = DEFAULTS) -> DataFrame:
    """Label timestamped ratings as train before the cutoff date (UTC) and as test otherwise."""
    split = splits.split_by_time(
        Inputs(spark, base, config).ratings(), config.preprocessing.cutoff
    )
    Outputs(spark, config, "time_split").report(split.sizes())
    return split.frame


def hash_split(spark: SparkSession, base: str, config: Config = DEFAULTS) -> DataFrame:
    """Split 70/10/20 into train, validation and test by ID hash, so assignments are stable."""
    split = splits.split_by_pair(Inputs(spark, base, config).ratings())
    Outputs(spark, config, "hash_split").report(split.sizes())
    return split.frame


def split_report(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Summarize each subset of the random, time and hash splits to compare the strategies.

    ``n_cold`` counts rows that a collaborative filtering model fit on the train set cannot score.
    """
    inputs = Inputs(spark, base, config)
    ratings = inputs.active_rows
    random_split = splits.split_at_random(
        ratings, config.preprocessing.train_split, config.seed
    )
    reports = concurrently(
        spark,
        lambda: splits.summarize_splits(
            "random", splits.Split(stage(random_split.frame).frame)
        ),
        lambda: splits.summarize_splits("time", inputs.active_by_time),
        lambda: splits.summarize_splits("hash", splits.split_by_pair(ratings)),
    )
    return reduce(DataFrame.union, reports)


def cold_row_status(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Label each test rating by whether its user and movie appear in the train set."""
    split = Inputs(spark, base, config).active_by_time
    return splits.with_cold_start_status(split.test, split.train)


def relevant_sets(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Collect the movies that each user rated highly in the test period."""
    inputs = Inputs(spark, base, config)
    threshold = config.evaluation.rating_threshold
    return inputs.active.among(
        metrics.relevant_movies(inputs.valid_by_time.test, threshold)
    )


def user_movie_matrix(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Add dense row and column indexes to the latest ratings, and write both ID mappings."""
    ratings = Inputs(spark, base, config).valid
    outputs = Outputs(spark, config, "user_movie_matrix")
    indexes = matrix.build_dense_indexes(ratings)
    user_indexes = indexes.users.frame.toDF("user_id", "user_index")
    movie_indexes = indexes.movies.frame.toDF("movie_id", "movie_index")
    concurrently(
        spark,
        lambda: outputs.table("user_indexes", user_indexes),
        lambda: outputs.table("movie_indexes", movie_indexes),
    )
    indexed_ratings = indexes.attach(cleaning.current_ratings(ratings), "index")
    return indexed_ratings.select(*PAIR_KEYS, "user_index", "movie_index", "rating")


def matrix_density(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Report the shape of the training matrix and its density as a percentage."""
    inputs = Inputs(spark, base, config)
    return matrix.shape_and_density(
        inputs.active.among(inputs.valid_by_time.train.select(PAIR_KEYS))
    )


def development_subset(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Write the full rating history of a random sample of users as a development dataset."""
    ratings = Inputs(spark, base, config).ratings()
    subset = cleaning.sample_users(
        ratings, config.preprocessing.subset_fraction, config.seed
    )
    return Outputs(spark, config, "development_subset").table("ratings", subset).frame


def dense_core_filter(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the k-core by iteratively dropping users and movies with too few interactions."""
    ratings = Inputs(spark, base, config).valid
    settings = config.preprocessing
    return cleaning.compute_k_core(
        ratings, settings.min_user_ratings, settings.min_movie_raters
    )
