"""Streaming inference jobs that apply a saved model to the feed without updating the model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import concurrently
from starmill.config import DEFAULTS, Config
from starmill.functions.aggregates import error, alias_columns, totals
from starmill.functions.numbers import utc_date
from starmill.functions.ratings import PAIR_KEYS
from starmill.operators.joins import Lookup
from starmill.streaming.runner import StreamJob


def stream_model_error(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Score incoming ratings with the saved model, and compare daily RMSE with the target."""
    job = StreamJob(spark, base, config, "stream_model_error")
    model = job.data.model
    errors_table = job.table(
        "daily_errors",
        ["received_day"],
        "received_day date, n_scored long, n_cold long, squared double, absolute double",
    )
    agg_exprs = {
        "n_scored": F.count("prediction"),
        "n_cold": F.count_if(F.isnull("prediction")),
        "squared": F.sum(error() * error()),
        "absolute": F.sum(F.abs(error())),
    }

    def score_batch(batch: Lookup, version: int) -> None:
        day = utc_date(F.col("received_at")).alias("received_day")
        increments_df = (
            model.predict(batch.frame, keep_cold=True)
            .groupBy(day)
            .agg(*alias_columns(**agg_exprs))
        )
        errors_table.accumulate(version, increments_df, *totals(*agg_exprs))

    job.run(job.events(), score_batch)
    rmse = F.sqrt(F.try_divide("squared", "n_scored"))
    metric_exprs = alias_columns(
        rmse=rmse,
        mae=F.try_divide("absolute", "n_scored"),
        meets_target=rmse < config.evaluation.rmse_target,
    )
    return errors_table.read().select(
        "received_day", "n_scored", "n_cold", *metric_exprs
    )


def stream_recommendation_refresh(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Refresh a user's recommendations whenever they rate a movie, excluding rated movies."""
    job = StreamJob(spark, base, config, "stream_recommendation_refresh")
    model = job.data.model
    rated_table = job.table("rated_pairs", PAIR_KEYS, "user_id long, movie_id long")
    vector_table = job.table(
        "user_vectors", ["user_id"], "user_id long, features array<float>"
    )
    recs_table = job.table(
        "recommendations",
        ["user_id"],
        "user_id long, movie_ids array<long>, scores array<double>",
    )
    history_df = model.users.select().join(job.data.valid.select(PAIR_KEYS), "semi")
    concurrently(
        spark,
        lambda: rated_table.upsert(0, history_df.distinct()),
        lambda: vector_table.upsert(0, model.users.frame),
    )

    def refresh_recommendations(batch: Lookup, version: int) -> None:
        _, users = concurrently(
            spark,
            lambda: rated_table.upsert(version, batch.frame.distinct()),
            lambda: Lookup.staged(
                vector_table.read(matching=batch.distinct("user_id")), "user_id"
            ),
        )
        rated_df = rated_table.read(matching=users.select())
        recs_df = replace(model, users=users).recommend(
            config.evaluation.top_k, rated_df
        )
        flat_df = recs_df.select(
            "user_id", "recommendations.movie_id", "recommendations.score"
        )
        recs_table.upsert(version, flat_df.toDF(*recs_table.schema.names))

    job.run(job.deliveries().select(PAIR_KEYS), refresh_recommendations)
    return recs_table.read()
