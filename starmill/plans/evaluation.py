"""Jobs that evaluate a saved model on valid ratings from the test period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.concurrency import concurrently
from starmill.config import DEFAULTS, Config
from starmill.figures import collect_metrics, create_metrics_df
from starmill.operators import metrics
from starmill.operators.search import explode_with_rank
from starmill.plans.inputs import Inputs
from starmill.sources.outputs import Outputs

_BUNDLE = (
    "scored_rows long, rmse double, mae double, relevant_users long, precision_at_k double, "
    "recall_at_k double, ndcg_users long, ndcg_at_k double"
)


def _compute_user_metrics(inputs: Inputs) -> DataFrame:
    """Compute per-user ranking metrics, recommending only for users who have test ratings."""
    test = inputs.valid_by_time.test
    eval_config = inputs.config.evaluation
    recommendations = inputs.model.for_users(test).recommend(eval_config.top_k)
    return metrics.user_ranking_scores(
        explode_with_rank(recommendations, keep_empty=True), test, eval_config
    )


def saved_model_evaluation(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return the saved model's RMSE, MAE, precision, recall and graded NDCG; save them as JSON."""
    inputs = Inputs(spark, base, config)
    predictions = inputs.model.predict(inputs.valid_by_time.test)
    error_metrics, ranking_metrics = concurrently(
        spark,
        lambda: collect_metrics(metrics.rating_errors(predictions)),
        lambda: collect_metrics(
            metrics.mean_ranking_scores(_compute_user_metrics(inputs))
        ),
    )
    Outputs(spark, config, "saved_model_evaluation").report(
        error_metrics | ranking_metrics, "metrics"
    )
    return create_metrics_df(spark, _BUNDLE, [error_metrics | ranking_metrics])


def user_ranking_metrics(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the saved model's hits, precision, recall and graded NDCG for each user."""
    return _compute_user_metrics(Inputs(spark, base, config))


def prediction_clipping_report(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count predictions outside the rating scale and report the error with and without clipping."""
    inputs = Inputs(spark, base, config)
    return metrics.clipping_effect(inputs.model.predict(inputs.valid_by_time.test))


def cold_start_fallback_error(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compare the error from dropping cold-start rows versus falling back to the training mean."""
    inputs = Inputs(spark, base, config)
    predictions = inputs.model.predict(inputs.valid_by_time.test, keep_cold=True)
    return metrics.fallback_errors(
        predictions, metrics.mean_rating(inputs.valid_by_time.train)
    )


def error_by_activity(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Break down prediction error by the user's and the movie's number of training ratings."""
    inputs = Inputs(spark, base, config)
    split = inputs.valid_by_time
    return metrics.errors_by_activity(inputs.model.predict(split.test), split.train)


def recommendation_exposure(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Measure popularity bias by comparing how often each movie is recommended and rated."""
    inputs = Inputs(spark, base, config)
    recommendations = explode_with_rank(inputs.model.recommend(config.evaluation.top_k))
    return metrics.exposure(inputs.model.movies.frame, recommendations, inputs.valid)
