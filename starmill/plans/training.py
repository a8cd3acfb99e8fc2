"""Jobs that train a factor model from scratch, with time-decay weights, or from a warm start."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import concurrently
from starmill.config import DEFAULTS, Config
from starmill.figures import create_metrics_df
from starmill.functions.ratings import decay_weight
from starmill.models import alternating
from starmill.models.als import TrainingSet
from starmill.models.alternating import AlsTrainer
from starmill.models.factors import FactorModel, load_factors
from starmill.operators import cleaning
from starmill.operators.joins import Lookup
from starmill.plans.inputs import Inputs
from starmill.sources import files
from starmill.sources.outputs import Outputs
from starmill.workspace import drop_staged


def als_factors(spark: SparkSession, base: str, config: Config = DEFAULTS) -> DataFrame:
    """Train the factor model on all ratings of active users, save it, and return its vectors."""
    model = TrainingSet(Inputs(spark, base, config).active_rows).fit(
        config.als, config.seed
    )
    model.save(Outputs(spark, config, "als_factors").path("model"))
    return model.vectors


def als_predictions(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Train on ratings before the cutoff, save and reload the model, and score the test set.

    Cold-start rows are dropped, or kept unscored if ``als.cold_start_strategy`` is 'nan'.
    """
    split = Inputs(spark, base, config).active_by_time
    outputs = Outputs(spark, config, "als_predictions")
    TrainingSet(split.train).fit(config.als, config.seed).save(outputs.path("model"))
    model = FactorModel.load(spark, outputs.path("model"))
    return outputs.scored(
        model.predict(split.test, config.als.cold_start_strategy == "nan")
    )


def time_decayed_factors(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Train and save a factor model with time-decayed loss weights, and return its vectors."""
    ratings = Inputs(spark, base, config).active_rows
    trainer = AlsTrainer(ratings, decay_weight(config.decay))
    model = FactorModel.staged(trainer.fit(config.als, config.seed))
    model.save(Outputs(spark, config, "time_decayed_factors").path("model"))
    return model.vectors


def als_warm_start(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Retrain from a saved model's movie vectors, and return the objective after each iteration.

    Each iteration checkpoints its movie vectors and then writes a report. A rerun with the same
    ratings, initial vectors and settings resumes by reusing the iterations that have a report.
    """
    inputs = Inputs(spark, base, config)
    outputs = Outputs(spark, config, "als_warm_start")
    ratings = inputs.active_rows
    saved_factors = load_factors(spark, inputs.model_folder(), "movie")
    trainer = AlsTrainer(ratings)
    problem = alternating.build_problem(config.als)
    factors, *checksums = concurrently(
        spark,
        lambda: trainer.warm_start(saved_factors, problem.rank),
        lambda: _checksum(ratings),
        lambda: _checksum(saved_factors),
    )
    run_id = hashlib.sha256(repr((problem, checksums)).encode()).hexdigest()[:16]

    prev_factors = factors
    metrics = alternating.training_metrics()
    history = []
    for iteration in range(1, config.als.max_iter + 1) if factors.n_rows else ():
        checkpoint_name = f"iterations/{run_id}/{iteration:04d}"
        prev_factors = factors
        checkpoint_path = outputs.path(f"{checkpoint_name}.parquet")
        if files.exists(spark, outputs.path(f"{checkpoint_name}.json")):
            factors = Lookup.of(
                spark.read.parquet(checkpoint_path), "movie_id", **metrics
            )
        else:
            fitted_df = trainer.next_movies(prev_factors, problem).frame
            factors = Lookup.written(fitted_df, checkpoint_path, "movie_id", **metrics)
            drop_staged(fitted_df)
        history.append({"iteration": iteration, **factors.measures})
        outputs.report(history[-1], checkpoint_name)

    FactorModel.staged(trainer.vectors(prev_factors, factors, problem)).save(
        outputs.path("model")
    )
    return create_metrics_df(
        spark, "iteration int, objective double, train_rmse double", history
    )


def _checksum(frame: DataFrame) -> str:
    """Compute a checksum of the rows that is independent of row order and partitioning."""
    return str(frame.agg(F.sum(F.hash(*frame.columns).cast("decimal(10)"))).first()[0])


def fold_in_new_users(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Fit a vector for each feed user missing from the saved model, without modifying the model."""
    inputs = Inputs(spark, base, config)
    model = inputs.model
    new_user_df = model.users.select().join(
        cleaning.filter_valid_ratings(inputs.feed()), "anti"
    )
    pairs = alternating.to_signed_pairs(cleaning.current_ratings(new_user_df))
    problem = alternating.build_problem(config.als)._replace(rank=model.rank)
    objective = (F.col("squared_error") + F.col("penalty")).alias("objective")
    return alternating.fit_side(pairs, "user", model.movies, problem).select(
        "user_id", "n_ratings", alternating.features_as_float(), objective
    )
