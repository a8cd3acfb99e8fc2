from collections import Counter

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS, ALSModel

from starmill.config import DEFAULTS
from starmill.models.alternating import AlsTrainer
from starmill.models.factors import FactorModel
from starmill.plans import baselines, training
from starmill.plans.inputs_sql import (
    ACTIVE_USER_RATINGS,
    ACTIVE_TIME_SPLIT,
    EVENTS,
    latest,
)
from tests import brute_force
from tests.support import (
    assert_results_equal,
    read_json,
    run_sql,
    get_job_sql,
    sql_rows,
)

ACTIVE_RATINGS = f"WITH {ACTIVE_USER_RATINGS} SELECT * FROM active"
TIME_DECAYED_RATINGS = f"""
WITH {ACTIVE_USER_RATINGS}
SELECT *, pow(0.5, greatest(1577836800 - rated_at::DOUBLE, 0) / 31536000) AS weight FROM active
"""


def rating_stddev(ratings):
    return np.std([row["rating"] for row in ratings])


def rmse(predictions, constant_prediction=None):
    residuals = [
        (constant_prediction or row["prediction"]) - row["rating"]
        for row in predictions
    ]
    return np.sqrt(np.mean(np.square(residuals)))


def assert_valid_als_fit(vectors, ratings):
    """Assert each ID has one non-negative vector and one factor matrix is optimal given the other."""
    counts = Counter(
        (side, row[f"{side}_id"]) for row in ratings for side in ("user", "movie")
    )
    assert sorted(((v.side, v.id), v.n_ratings) for v in vectors) == sorted(
        counts.items()
    )
    features = np.array([v.features for v in vectors])
    assert (
        features.shape[1] == 10
        and np.isfinite(features).all()
        and (features >= 0).all()
    )
    assert (
        brute_force.min_refit_improvement(ratings, brute_force.model_from_rows(vectors))
        < 1e-4
    )


def test_als_factors_fit_ratings_and_saved_model_round_trips(spark, small, config, out):
    result = training.als_factors(spark, small, config)
    vectors = result.collect()
    ratings = sql_rows(small, ACTIVE_RATINGS)
    assert_valid_als_fit(vectors, ratings)
    _, train_rmse = brute_force.objective_and_rmse(
        ratings, **brute_force.model_from_rows(vectors)
    )
    assert train_rmse < 0.65 * rating_stddev(ratings)
    saved_model = FactorModel.load(spark, str(out / "als_factors" / "model"))
    assert_results_equal(saved_model.vectors, result.drop("n_ratings"))


def test_als_is_reproducible_with_extreme_ids_and_duplicates(spark, odd, config):
    first_df, second_df = (training.als_factors(spark, odd, config) for _ in range(2))
    assert_valid_als_fit(first_df.collect(), sql_rows(odd, ACTIVE_RATINGS))
    first_features, second_features = (
        [v.features for v in sorted(df.collect())] for df in (first_df, second_df)
    )
    np.testing.assert_allclose(first_features, second_features, atol=1e-4)


@pytest.mark.parametrize(
    "limits",
    [
        {"task_rows": 200},
        {"task_rows": 10_000},
        {"task_bytes": 20_000},
        {"broadcast_bytes": 0},
    ],
    ids=["lanes of users", "blocks of movies", "small accumulators", "joins"],
)
def test_seeded_als_is_reproducible_across_execution_strategies(
    spark, small, set_limits, limits
):
    fast_config = DEFAULTS.override(als={"max_iter": 3})
    expected = sorted(training.als_predictions(spark, small, fast_config).collect())
    set_limits(**limits)
    actual = sorted(training.als_predictions(spark, small, fast_config).collect())
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-5
    )


def test_held_out_predictions_outperform_global_mean_baseline(
    spark, medium, config, out
):
    result = training.als_predictions(spark, medium, config)
    known_rows_sql = f"SELECT * EXCLUDE (status) FROM ({get_job_sql('cold_row_status')}) WHERE status = 'known'"
    assert_results_equal(result.drop("prediction"), run_sql(medium, known_rows_sql))

    predictions, (baseline,) = result.collect(), sql_rows(
        medium, get_job_sql("naive_baseline")
    )
    assert rmse(predictions) < 0.8 * rmse(predictions, baseline["global_mean"])
    assert read_json(out / "als_predictions" / "report.json")["rmse"] == pytest.approx(
        rmse(predictions)
    )

    saved_model = FactorModel.load(spark, str(out / "als_predictions" / "model"))
    factors = brute_force.model_from_rows(saved_model.vectors.collect())
    dot_products = [
        factors["user"][row.user_id] @ factors["movie"][row.movie_id]
        for row in predictions
    ]
    assert [row.prediction for row in predictions] == pytest.approx(dot_products)


def test_nan_strategy_keeps_cold_start_rows(spark, odd):
    nan_config = DEFAULTS.override(als={"cold_start_strategy": "nan", "max_iter": 1})
    result = training.als_predictions(spark, odd, nan_config)
    expected_counts = Counter(
        row["status"] == "known"
        for row in sql_rows(odd, get_job_sql("cold_row_status"))
    )
    assert (
        Counter(row.prediction is not None for row in result.collect())
        == expected_counts
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_time_decayed_factors_fit_weighted_ratings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = training.time_decayed_factors(spark, data_dir).collect()
    ratings = sql_rows(data_dir, TIME_DECAYED_RATINGS)
    assert_valid_als_fit(vectors, ratings)
    for vector in vectors[::7]:
        weights = [
            row["weight"] for row in ratings if row[f"{vector.side}_id"] == vector.id
        ]
        assert vector.total_weight == pytest.approx(sum(weights))
    _, train_rmse = brute_force.objective_and_rmse(
        ratings, **brute_force.model_from_rows(vectors)
    )
    assert train_rmse < 0.65 * rating_stddev(ratings)


def reference_warm_start(data_dir, iterations):
    ratings = sql_rows(data_dir, ACTIVE_RATINGS)
    saved_factors = brute_force.vectors_from_rows(
        sql_rows(data_dir, "FROM movie_factors"), "movie_id"
    )
    movie_factors = {
        r["movie_id"]: saved_factors.get(r["movie_id"], np.zeros(10)) for r in ratings
    }
    history = []
    for iteration in range(1, iterations + 1):
        user_factors = brute_force.refit(ratings, "user", movie_factors)
        movie_factors = brute_force.refit(ratings, "movie", user_factors)
        history.append(
            (
                iteration,
                *brute_force.objective_and_rmse(ratings, user_factors, movie_factors),
            )
        )
    return np.array(history)


@pytest.mark.parametrize(
    "limits",
    [{}, {"broadcast_bytes": 0, "task_rows": 100}],
    ids=["broadcast", "joined"],
)
def test_warm_start_matches_reference_at_each_iteration(
    spark, odd, config, out, set_limits, limits
):
    set_limits(**limits)
    history = training.als_warm_start(
        spark, odd, config.override(als={"max_iter": 3})
    ).collect()
    np.testing.assert_allclose(history, reference_warm_start(odd, 3), rtol=1e-7)

    saved_vectors = FactorModel.load(
        spark, str(out / "als_warm_start" / "model")
    ).vectors.collect()
    ratings = sql_rows(odd, ACTIVE_RATINGS)
    objective, _ = brute_force.objective_and_rmse(
        ratings, **brute_force.model_from_rows(saved_vectors)
    )
    assert objective == pytest.approx(history[-1].objective, rel=1e-5)


def test_warm_start_resumes_from_checkpoint_only_for_same_inputs(
    spark, odd, small, config, monkeypatch
):
    config = config.override(als={"max_iter": 3})
    original_next_movies = AlsTrainer.next_movies
    calls = []

    def fail_on_third_call(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return original_next_movies(*args)

    monkeypatch.setattr(AlsTrainer, "next_movies", fail_on_third_call)
    with pytest.raises(RuntimeError, match="stopped"):
        training.als_warm_start(spark, odd, config)
    resumed_history = training.als_warm_start(spark, odd, config).collect()
    assert len(calls) == 4
    np.testing.assert_allclose(resumed_history, reference_warm_start(odd, 3), rtol=1e-7)

    new_input_history = training.als_warm_start(spark, small, config).collect()
    np.testing.assert_allclose(
        new_input_history, reference_warm_start(small, 3), rtol=1e-7
    )


def test_warm_start_rejects_rank_mismatch(spark, odd):
    with pytest.raises(ValueError, match="rank 4"):
        training.als_warm_start(spark, odd, DEFAULTS.override(als={"rank": 4}))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_fold_in_computes_optimal_factors_for_new_users(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch_size_key, 7)
    request.addfinalizer(lambda: spark.conf.unset(batch_size_key))
    ratings = sql_rows(
        data_dir,
        f"""WITH {EVENTS}, {latest("events")}
        FROM latest ANTI JOIN user_factors USING (user_id) SEMI JOIN movie_factors USING (movie_id)
        """,
    )
    movie_factors = brute_force.vectors_from_rows(
        sql_rows(data_dir, "FROM movie_factors"), "movie_id"
    )
    expected = brute_force.refit(ratings, "user", movie_factors)
    actual = training.fold_in_new_users(spark, data_dir).collect()
    assert sorted(user.user_id for user in actual) == sorted(expected)
    for user in actual:
        user_ratings = [row for row in ratings if row["user_id"] == user.user_id]
        optimal_vector = expected[user.user_id]
        squared_error = sum(
            (row["rating"] - optimal_vector @ movie_factors[row["movie_id"]]) ** 2
            for row in user_ratings
        )
        objective = (
            squared_error
            + brute_force.REG * len(user_ratings) * optimal_vector @ optimal_vector
        )
        assert (user.n_ratings, user.objective) == (
            len(user_ratings),
            pytest.approx(objective),
        )
        np.testing.assert_allclose(user.features, optimal_vector, atol=1e-6)


def test_biased_factors_score_all_rows_and_outperform_bias_baseline(spark, small):
    result = baselines.biased_factor_predictions(spark, small)
    test_table = run_sql(small, f"WITH {ACTIVE_TIME_SPLIT} FROM test")
    assert_results_equal(result.select(test_table.column_names), test_table)

    predictions, (baseline,) = result.collect(), sql_rows(
        small, get_job_sql("naive_baseline")
    )
    assert rmse(predictions) < 0.95 * baseline["rmse"]
    assert rmse(predictions) < rmse(
        sql_rows(small, get_job_sql("bias_baseline_predictions"))
    )
    statuses = sql_rows(small, get_job_sql("cold_row_status"))
    status_by_pair = {
        (row["user_id"], row["movie_id"]): row["status"] for row in statuses
    }
    for row in predictions:
        raw_prediction = (
            baseline["global_mean"] + row.user_bias + row.movie_bias + row.interaction
        )
        assert row.prediction == pytest.approx(min(max(raw_prediction, 0.5), 5))
        status = status_by_pair[row.user_id, row.movie_id]
        assert status == "known" or row.interaction == 0
        assert status in ("known", "new_movie") or row.user_bias == 0
        assert status in ("known", "new_user") or row.movie_bias == 0


def test_mllib_model_can_be_loaded_exported_and_overwritten(spark, odd, tmp_path):
    ratings = spark.range(300).selectExpr(
        "id % 17 AS user_id", "id % 23 AS movie_id", "float(1 + id * id % 5) AS rating"
    )
    mllib_model = ALS(
        rank=3, maxIter=2, userCol="user_id", itemCol="movie_id", seed=1
    ).fit(ratings)
    mllib_model.save(str(tmp_path / "model"))
    model = FactorModel.load(spark, str(tmp_path / "model"))

    actual_df = model.predict(ratings)
    expected_df = mllib_model.transform(ratings)
    np.testing.assert_allclose(
        sorted(actual_df.collect()), sorted(expected_df.collect()), atol=1e-5
    )
    actual_df = model.recommend(4)
    expected_df = mllib_model.recommendForAllUsers(4)
    id_columns = ["user_id", "recommendations.movie_id"]
    assert sorted(actual_df.select(id_columns).collect()) == sorted(
        expected_df.select(id_columns).collect()
    )

    model.export_for_mllib(str(tmp_path / "exported"))
    exported_model = ALSModel.load(str(tmp_path / "exported"))
    assert_results_equal(
        exported_model.transform(ratings), mllib_model.transform(ratings)
    )

    replacement_model = FactorModel.load(spark, odd)
    replacement_model.save(str(tmp_path / "model"))
    assert_results_equal(
        FactorModel.load(spark, str(tmp_path / "model")).vectors,
        replacement_model.vectors,
    )
    with pytest.raises(ValueError, match="32 bits"):
        replacement_model.export_for_mllib(str(tmp_path / "too wide"))


def test_export_reindexes_only_id_columns_that_overflow_int32(spark, tmp_path):
    users = {2**40: [1.0, 2.0], -(2**63): [0.0, 0.0], 7: [1.0, 2.0], 2**31: [0.5, 3.0]}
    movies = {-(2**31): [2.0, 1.0], 2**31 - 1: [0.25, 4.0]}
    rows = [
        *(("user", *u) for u in users.items()),
        *(("movie", *m) for m in movies.items()),
    ]
    vectors = spark.createDataFrame(rows, "side string, id long, features array<float>")
    FactorModel.staged(vectors).export_for_mllib(str(tmp_path), renumber=True)

    user_id_map, movie_id_map = (
        dict(spark.read.parquet(str(tmp_path / name)).collect())
        for name in ("user_ids", "movie_ids")
    )
    assert user_id_map == {user: index for index, user in enumerate(sorted(users))}
    assert movie_id_map == {movie: movie for movie in movies}
    expected = [
        (user_id_map[u], m, np.dot(users[u], movies[m])) for u in users for m in movies
    ]
    pairs = spark.createDataFrame(
        [row[:2] for row in expected], "user_id int, movie_id int"
    )
    assert sorted(ALSModel.load(str(tmp_path)).transform(pairs).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "job",
    [
        training.als_factors,
        training.als_predictions,
        training.time_decayed_factors,
        training.als_warm_start,
        training.fold_in_new_users,
        baselines.biased_factor_predictions,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty, DEFAULTS.override(als={"max_iter": 2})).collect() == []
