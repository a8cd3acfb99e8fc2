import math
from collections import Counter

import pytest

from starmill.config import DEFAULTS
from starmill.operators import cleaning, splits
from starmill.plans import preparation
from starmill.plans.inputs import Inputs
from starmill.plans.inputs_sql import ACTIVE_USER_RATINGS
from tests.odd_tables import HOT_MOVIE, HOT_USER
from tests.support import (
    assert_results_equal,
    read_json,
    run_sql,
    get_job_sql,
    sql_rows,
)


def assert_train_fraction_near_80_percent(rows):
    n_train = sum(row.side == "train" for row in rows)
    assert rows and abs(n_train - 0.8 * len(rows)) <= 2 * math.sqrt(len(rows)) + 1


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_random_split_preserves_rows_and_is_unbiased(
    spark, request, config, out, tables
):
    data_dir = request.getfixturevalue(tables)
    result = preparation.preprocess_ratings(spark, data_dir, config)
    assert_results_equal(
        result.drop("side"),
        run_sql(data_dir, f"WITH {ACTIVE_USER_RATINGS} FROM active"),
    )
    rows = result.collect()
    assert_train_fraction_near_80_percent(rows)
    for rating in {row.rating for row in rows}:
        assert_train_fraction_near_80_percent(
            [row for row in rows if row.rating == rating]
        )
    report = read_json(out / "preprocess_ratings" / "report.json")
    assert (
        report["users_before"]
        > report["users_after"]
        == len({row.user_id for row in rows})
    )
    split_counts = Counter(row.side for row in rows)
    assert (report["train_rows"], report["test_rows"]) == (
        split_counts["train"],
        split_counts["test"],
    )


def test_random_split_samples_duplicates_independently_of_each_other_and_partitioning(
    spark, odd, set_limits
):
    ratings = Inputs(spark, odd).valid
    rows = splits.split_at_random(ratings, 0.8, 42).frame.collect()
    assert_train_fraction_near_80_percent(
        [row for row in rows if row[:2] == (HOT_USER, HOT_MOVIE)]
    )
    assert Counter(splits.split_at_random(ratings, 0.8, 43).frame.collect()) != Counter(
        rows
    )
    set_limits(task_rows=140)
    repartitioned_df = splits.split_at_random(ratings.repartition(5), 0.8, 42).frame
    assert Counter(repartitioned_df.collect()) == Counter(rows)


def test_subset_samples_ten_percent_of_users_with_full_histories(
    spark, medium, config, out
):
    subset = preparation.development_subset(spark, medium, config)
    sampled_ids = {row.user_id for row in subset.collect()}
    assert_results_equal(
        subset, run_sql(medium, f"FROM ratings WHERE user_id IN {tuple(sampled_ids)}")
    )
    users = sql_rows(
        medium, "SELECT user_id, count(*) AS n FROM ratings GROUP BY 1 ORDER BY 1"
    )
    for group in (
        users,
        users[: len(users) // 2],
        [user for user in users if user["n"] >= 20],
    ):
        n_sampled = sum(user["user_id"] in sampled_ids for user in group)
        assert abs(n_sampled - 0.1 * len(group)) <= 1.5 * math.sqrt(len(group)) + 1
    assert_results_equal(
        Inputs(spark, str(out / "development_subset")).ratings(), subset
    )


def test_saved_mappings_decode_indexes_to_ids(spark, odd, config, out):
    matrix_df = preparation.user_movie_matrix(spark, odd, config)
    decoded_df = matrix_df.drop("user_id", "movie_id")
    for side in ("user", "movie"):
        mapping_df = spark.read.parquet(
            str(out / "user_movie_matrix" / f"{side}_indexes.parquet")
        )
        decoded_df = decoded_df.join(mapping_df, f"{side}_index")
    assert_results_equal(decoded_df.select(matrix_df.columns), matrix_df)


@pytest.mark.parametrize("job", [preparation.time_split, preparation.hash_split])
def test_split_sizes_are_reported(spark, odd, config, out, job):
    split_counts = Counter(
        f"{row.side}_rows" for row in job(spark, odd, config).collect()
    )
    assert read_json(out / job.__name__ / "report.json") == split_counts


def test_split_report_describes_all_three_splits(spark, odd, config, out):
    preparation.preprocess_ratings(spark, odd, config)
    expected_sql = f"""
    WITH {ACTIVE_USER_RATINGS}, sided AS (
        SELECT 'random' AS method, * FROM '{out}/preprocess_ratings/split.parquet/*.parquet'
        UNION ALL SELECT 'time', * FROM ({get_job_sql("time_split").replace("ratings", "active")})
        UNION ALL SELECT 'hash', * FROM ({get_job_sql("hash_split").replace("ratings", "active")})
    )
    SELECT method, side, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
        count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
        min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
        count(*) FILTER (NOT known) AS n_cold
    FROM (
        SELECT *, bool_or(side = 'train') OVER (PARTITION BY method, user_id)
            AND bool_or(side = 'train') OVER (PARTITION BY method, movie_id) AS known
        FROM sided
    ) GROUP BY method, side"""
    assert_results_equal(
        preparation.split_report(spark, odd), run_sql(odd, expected_sql)
    )


def test_cold_start_filter_reports_users_and_is_idempotent(spark, odd, config, out):
    filtered_df = preparation.cold_start_filter(spark, odd, config)
    assert_results_equal(
        cleaning.filter_active_users(filtered_df, 20).frame, filtered_df
    )
    (expected,) = sql_rows(
        odd,
        f"""SELECT count(DISTINCT user_id) AS users_after,
        (SELECT count(DISTINCT user_id) FROM ratings) AS users_before
        FROM ({get_job_sql("cold_start_filter")})""",
    )
    assert read_json(out / "cold_start_filter" / "report.json") == expected


def test_time_split_uses_configured_threshold(spark, odd):
    overrides = {"use_time_split": True, "time_split_threshold": "2010-06-01"}
    split_df = preparation.preprocess_ratings(
        spark, odd, DEFAULTS.override(preprocessing=overrides)
    )
    assert all(
        (row.side == "train") == (row.rated_at < 1_275_350_400)
        for row in split_df.collect()
    )


def test_k_core_iteratively_prunes_long_chain(spark):
    core_edges = [(user, movie) for user in (-1, -2) for movie in (0, -1)]
    chain_edges = [(user, movie) for user in range(8) for movie in (user, user + 1)]
    edges_df = spark.createDataFrame(
        core_edges + chain_edges * 2, "user_id long, movie_id long"
    )
    assert sorted(cleaning.compute_k_core(edges_df, 2, 2).collect()) == sorted(
        (*edge, 2, 2) for edge in core_edges
    )
