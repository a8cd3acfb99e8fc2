"""Tests for execution at scale: skew handling, predicate pushdown and size limits."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmill import workspace
from starmill.config import DEFAULTS, Als
from starmill.jobs import JOBS
from starmill.models import alternating, genres
from starmill.models.factors import FactorModel
from starmill.operators.joins import Lookup
from starmill.operators.ranking import with_row_index
from starmill.plans.inputs import Inputs
from tests.support import assert_results_equal, run_sql, get_job_sql


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so tests can inspect partition sizes."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(frame) -> str:
        frame.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def written(monkeypatch):
    """Record the column names of each scratch table written during the test."""
    written_columns = []
    original_write = workspace.write_table

    def write_spy(frame, *args, **kwargs):
        written_columns.append(frame.columns)
        return original_write(frame, *args, **kwargs)

    monkeypatch.setattr(workspace, "write_table", write_spy)
    return written_columns


@pytest.fixture
def dealt(spark, monkeypatch):
    """Record the result of each ``repartition`` call on a DataFrame with a ``user_id`` column."""
    repartitioned_dfs = []
    df_class = type(spark.range(0))
    original_repartition = df_class.repartition

    def repartition_spy(frame, *args):
        result = original_repartition(frame, *args)
        if "user_id" in frame.columns:
            repartitioned_dfs.append(result)
        return result

    monkeypatch.setattr(df_class, "repartition", repartition_spy)
    return repartitioned_dfs


def make_rating_grid(spark, n_users: int):
    """Build ratings where each user rates 10 consecutive movies out of 40."""
    return spark.range(10 * n_users).selectExpr(
        "id div 10 user_id",
        "(id div 10 + id % 10) % 40 movie_id",
        "float(1 + pmod(hash(id), 5)) rating",
        "id rated_at",
    )


def largest_partition(frame) -> int:
    return max(
        size for _, size in frame.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_join_spreads_duplicate_rows_across_partitions(
    spark, set_limits, uncoalesced, hot_key
):
    set_limits(broadcast_bytes=0, task_rows=500)
    skewed_df = spark.range(0, 60_000, 1, 32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup = Lookup.of(
        spark.range(60_000).selectExpr("id AS key", "id * 2 AS value"), "key"
    )
    joined_df = lookup.join(skewed_df, "left")
    assert joined_df.where("value <=> key * 2").count() == joined_df.count() == 60_000
    assert largest_partition(joined_df) < 15_000


def test_lookup_is_broadcast_only_within_size_limit(spark, set_limits, plan_of):
    keys_df = spark.range(10).toDF("key")
    small_lookup = Lookup.of(keys_df.withColumn("text", F.lit("x")), "key")
    large_lookup = Lookup.of(
        keys_df.withColumn("text", F.repeat(F.lit("x"), 1000)), "key"
    )
    set_limits(broadcast_bytes=5000)
    assert "BroadcastHashJoin" in plan_of(small_lookup.join(keys_df))
    assert "Broadcast" not in plan_of(large_lookup.join(keys_df))


def test_precomputed_counts_mitigate_skew_without_sampling(
    spark, set_limits, uncoalesced, written
):
    set_limits(task_rows=500)
    skewed_df = spark.range(0, 60_000, 1, 32).selectExpr("if(id % 2 = 0, 7, id) AS key")
    joined_df = Lookup.counted(
        skewed_df.groupBy("key").count(), "key", size="count"
    ).shuffle_join(skewed_df)
    assert joined_df.count() == 60_000 and largest_partition(joined_df) < 15_000
    assert written == [["key", "count"]]


@pytest.mark.parametrize("job", ["naive_baseline", "relevant_sets"])
def test_large_user_lookup_avoids_sampling_and_materializing_ratings(
    spark, small, set_limits, written, plan_of, job
):
    set_limits(broadcast_bytes=0, task_rows=100)
    result = JOBS[job](spark, small)
    assert written == [["user_id", "active", "n_rows"]]
    pushed_filters = (
        line
        for line in plan_of(result).splitlines()
        if line.startswith("PushedFilters")
    )
    assert any(
        "GreaterThanOrEqual(rated_at,1514764800)" in line for line in pushed_filters
    )
    assert_results_equal(result, run_sql(small, get_job_sql(job)))


def test_row_indexing_is_distributed_across_partitions(spark, uncoalesced):
    df = spark.range(3000).selectExpr("id", "if(id < 1000, 'b', 'a') AS label")
    indexed_df = with_row_index(df, [F.desc("id")], "position", within="label")
    assert largest_partition(indexed_df) < 1500
    assert all(
        n == (999 if label == "b" else 2999) - i for i, label, n in indexed_df.collect()
    )


def test_time_split_and_rating_range_filters_are_pushed_down(spark, small, plan_of):
    plan = plan_of(Inputs(spark, small).valid_by_time.train)
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert (
        "LessThan(rated_at,1514764800)" in pushed_filters
        and "LessThanOrEqual(rating,5.0)" in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    [
        "dataset_stats",
        "factor_similar_movies",
        "popularity_recommendations",
        "unseen_recommendations",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, odd, plan_of, job):
    plan = plan_of(JOBS[job](spark, odd))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_seen_movies_are_aggregated_in_bounded_partitions(
    spark, set_limits, dealt, broadcast_bytes
):
    set_limits(task_rows=2000, broadcast_bytes=broadcast_bytes)
    vectors = spark.range(-40, 800).selectExpr(
        "if(id < 0, 'movie', 'user') side",
        "if(id < 0, id + 40, id) id",
        "array(1F) features",
    )
    recommendations = (
        FactorModel.of(vectors)
        .recommend(1, seen=make_rating_grid(spark, 801))
        .collect()
    )
    first_unseen = {
        u: next(m for m in range(40) if (m - u) % 40 >= 10) for u in range(800)
    }
    assert {
        user: top_movie.movie_id for user, (top_movie,) in recommendations
    } == first_unseen
    assert dealt and max(map(largest_partition, dealt)) < 900


def test_recommender_comparison_materializes_packed_ratings_once(spark, odd, written):
    JOBS["recommender_comparison"](spark, odd, DEFAULTS.override(als={"max_iter": 1}))
    assert written.count(["block", "shard", "user_id", "slot", "rating", "tier"]) == 1
    assert (
        written.count(["user_id", "movie_id", "rating"])
        == written.count(["histories"])
        == 1
    )


def test_genre_preferences_are_aggregated_in_bounded_partitions(
    spark, set_limits, dealt
):
    set_limits(task_rows=2000)
    movies = spark.range(41).selectExpr(
        "id movie_id", "'' title", "concat('g', id % 2) genres"
    )
    test_df = spark.range(801).selectExpr("id user_id", "40L movie_id")
    predictions = genres.predict_new_movies(
        make_rating_grid(spark, 801), test_df, movies
    )
    assert predictions.where("basis = 'genre'").count() == 801
    assert dealt and max(map(largest_partition, dealt)) < 900


def make_wide_catalog_ratings(spark, featured: bool = False):
    """Build 1,200 ratings for 120 users and 200 movies; ``featured`` adds a movie all users rate."""
    movie_id_expr = "if(id % 10 = 0, -1, id * 7 % 200)" if featured else "id * 7 % 200"
    return spark.range(1200).selectExpr(
        "id div 10 AS user_id",
        f"{movie_id_expr} AS movie_id",
        "float(1 + id * id % 11 / 3) AS rating",
    )


@pytest.mark.parametrize("featured", [False, True])
def test_high_rank_als_shuffles_moments_only_for_hot_movies(
    spark, set_limits, monkeypatch, featured
):
    def fit_features():
        trainer = alternating.AlsTrainer(make_wide_catalog_ratings(spark, featured))
        vectors = trainer.fit(
            Als(rank=50, max_iter=2, nonnegative=False), seed=42
        ).collect()
        return [value for vector in sorted(vectors) for value in vector.features]

    expected = fit_features()
    solve_calls = []
    original_solve = alternating.solve

    def solve_spy(*args):
        solve_calls.append(args)
        return original_solve(*args)

    monkeypatch.setattr(alternating, "solve", solve_spy)
    set_limits(task_rows=400)
    assert fit_features() == pytest.approx(expected, abs=1e-5)
    assert len(solve_calls) == (2 if featured else 0)


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def find_leaked_shuffle_files(spark, existing_files: set[Path]) -> set[Path]:
    """Return new shuffle files that remain after waiting up to 10 seconds for Spark's cleanup."""
    deadline = time.monotonic() + 10
    while (
        leaked_files := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return leaked_files


def test_als_iterations_do_not_leak_shuffle_files(spark, set_limits):
    set_limits(task_rows=400)
    trainer = alternating.AlsTrainer(make_wide_catalog_ratings(spark, featured=True))
    problem = alternating.build_problem(DEFAULTS.als)
    movie_factors = trainer.next_movies(
        trainer.random_start(problem.rank, seed=42), problem
    )
    existing_files = list_shuffle_files(spark)
    trainer.next_movies(movie_factors, problem)
    assert not find_leaked_shuffle_files(spark, existing_files)


def test_shuffle_cleanup_preserves_files_of_other_queries(spark):
    ratings = make_wide_catalog_ratings(spark)
    other_df, target_df = (
        ratings.groupBy(key).count() for key in ("user_id", "movie_id")
    )
    initial_files = list_shuffle_files(spark)
    other_df.collect()
    existing_files = list_shuffle_files(spark)
    assert (
        workspace.collect_and_free_shuffles(target_df)["count"].to_pylist() == [6] * 200
    )
    assert not find_leaked_shuffle_files(spark, existing_files)
    assert (
        existing_files - initial_files
        and existing_files - initial_files <= list_shuffle_files(spark)
    )
