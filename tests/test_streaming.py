"""Tests for streaming jobs across multiple micro-batches, mid-batch failures and restarts."""

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmill.jobs import JOBS
from starmill.plans.inputs_sql import EVENTS, VALID_RATINGS, latest
from starmill.sources.keyed_table import KeyedTable
from starmill.streaming import arrivals, learning
from tests import brute_force, odd_tables
from tests.support import (
    as_table,
    assert_results_equal,
    read_json,
    run_sql,
    get_job_sql,
    sql_rows,
)

# Maps each streaming job with exact results to the table whose upsert triggers the injected failure.
FAILURE_TABLE_BY_JOB = {
    "stream_file_ingest": "loads",
    "stream_latest_ratings": "current_ratings",
    "stream_daily_distribution": "daily_distribution",
    "stream_trending_movies": "daily_counts",
    "stream_movie_stats": "current_ratings",
    "stream_cold_start_exits": "user_progress",
    "stream_model_error": "daily_errors",
    "stream_recommendation_refresh": "rated_pairs",
}


class MicroBatchFeeder:
    """Write an edge-case table to a stream's source directory as three files, one per micro-batch."""

    def __init__(self, folder: Path, table_name: str) -> None:
        self.folder = folder
        self.table = table_name
        self.rows = odd_tables.tables()[table_name]
        folder.mkdir()

    def deliver(self, *file_indexes: int) -> None:
        for index in file_indexes:
            staging_path = self.folder / "_unfinished"
            pq.write_table(as_table(self.table, self.rows[index::3]), staging_path)
            staging_path.rename(self.folder / f"{index}.parquet")

    def configure(self, config):
        path_key = "feed" if self.table == "rating_feed" else self.table
        return config.override(
            paths={path_key: str(self.folder)}, streaming={"max_files_per_batch": 1}
        )


def run_until_injected_failure(job, table_name, *args):
    """Run a job and fail its second micro-batch after upserting ``table_name``, before the commit."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(self, version, rows):
        original_upsert(self, version, rows)
        if version == 2 and self.path.endswith(table_name):
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            JOBS[job](*args)


@pytest.mark.parametrize("job", FAILURE_TABLE_BY_JOB)
def test_restart_after_failure_processes_records_exactly_once(
    spark, odd, config, tmp_path, job
):
    source = "rating_lines" if job == "stream_file_ingest" else "rating_feed"
    feeder = MicroBatchFeeder(tmp_path / "arriving", source)
    config = feeder.configure(config)
    feeder.deliver(2, 0)
    run_until_injected_failure(job, FAILURE_TABLE_BY_JOB[job], spark, odd, config)
    feeder.deliver(1)
    assert_results_equal(JOBS[job](spark, odd, config), run_sql(odd, get_job_sql(job)))


def test_csv_ingest_appends_and_quarantines_exactly_once(spark, tmp_path, config, out):
    config = config.override(paths={"rating_lines": "*.csv"})
    # Synthetic input files, one with a malformed record.
    (tmp_path / "a.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,4.0,9\n1,2,four,9\n"
    )
    arrivals.stream_file_ingest(spark, str(tmp_path), config)
    (tmp_path / "b.csv").write_text(
        "userId,movieId,rating,timestamp\r\n3,4,2.5,7\r\n\r\n"
    )
    for _ in range(2):
        loads = sorted(
            arrivals.stream_file_ingest(spark, str(tmp_path), config).collect()
        )
        assert loads == [("a.csv", 1, 1, 1, 4.0, 9), ("b.csv", 1, 0, 2, 2.5, 7)]

    def read_output_rows(table_name):
        df = spark.read.parquet(
            str(out / "stream_file_ingest" / f"{table_name}.parquet")
        )
        return sorted(df.drop("batch").collect())

    assert read_output_rows("ratings") == [(1, 2, 4.0, 9), (3, 4, 2.5, 7)]
    assert read_output_rows("quarantine") == [("a.csv", "1,2,four,9")]


def test_late_events_are_counted_and_duplicates_are_dropped(spark, tmp_path, config):
    config = config.override(paths={"feed": "feed"})
    (tmp_path / "feed").mkdir()
    events = [
        (n, 1, 1, 3.0, n, dt.datetime(2010 + n, 1, 1, tzinfo=dt.UTC)) for n in (1, 2, 3)
    ]
    for index, batch in enumerate([events[1:], events[2:], events]):
        pq.write_table(
            as_table("rating_feed", batch), tmp_path / "feed" / f"{index}.parquet"
        )
        latest_df = arrivals.stream_latest_ratings(spark, str(tmp_path), config)
    assert latest_df.collect() == [(1, 1, 3.0, 3, 3, 3)]


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, odd, config, tmp_path
):
    feeder = MicroBatchFeeder(tmp_path / "arriving", "rating_feed")
    config = feeder.configure(config).override(
        streaming={"trigger_interval": "1 second"}
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(arrivals.stream_latest_ratings, spark, odd, config)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        feeder.deliver(0, 1, 2)
        while (
            query.isActive and sum(p.numInputRows > 0 for p in query.recentProgress) < 3
        ):
            time.sleep(0.1)
        query.stop()
    assert_results_equal(
        future.result(), run_sql(odd, get_job_sql("stream_latest_ratings"))
    )


def test_stream_preserves_session_config_and_leaves_no_active_queries(spark, odd):
    original_conf = spark.conf.getAll
    arrivals.stream_latest_ratings(spark, odd)
    assert spark.conf.getAll == original_conf and not spark.streams.active


def merged_ratings(data_dir):
    return sql_rows(
        data_dir,
        f"""WITH {VALID_RATINGS}, {EVENTS}, everything AS (FROM valid UNION ALL BY NAME FROM events),
        {latest("everything")} FROM latest""",
    )


def assert_updated_vectors_match(vectors, side, expected):
    updated_vectors = [
        vector for vector in vectors if vector.side == side and vector.version > 0
    ]
    assert updated_vectors
    for vector in updated_vectors:
        np.testing.assert_allclose(vector.features, expected[vector.id], atol=1e-5)


def test_micro_batch_runs_one_exact_als_iteration_on_affected_factors(
    spark, small, config, out
):
    vectors = learning.stream_model_refresh(spark, small, config).collect()
    ratings = merged_ratings(small)
    model = brute_force.model_from_rows(vectors)
    initial_model = {
        side: brute_force.vectors_from_rows(
            sql_rows(small, f"FROM {side}_factors"), f"{side}_id"
        )
        for side in ("user", "movie")
    }
    assert_updated_vectors_match(
        vectors, "user", brute_force.refit(ratings, "user", initial_model["movie"])
    )
    assert_updated_vectors_match(
        vectors, "movie", brute_force.refit(ratings, "movie", model["user"])
    )
    assert set(model["user"]) > set(initial_model["user"]) and set(
        model["movie"]
    ) > set(initial_model["movie"])

    scorable_ratings = [
        row
        for row in ratings
        if all(row[f"{side}_id"] in initial_model[side] for side in initial_model)
    ]
    rmse_before, rmse_after = (
        brute_force.objective_and_rmse(scorable_ratings, **m)[1]
        for m in (initial_model, model)
    )
    assert rmse_after < rmse_before
    output_dir = out / "stream_model_refresh"
    assert learning.load_published_model(spark, str(output_dir), 0).users.n_rows == len(
        initial_model["user"]
    )
    assert learning.load_published_model(spark, str(output_dir)).users.n_rows == len(
        model["user"]
    )
    (report,) = map(read_json, (output_dir / "versions").glob("[0-9]*.json"))
    assert (
        report["version"] == 1 and report["errors_before_learning"]["scored_rows"] > 0
    )


def test_movie_factors_match_reference_after_multiple_batches_and_restart(
    spark, odd, config, tmp_path
):
    feeder = MicroBatchFeeder(tmp_path / "arriving", "rating_feed")
    config = feeder.configure(config)
    feeder.deliver(0, 1, 2)
    run_until_injected_failure("stream_model_refresh", "moments", spark, odd, config)
    vectors = learning.stream_model_refresh(spark, odd, config).collect()
    assert max(vector.version for vector in vectors) == 3
    user_factors = brute_force.model_from_rows(vectors)["user"]
    assert_updated_vectors_match(
        vectors, "movie", brute_force.refit(merged_ratings(odd), "movie", user_factors)
    )
