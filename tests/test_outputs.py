"""Test the artifacts that jobs write in addition to their returned results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starmill.config import DEFAULTS
from starmill.models import factors
from starmill.models.factors import FactorModel
from starmill.plans import evaluation, profiling, serving
from starmill.sources.outputs import Outputs
from tests.support import assert_results_equal, json_lines, read_json, write_tables


def test_recommendations_are_written_as_parquet_and_jsonl_and_overwritten_on_rerun(
    spark, small, odd, config, out
):
    serving.saved_model_recommendations(spark, small, config)
    recommendations = serving.saved_model_recommendations(spark, odd, config).toArrow()
    output_dir = out / "saved_model_recommendations"
    assert_results_equal(
        spark.read.parquet(str(output_dir / "recommendations.parquet")), recommendations
    )
    records = sorted(
        json_lines(output_dir / "recommendations.jsonl"),
        key=lambda record: record["user_id"],
    )
    assert records == recommendations.sort_by("user_id").to_pylist()


def test_model_without_movie_factors_returns_empty_recommendations(spark, tmp_path):
    base = write_tables(
        tmp_path, user_factors=[(1, [1.0] * 10)], ratings=[(1, 2, 5.0, 2 * 10**9)]
    )
    assert serving.saved_model_recommendations(spark, base).collect() == [(1, [])]
    assert evaluation.user_ranking_metrics(spark, base).collect() == [
        (1, 1, 0, 0, 0, 0, 5, 0)
    ]


def test_save_overwrites_existing_model(spark, small, odd, tmp_path):
    for base in (small, odd):
        model = FactorModel.load(spark, base)
        model.save(str(tmp_path))
    assert_results_equal(FactorModel.load(spark, str(tmp_path)).vectors, model.vectors)


def test_interrupted_save_preserves_previous_model(
    spark, small, odd, tmp_path, monkeypatch
):
    def fail_after_writing_users(_, write_users, write_movies):
        write_users()
        raise RuntimeError("stopped")

    old_model = FactorModel.load(spark, odd)
    new_model = FactorModel.load(spark, small)
    model_dir = str(tmp_path)
    for model in (new_model, old_model):
        model.save(model_dir)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(factors, "concurrently", fail_after_writing_users)
        new_model.save(model_dir)
    assert_results_equal(FactorModel.load(spark, model_dir).vectors, old_model.vectors)
    new_model.save(model_dir)
    assert_results_equal(FactorModel.load(spark, model_dir).vectors, new_model.vectors)


def test_cluster_job_requires_output_or_checkpoint_dir(config):
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    assert Outputs(mock_spark, config, "job").folder.startswith(config.paths.output_dir)
    with pytest.raises(ValueError, match="paths.output_dir"):
        Outputs(mock_spark, DEFAULTS, "job")
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs://store/shared"
    assert Outputs(mock_spark, config, "job").folder.startswith(config.paths.output_dir)
    assert Outputs(mock_spark, DEFAULTS, "job").folder.startswith(
        "hdfs://store/shared/starmill-job-"
    )


def test_model_with_mismatched_ranks_is_rejected(spark, tmp_path):
    base = write_tables(
        tmp_path, user_factors=[(1, [1.0])], movie_factors=[(1, [1.0, 2.0])]
    )
    with pytest.raises(ValueError, match="1 to 2 features"):
        FactorModel.load(spark, base)


def test_evaluation_writes_metrics(spark, odd, config, out):
    (row,) = evaluation.saved_model_evaluation(spark, odd, config).collect()
    assert read_json(out / "saved_model_evaluation" / "metrics.json") == row.asDict()


def test_ratings_with_movies_reports_matched_row_count(spark, odd, config, out):
    matched_rows = profiling.ratings_with_movies(spark, odd, config).collect()
    assert read_json(out / "ratings_with_movies" / "report.json") == {
        "rows_kept": len(matched_rows)
    }
