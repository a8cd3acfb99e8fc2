import threading
from dataclasses import asdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import yaml

from starmill import cli
from starmill.concurrency import concurrently
from starmill.config import DEFAULTS, load_config
from starmill.jobs import JOBS
from tests.support import write_tables

ROOT = Path(__file__).parent.parent


def test_example_config_lists_all_defaults():
    path = ROOT / "configs" / "default.yaml"
    assert load_config(path) == DEFAULTS
    raw_config = yaml.safe_load(path.read_text())
    assert all(
        set(raw_config[name]) == set(section)
        for name, section in asdict(DEFAULTS).items()
    )


def test_default_model_settings():
    als = DEFAULTS.als
    assert (als.rank, als.max_iter, als.reg_param, als.cold_start_strategy) == (
        10,
        10,
        0.1,
        "drop",
    )
    assert als.nonnegative and DEFAULTS.seed == 42
    assert DEFAULTS.preprocessing.cutoff == 1_514_764_800


@pytest.mark.parametrize(
    "text",
    [
        "als: {rnak: 3}",
        "alss: {rank: 3}",
        "als: {rank: 0}",
        "als: {rank: ten}",
        "als: {reg_param: light}",
        "als: 3",
        "als_tuning: {rank: 10}",
        "preprocessing: {use_time_split: 'false'}",
        "als: {cold_start_strategy: keep}",
        "preprocessing: {train_split: 1.5}",
        "preprocessing: {time_split_threshold: soon}",
        "- a list",
    ],
)
def test_invalid_config_is_rejected(tmp_path, text):
    (tmp_path / "wrong.yaml").write_text(text)
    with pytest.raises(ValueError):
        load_config(tmp_path / "wrong.yaml")


def test_config_accepts_alternate_yaml_number_and_date_formats(tmp_path):
    (tmp_path / "run.yaml").write_text(
        "als_tuning: {reg_param: [1e-2, 1]}\npreprocessing: {time_split_threshold: 1970-01-02}\n"
    )
    config = load_config(tmp_path / "run.yaml")
    assert (
        config.als_tuning.reg_param == (0.01, 1.0)
        and config.preprocessing.cutoff == 86_400
    )


def test_job_writes_result_under_base_path_by_default(spark, tmp_path):
    write_tables(tmp_path, ratings=[(1, 1, 3.0, 1), (1, 2, 3.0, 1), (2, 1, 3.0, 1)])
    override = "preprocessing.min_user_ratings=2"
    assert (
        cli.main(["cold_start_filter", "--base", tmp_path.as_uri(), "--set", override])
        == 0
    )
    result = pq.read_table(
        tmp_path / "results" / "cold_start_filter" / "result.parquet"
    )
    assert result["user_id"].to_pylist() == [1, 1]


def test_job_does_not_overwrite_its_input(tmp_path):
    base = write_tables(tmp_path / "validate_ratings", ratings=[(1, 1, 3.0, 1)])
    assert (
        cli.main(["validate_ratings", "--base", f"{base}/", "--output", str(tmp_path)])
        == 1
    )
    assert pq.read_table(Path(base, "ratings.parquet")).num_rows == 1


def test_help_and_readme_list_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (ROOT / "README.md").read_text()
    assert [
        job for job in JOBS if job not in help_text or f"`{job}`" not in readme
    ] == []


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)
    steps = (lambda name=name: barrier.wait() in (0, 1) and name for name in "ab")
    assert concurrently(spark, *steps) == ["a", "b"]
