"""Command-line interface: ``starmill JOB --base LOCATION [--config FILE]``."""

from __future__ import annotations

import argparse
import logging
import posixpath
from collections.abc import Sequence

import yaml
from pyspark.sql import SparkSession

from starmill.config import DEFAULTS, Config, load_config
from starmill.jobs import JOBS, get_job_summary
from starmill.session import build_session
from starmill.sources.files import join_path
from starmill.workspace import write_table

log = logging.getLogger(__name__)


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {get_job_summary(job)}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="starmill",
        description="Run one job on the rating tables under a base location.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--config", help="a YAML configuration; see configs/default.yaml"
    )
    parser.add_argument("--base", help="folder or URI of the tables (paths.base)")
    parser.add_argument(
        "--output", help="where results go (paths.output_dir; else BASE/results)"
    )
    parser.add_argument(
        "--baselines", action="store_true", help="also train the baseline models"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="SECTION.NAME=VALUE",
        help="change a setting",
    )
    parser.add_argument(
        "--show", type=int, default=10, metavar="N", help="result rows to print"
    )
    return parser


def _resolve_config(args: argparse.Namespace) -> Config:
    config = load_config(args.config) if args.config else DEFAULTS
    for assignment in args.set:
        setting, _, value = assignment.partition("=")
        section, _, name = setting.partition(".")
        config = config.override(**{section: {name: yaml.safe_load(value)}})
    if args.baselines:
        config = config.override(baselines={"enabled": True})
    base = args.base or config.paths.base
    if not base:
        raise ValueError("give --base, or paths.base in the configuration")
    output_dir = args.output or config.paths.output_dir or join_path(base, "results")
    if posixpath.normpath(base) == posixpath.normpath(join_path(output_dir, args.job)):
        raise ValueError(f"{args.job} would replace its own input in {base}")
    return config.override(paths={"base": base, "output_dir": output_dir})


def _run_job(name: str, config: Config, show_rows: int) -> None:
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(config.spark)
    try:
        result_df = JOBS[name](spark, config.paths.base, config)
        table = write_table(
            result_df, join_path(config.paths.output_dir, name, "result.parquet")
        )
        log.info("%s returned %d rows", name, table.n_rows)
        if show_rows:
            table.frame.show(show_rows, truncate=60)
    finally:
        if owns_session:
            spark.stop()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and write its result as Parquet. Return exit code 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        config = _resolve_config(args)
    except (OSError, TypeError, ValueError, yaml.YAMLError) as exc:
        log.error("cannot configure the run: %s", exc)
        return 1
    try:
        _run_job(args.job, config, args.show)
    except Exception:
        log.exception("%s failed", args.job)
        return 1
    return 0
