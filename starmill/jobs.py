"""Registry of jobs by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmill.config import Config
from starmill.plans import (
    baselines,
    evaluation,
    ingestion,
    neighbors,
    preparation,
    profiling,
    runs,
    serving,
    training,
    tuning,
)
from starmill.streaming import arrivals, learning, scoring, statistics

Job = Callable[[SparkSession, str, Config], DataFrame]

_BATCH_MODULES = (
    runs,
    tuning,
    ingestion,
    profiling,
    preparation,
    baselines,
    neighbors,
    training,
)
_SAVED_MODEL_MODULES = (serving, evaluation)
_STREAMING_MODULES = (arrivals, statistics, scoring, learning)

JOBS: dict[str, Job] = {
    name: function
    for module in (*_BATCH_MODULES, *_SAVED_MODEL_MODULES, *_STREAMING_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "base", "config"]
}


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
