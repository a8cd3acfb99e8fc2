"""Utilities for staging intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmill.figures import collect_metrics
from starmill.sources.files import join_path, resolve_hadoop_path

_SETTING = "spark.checkpoint.dir"
_scope: ContextVar[str | None] = ContextVar("starmill_scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class StagedFrame(NamedTuple):
    """A DataFrame backed by storage, with its row count and aggregate metrics."""

    frame: DataFrame
    n_rows: int
    measures: dict[str, Any]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the session's configured checkpoint directory, if any."""
    return spark.conf.get(_SETTING, None) or spark.sparkContext.getCheckpointDir()


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = get_configured_checkpoint_dir(spark)
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(
        resolve_checkpoint_dir(spark), f"starmill-{label}-{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application or ``scratch_scope`` exits."""
    scope_dir = _scope.get()
    scratch_dir = (
        join_path(scope_dir, uuid.uuid4().hex)
        if scope_dir
        else make_unique_path(spark, "scratch")
    )
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    if not scope_dir:
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Write data staged within the block to a new scratch directory that is deleted on exit.

    Intended for long-running loops. DataFrames staged in the block must not be read after it exits.
    """
    scratch_dir = make_unique_path(spark, "scratch")
    token = _scope.set(scratch_dir)
    try:
        yield scratch_dir
    finally:
        _scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the block. Lineage is kept, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def collect_and_free_shuffles(frame: DataFrame) -> pa.Table:
    """Collect a small, single-use DataFrame and clean up its shuffle dependencies.

    Spark otherwise keeps shuffle files until garbage collection, so they accumulate in loops.
    """
    table = frame.toArrow()
    frame.rdd.cleanShuffleDependencies()
    return table


def _aggregates(measures: dict[str, Column]) -> list[Column]:
    return [
        F.count("*").alias("_rows"),
        *(expr.alias(name) for name, expr in measures.items()),
    ]


def _stored(frame: DataFrame, figures: dict[str, Any]) -> StagedFrame:
    measures = dict(figures)
    return StagedFrame(frame, measures.pop("_rows"), measures)


def measure(frame: DataFrame, **measures: Column) -> StagedFrame:
    """Compute the row count and aggregate metrics of a DataFrame that is cheap to reread."""
    return _stored(frame, collect_metrics(frame.agg(*_aggregates(measures))))


def write_table(frame: DataFrame, path: str, **measures: Column) -> StagedFrame:
    """Write a Parquet table in overwrite mode, computing aggregate metrics in the same pass."""
    observation = Observation()
    frame.observe(observation, *_aggregates(measures)).write.mode("overwrite").parquet(
        path
    )
    return _stored(
        frame.sparkSession.read.schema(frame.schema).parquet(path), observation.get
    )


def stage(frame: DataFrame, **measures: Column) -> StagedFrame:
    """Materialize a DataFrame as a scratch table, kept until the application or scope exits."""
    scratch_dir = create_scratch_dir(frame.sparkSession)
    staged = write_table(frame, scratch_dir, **measures)
    _folders[staged.frame] = scratch_dir
    return staged


def drop_staged(*frames: DataFrame) -> None:
    """Delete the scratch tables of DataFrames returned by ``stage``, ignoring any others."""
    for frame in frames:
        if scratch_dir := _folders.pop(frame, None):
            fs, hadoop_path = resolve_hadoop_path(frame.sparkSession, scratch_dir)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def stage_lazily(
    frame: DataFrame, stage_fn: Callable[[DataFrame], StagedFrame] = stage
) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that stages the DataFrame once, on first access."""
    lock = threading.Lock()
    stage_once = cache(lambda: stage_fn(frame).frame)

    def get_staged_df() -> DataFrame:
        with lock:
            return stage_once()

    return get_staged_df
