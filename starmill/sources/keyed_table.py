"""A versioned Parquet table that supports upserts."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from functools import cache, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starmill.figures import create_metrics_df
from starmill.limits import Limits
from starmill.operators.joins import Lookup
from starmill.sources import files

_COMMIT_MARKER = "_COMMITTED"
# Commit types: one version's delta, all deltas since the last snapshot, or a full snapshot.
_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"


class KeyedTable:
    """A merge-on-read table with one row per key, where each version stores only changed rows.

    A version's directory becomes visible once its commit marker exists, so readers never see
    partial writes. Upserting an already committed version is a no-op, which makes micro-batch
    replays idempotent. Reads merge at most ``max_folders`` directories. Concurrent writers are
    not supported.

    The first version and all compacted directories are sorted by the first ``LongType`` key. Their
    commit markers record each file's min/max key, which lets key lookups skip files.

    With ``keep_history``, any version can be read using ``before``. Otherwise, directories written
    by this instance are deleted once neither reads nor a replay of the latest version need them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        max_folders: int = 16,
        keep_history: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.max_folders = max_folders
        self.keep_history = keep_history
        self._sort_key = next(
            (k for k in keys if self.schema[k].dataType == LongType()), None
        )
        self._written: set[str] = set()

    def next_version(self) -> int:
        return max((version for version, _, _ in self._commits()), default=-1) + 1

    def read(
        self, before: int | None = None, matching: Lookup | None = None
    ) -> DataFrame:
        """Read the latest state of the table, or its state prior to version ``before``.

        If ``matching`` is given, files are pruned and rows are filtered to its keys.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return matching.join(df, "semi") if matching else df

        if not (live_dirs := self._live(before)):
            return create_metrics_df(self.spark, self.schema)
        get_lookup_keys = cache(lambda: self._sorted_keys(matching))
        base_df, *delta_dfs = (
            self._rows(*self._files(d, get_lookup_keys)) for d in live_dirs
        )
        df = filter_by_keys(base_df)
        if delta_dfs:
            updates_df = filter_by_keys(self._newest(delta_dfs))
            df = df.join(updates_df.select(self.keys), self.keys, "anti").unionByName(
                updates_df
            )
        return df.select(self.schema.names)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as a version, unless it is already committed. Keys must be unique."""
        if version < self.next_version():
            return
        self._commit(version, _CHANGES, df, in_order=version == 0)
        base_dir, *delta_dirs = self._live()
        if len(delta_dirs) >= self.max_folders:
            # Rewrite the full table only once the deltas have at least as many rows as the base.
            if self._rows(*delta_dirs).count() < self._rows(base_dir).count():
                self._commit(
                    version, _MERGED, self._newest(list(map(self._rows, delta_dirs)))
                )
            else:
                self._commit(version, _SNAPSHOT, self.read())
        if not self.keep_history:
            self._expire(version)

    def accumulate(
        self, version: int, increments_df: DataFrame, *agg_exprs: Column
    ) -> None:
        """Aggregate each key's increments with its stored row using ``agg_exprs``, then upsert."""
        if self._live(version):
            staged = Lookup.staged(increments_df)
            existing_df = self.read(version, staged.distinct(*self.keys))
            increments_df = existing_df.unionByName(staged.frame)
        self.upsert(version, increments_df.groupBy(self.keys).agg(*agg_exprs))

    def _commit(
        self, version: int, commit_type: str, df: DataFrame, in_order: bool = True
    ) -> None:
        dir_name = f"{version:012d}.{commit_type}"
        sort_key = self._sort_key
        key_ranges = []
        commit_dir = files.join_path(self.path, dir_name)
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if in_order and sort_key:
            sorted_df = typed_df.orderBy(
                sort_key, *(key for key in self.keys if key != sort_key)
            )
            writer = sorted_df.write.option(
                "maxRecordsPerFile", Limits.of(self.spark).task_rows
            )
            writer.parquet(commit_dir, mode="overwrite")
            by_file = self._rows(commit_dir).groupBy(F.col("_metadata.file_name"))
            key_ranges = by_file.agg(F.min(sort_key), F.max(sort_key)).collect()
        else:
            typed_df.write.parquet(commit_dir, mode="overwrite")
        marker = {"version": version, "ranges": key_ranges}
        # Publish the marker with an atomic rename, because readers rely on its contents.
        files.write_json(
            self.spark, temp_path := files.join_path(commit_dir, "_DRAFT"), marker
        )
        fs, marker_path = files.resolve_hadoop_path(
            self.spark, files.join_path(commit_dir, _COMMIT_MARKER)
        )
        if not fs.rename(
            files.resolve_hadoop_path(self.spark, temp_path)[1], marker_path
        ):
            raise OSError(f"could not commit {commit_dir}")
        self._written.add(dir_name)

    def _expire(self, version: int) -> None:
        retained_dirs = set(map(posixpath.basename, self._live(version) + self._live()))
        for dir_name in sorted(self._written - retained_dirs):
            for path in (files.join_path(dir_name, _COMMIT_MARKER), dir_name):
                fs, hadoop_path = files.resolve_hadoop_path(
                    self.spark, files.join_path(self.path, path)
                )
                fs.delete(hadoop_path, True)
        self._written &= retained_dirs

    def _sorted_keys(self, matching: Lookup | None) -> np.ndarray | None:
        """Return the lookup's sorted, distinct sort key values if small enough to broadcast."""
        if not (matching and matching.is_small and self._sort_key in matching.keys):
            return None
        return np.unique(matching.frame.select(self._sort_key).dropna().toArrow()[0])

    def _files(
        self, commit_dir: str, get_lookup_keys: Callable[[], np.ndarray | None]
    ) -> list[str]:
        """Return the files whose key range covers a lookup key, or the directory if not pruning."""
        key_ranges = files.read_json(
            self.spark, files.join_path(commit_dir, _COMMIT_MARKER)
        ).get("ranges", [])
        if len(key_ranges) < 2 or (keys := get_lookup_keys()) is None:
            return [commit_dir]
        return [
            files.join_path(commit_dir, file_name)
            for file_name, min_key, max_key in key_ranges
            if keys.searchsorted(min_key) < keys.searchsorted(max_key, "right")
        ]

    def _commits(self) -> list[tuple[int, str, str]]:
        markers = files.glob_paths(
            self.spark, files.join_path(self.path, "*", _COMMIT_MARKER)
        )
        dirs = [posixpath.dirname(marker) for marker in markers]
        parts = [posixpath.basename(d).split(".") for d in dirs]
        return [
            (int(v), commit_type, d)
            for (v, commit_type), d in zip(parts, dirs, strict=True)
        ]

    def _live(self, before: int | None = None) -> list[str]:
        """Return the commit directories that make up the table, oldest first."""
        live_dirs: list[str] = []
        for version, commit_type, commit_dir in self._commits():
            if before is None or version < before:
                retained = {_CHANGES: live_dirs, _MERGED: live_dirs[:1], _SNAPSHOT: []}[
                    commit_type
                ]
                live_dirs = [*retained, commit_dir]
        return live_dirs

    def _rows(self, *paths: str) -> DataFrame:
        if not paths:
            return create_metrics_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _newest(self, delta_dfs: list[DataFrame]) -> DataFrame:
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        indexed_dfs = (
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(delta_dfs)
        )
        latest = F.max_by(F.struct(*self.schema.names), "_layer").alias("row")
        return (
            reduce(DataFrame.union, indexed_dfs)
            .groupBy(self.keys)
            .agg(latest)
            .select("row.*")
        )
