"""Small-file I/O via the Hadoop FileSystem API, so local paths and object stores behave alike."""

from __future__ import annotations

import json
import posixpath
from typing import Any

from pyspark.sql import SparkSession


def join_path(base: str, *names: str) -> str:
    """Join names onto a directory or URI. A fully qualified name replaces the preceding path."""
    path = str(base)
    for name in filter(None, names):
        if "://" in name or name.startswith("file:"):
            path = name
        else:
            path = posixpath.join(path, name.lstrip("/") if "://" in path else name)
    return path


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(
            bytearray(json.dumps(document, indent=indent, default=str) + "\n", "utf-8")
        )
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
