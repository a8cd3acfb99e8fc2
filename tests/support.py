"""Helpers for building small test tables and comparing results against reference SQL."""

from __future__ import annotations

import importlib
import importlib.util
import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmill.jobs import JOBS
from starmill.limits import CONF_PREFIX

_PAIR = [("user_id", pa.int64()), ("movie_id", pa.int64())]
_RATING = [*_PAIR, ("rating", pa.float32()), ("rated_at", pa.int64())]
_LINE = [("line_id", pa.int64()), ("file_name", pa.string()), ("raw_line", pa.string())]
_FEATURES = ("features", pa.list_(pa.float32()))

SCHEMAS = {
    "ratings": _RATING,
    "movies": [_PAIR[1], ("title", pa.string()), ("genres", pa.string())],
    "movie_tags": [*_PAIR, ("tag", pa.string()), ("tagged_at", pa.int64())],
    "rating_feed": [
        ("event_id", pa.int64()),
        *_RATING,
        ("received_at", pa.timestamp("us", "UTC")),
    ],
    "rating_lines": _LINE,
    "movie_lines": _LINE,
    "tag_lines": _LINE,
    "user_factors": [_PAIR[0], _FEATURES],
    "movie_factors": [_PAIR[1], _FEATURES],
}

TIGHT_LIMITS = {
    "broadcast_bytes": 0,
    "task_rows": 100,
    "tile_blocks": 2,
    "tile_movies": 30,
    "search_vectors": 25,
}


@contextmanager
def limits(spark: SparkSession, **lowered: int) -> Iterator[None]:
    """Temporarily lower size limits so small inputs exercise the large-table code paths."""
    for name, value in lowered.items():
        spark.conf.set(CONF_PREFIX + name, value)
    try:
        yield
    finally:
        for name in lowered:
            spark.conf.unset(CONF_PREFIX + name)


def as_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables as Parquet, leaving unspecified ones empty, and return the base path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(as_table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def get_job_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def run_sql(base: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            path = Path(base, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sql_rows(base: str, sql: str) -> list[dict]:
    return run_sql(base, sql).to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return sorted row tuples, comparing double columns last so rounding rarely affects order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_columns = sorted(
        range(table.num_columns), key=lambda i: "double" in str(table[i].type)
    )
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(records, key=lambda row: [_sort_key(row[i]) for i in sort_columns])


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    return (1, str(value) if isinstance(value, list) else value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _values_match(list(found.items()), list(wanted.items()))
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    if pa.types.is_struct(data_type):
        return str([(field.name, _type_name(field.type)) for field in data_type])
    return str(data_type)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _type_name(pa.struct(actual_table.schema)) == _type_name(
        pa.struct(expected_table.schema)
    )
    assert actual_table.num_rows == expected_table.num_rows
    for row, expected_row in zip(rows(actual_table), rows(expected_table), strict=True):
        assert row == expected_row or _values_match(
            row, expected_row
        ), f"{row} is not {expected_row}"


def read_json(path: Path) -> dict:
    return json.loads(path.read_text(encoding="utf-8"))


def json_lines(folder: Path) -> list[dict]:
    texts = (part.read_text(encoding="utf-8") for part in folder.glob("*.json"))
    return [json.loads(line) for text in texts for line in text.splitlines()]
