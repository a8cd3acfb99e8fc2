"""Readers for the input tables under a base path, stored as Parquet or as CSV with a header."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.config import DEFAULTS, Config
from starmill.operators.joins import Lookup
from starmill.operators.parsing import parse_table
from starmill.operators.ranking import with_row_index
from starmill.sources import files, schemas
from starmill.sources.schemas import TableSchema

# RFC 4180 escapes a quote by doubling it, whereas Spark expects a backslash by default.
CSV_OPTIONS = {"header": "true", "escape": '"'}


def is_csv(path: str) -> bool:
    return ".csv" in posixpath.basename(path.rstrip("/")).lower()


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header and infer its schema, which takes an extra pass over the data."""
    return spark.read.options(**CSV_OPTIONS).csv(path, inferSchema=True)


class Dataset:
    """Reads each table with its declared column names and types, regardless of storage format.

    CSV is parsed strictly: malformed ratings or tags lines become all-null rows, which are
    invalid, and malformed catalog lines are dropped.
    """

    def __init__(
        self, spark: SparkSession, base: str, config: Config = DEFAULTS
    ) -> None:
        self.spark = spark
        self.base = str(base)
        self.config = config

    def ratings(self) -> DataFrame:
        als = self.config.als
        column_map = {
            "user_id": als.user_col,
            "movie_id": als.item_col,
            "rating": als.rating_col,
        }
        return self._table(self.config.paths.ratings, schemas.RATINGS, column_map)

    def movies(self) -> DataFrame:
        return self._catalog_rows().where(F.isnotnull("movie_id"))

    def _catalog_rows(self) -> DataFrame:
        column_map = {"movie_id": self.config.als.item_col}
        return self._table(self.config.paths.movies, schemas.MOVIES, column_map)

    def tags(self) -> DataFrame:
        column_map = {
            "user_id": self.config.als.user_col,
            "movie_id": self.config.als.item_col,
        }
        return self._table(self.config.paths.tags, schemas.TAGS, column_map)

    def feed(self) -> DataFrame:
        return self.spark.read.schema(schemas.FEED).parquet(
            self.path(self.config.paths.feed)
        )

    def feed_stream(self) -> DataFrame:
        return self._stream(self.path(self.config.paths.feed), "parquet", schemas.FEED)

    def model_folder(self) -> str:
        return files.join_path(self.base, self.config.paths.model)

    def lines(self, name: str) -> DataFrame:
        """Read raw source lines from a Parquet table of lines or directly from CSV files."""
        path = self.path(name)
        if is_csv(path):
            raw_df = self.spark.read.text(path)
            lines = _add_line_ids(raw_df)
        else:
            raw_df = lines = self.spark.read.schema(schemas.LINES).parquet(path)
        # Parsing costs far more than reading, and a compressed file is a single input split.
        cores = self.spark.sparkContext.defaultParallelism
        needs_repartition = raw_df.rdd.getNumPartitions() <= cores // 2
        return lines.repartition(cores, "line_id") if needs_repartition else lines

    def line_stream(self, name: str) -> DataFrame:
        """Stream ``file_name`` and ``raw_line`` from source files as they arrive."""
        path = self.path(name)
        if not is_csv(path):
            return self._stream(path, "parquet", schemas.LINES).drop("line_id")
        text_df = self._stream(path, "text", "value string")
        return text_df.select(
            F.col("_metadata.file_name"), F.col("value").alias("raw_line")
        )

    def path(self, name: str) -> str:
        """Resolve a table name to its path. The ``.parquet`` or ``.csv`` extension is optional."""
        path = files.join_path(self.base, name)
        for candidate in (f"{path}.parquet", path, f"{path}.csv"):
            if files.exists(self.spark, candidate):
                return candidate
        raise FileNotFoundError(f"no table '{name}' under {self.base}")

    def _table(
        self, name: str, table_schema: TableSchema, column_map: dict[str, str]
    ) -> DataFrame:
        """Read a table, resolving each column by its configured, declared or CSV header name."""
        path = self.path(name)
        is_csv_input = is_csv(path)
        reader = self.spark.read
        raw_df = (
            reader.options(**CSV_OPTIONS).csv(path)
            if is_csv_input
            else reader.parquet(path)
        )
        resolved = {}
        for field, header in zip(table_schema.schema, table_schema.header, strict=True):
            candidates = (column_map.get(field.name), field.name, header)
            source = next((name for name in candidates if name in raw_df.columns), None)
            if source is None:
                raise ValueError(
                    f"{path} has no column for '{field.name}': {raw_df.columns}"
                )
            resolved[source] = field
        if is_csv_input:
            fields = {
                raw_df.columns.index(source): field
                for source, field in resolved.items()
            }
            return parse_table(
                self.spark.read.text(path).toDF("raw_line"), raw_df.columns, fields
            )
        return raw_df.select(
            [
                _quoted_col(src).cast(field.dataType).alias(field.name)
                for src, field in resolved.items()
            ]
        )

    def _stream(
        self, path: str, file_format: str, schema: StructType | str
    ) -> DataFrame:
        reader = self.spark.readStream.format(file_format).schema(schema)
        if max_files := self.config.streaming.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if files.is_file(self.spark, path):
            # The file source only accepts directories and globs, so match a single file by glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.load(path)


def _add_line_ids(text_df: DataFrame) -> DataFrame:
    """Assign line IDs that increase monotonically within each file, without sorting the lines."""
    split = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"))
    lines = text_df.select(
        split.alias("split"),
        F.col("_metadata.file_name"),
        F.col("value").alias("raw_line"),
        F.pmod(F.monotonically_increasing_id(), F.lit(1 << 33)).alias("offset"),
    )
    splits = with_row_index(lines.select("split").distinct(), ["split"], "split_number")
    line_id = F.shiftleft("split_number", 33) + F.col("offset")
    return (
        Lookup.of(splits, "split")
        .join(lines)
        .select(line_id.alias("line_id"), "file_name", "raw_line")
    )
