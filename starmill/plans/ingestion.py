"""Ingestion jobs that parse source files, validate records and merge them into tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import concurrently
from starmill.config import DEFAULTS, Config
from starmill.functions.ratings import PAIR_KEYS
from starmill.operators import cleaning, merging, parsing, profiling
from starmill.operators.joins import Lookup
from starmill.operators.parsing import ACCEPTED, REJECTED, filter_by_status
from starmill.plans.inputs import Inputs
from starmill.sources import schemas
from starmill.sources.keyed_table import KeyedTable
from starmill.sources.outputs import Outputs
from starmill.workspace import cached, stage


def ingest_rating_files(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Parse raw rating files, write valid rows to a typed table and quarantine invalid lines.

    Returns one row per non-empty, non-header line, with ``line_id``, an ``accepted`` flag and the
    typed values if accepted. An invalid line does not affect other lines.
    """
    lines = Inputs(spark, base, config).lines(config.paths.rating_lines)
    return _ingest(
        lines, schemas.RATINGS, Outputs(spark, config, "ingest_rating_files")
    )


def ingest_movie_files(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Ingest catalog files as in ``ingest_rating_files``, keeping commas and quotes in titles."""
    lines = Inputs(spark, base, config).lines(config.paths.movie_lines)
    return _ingest(lines, schemas.MOVIES, Outputs(spark, config, "ingest_movie_files"))


def ingest_tag_files(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Ingest tag files as in ``ingest_rating_files``, keeping free text verbatim."""
    lines = Inputs(spark, base, config).lines(config.paths.tag_lines)
    return _ingest(lines, schemas.TAGS, Outputs(spark, config, "ingest_tag_files"))


def _ingest(
    lines: DataFrame, table_schema: schemas.TableSchema, outputs: Outputs
) -> DataFrame:
    with cached(parsing.parse_lines(lines, table_schema)) as parsed:
        valid_rows = filter_by_status(parsed, ACCEPTED).select(
            "line_id", *table_schema.schema.names
        )
        invalid_lines = filter_by_status(parsed, REJECTED).select(
            "line_id", "file_name", "raw_line"
        )
        loaded, quarantined = concurrently(
            lines.sparkSession,
            lambda: outputs.table(table_schema.name, valid_rows),
            lambda: outputs.table("quarantine", invalid_lines),
        )
    outputs.report({"rows_loaded": loaded.n_rows, "lines_rejected": quarantined.n_rows})
    accepted = loaded.frame.select(
        "line_id", F.lit(True).alias("accepted"), *table_schema.schema.names
    )
    rejected = quarantined.frame.select("line_id", F.lit(False).alias("accepted"))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def infer_file_schemas(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Infer the column types of each raw rating and catalog file from all of its lines.

    An inferred type wider than the declared type means ingestion will reject some lines.
    """
    inputs = Inputs(spark, base, config)
    ratings, movies = (
        inputs.lines(table).withColumn("source_table", F.lit(table))
        for table in (config.paths.rating_lines, config.paths.movie_lines)
    )
    return parsing.infer_column_types(
        ratings.unionByName(movies), ["source_table", "file_name"]
    )


def validate_ratings(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Write the valid ratings; quarantine and return the invalid ones with a rejection reason."""
    ratings = Inputs(spark, base, config).ratings()
    outputs = Outputs(spark, config, "validate_ratings")
    valid, rejected = concurrently(
        spark,
        lambda: outputs.table("ratings", cleaning.filter_valid_ratings(ratings)),
        lambda: outputs.table("quarantine", cleaning.get_rejected_ratings(ratings)),
    )
    outputs.report({"valid_rows": valid.n_rows, "rejected_rows": rejected.n_rows})
    return rejected.frame


def dataset_integrity_report(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count duplicate ratings and titles, orphaned rows, unrated movies and tags with no rating."""
    inputs = Inputs(spark, base, config)
    return profiling.integrity_findings(
        inputs.ratings(), inputs.movies(), inputs.tags()
    )


def latest_ratings(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return the latest rating and the number of distinct versions for each (user, movie) pair."""
    n_versions = F.count_distinct("rating", "rated_at").alias("n_versions")
    return cleaning.current_ratings(Inputs(spark, base, config).valid, n_versions)


def merge_rating_feed(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Upsert the feed into the current ratings table, ignoring stale replayed events.

    The first run initializes the table from the rating history. Returns the merged table with this
    run's ``outcome`` for each (user, movie) pair. An interrupted run leaves the table unchanged and
    is safe to retry.
    """
    inputs = Inputs(spark, base, config)
    outputs = Outputs(spark, config, "merge_rating_feed")
    table = KeyedTable(
        spark, outputs.path("current_ratings"), PAIR_KEYS, schemas.RATINGS.schema
    )
    history = cleaning.current_ratings(inputs.valid)
    updates = cleaning.current_ratings(cleaning.filter_valid_ratings(inputs.feed()))
    return _merge(table, history, updates, merging.rating_changes, outputs)


def merge_movie_catalog(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Upsert new and corrected movies into the catalog, using the last valid line for each movie.

    The first run initializes the table from ``movies``. Returns the merged table with each movie's
    ``outcome``.
    """
    inputs = Inputs(spark, base, config)
    outputs = Outputs(spark, config, "merge_movie_catalog")
    table = KeyedTable(
        spark, outputs.path("catalog"), ["movie_id"], schemas.MOVIES.schema
    )
    parsed = parsing.parse_lines(inputs.lines(config.paths.movie_lines), schemas.MOVIES)
    with cached(parsed):
        updates = merging.get_latest_movies(filter_by_status(parsed, ACCEPTED))
        return _merge(table, inputs.movies(), updates, merging.catalog_changes, outputs)


def _merge(
    table: KeyedTable,
    initial_rows: DataFrame,
    updates: DataFrame,
    find_changes: Callable[[DataFrame, DataFrame], DataFrame],
    outputs: Outputs,
) -> DataFrame:
    _, staged_updates = concurrently(
        table.spark,
        lambda: table.upsert(0, initial_rows),
        lambda: Lookup.staged(updates, *table.keys),
    )
    counts = {
        name: F.count_if(F.col("outcome") == name) for name in ("inserted", "updated")
    }
    changes = stage(
        find_changes(table.read(matching=staged_updates), staged_updates.frame),
        **counts,
    )
    if changes.n_rows:
        table.upsert(table.next_version(), changes.frame)
    outputs.report(changes.measures)
    return merging.with_merge_outcome(table.read(), changes.frame, table.keys)
