"""Streaming ingestion jobs that maintain the ratings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import concurrently
from starmill.config import DEFAULTS, Config
from starmill.functions.aggregates import alias_columns, totals
from starmill.functions.ratings import PAIR_KEYS, RATING_COLUMNS
from starmill.operators.joins import Lookup
from starmill.operators.parsing import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    filter_by_status,
    parse_lines,
)
from starmill.sources import schemas
from starmill.streaming.runner import StreamJob
from starmill.workspace import write_table


def stream_file_ingest(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Ingest each line of incoming rating files exactly once, recording load metrics per file.

    Valid rows are appended to a typed table and rejected lines to a quarantine table. Both are
    partitioned by batch, so a replay overwrites its own partition.
    """
    job = StreamJob(spark, base, config, "stream_file_ingest")
    lines_df = parse_lines(
        job.data.line_stream(config.paths.rating_lines), schemas.RATINGS
    )
    counts = {
        f"n_{s}": F.count_if(F.col("status") == s)
        for s in (ACCEPTED, REJECTED, SKIPPED)
    }

    def compute_load_metrics(parsed_df: DataFrame) -> DataFrame:
        agg_exprs = alias_columns(
            **counts, stars=F.sum("rating"), last_rated_at=F.max("rated_at")
        )
        return parsed_df.groupBy("file_name").agg(*agg_exprs)

    loads_table = job.table(
        "loads", ["file_name"], compute_load_metrics(lines_df).schema
    )
    merge_exprs = [
        *totals(*counts, "stars"),
        F.max("last_rated_at").alias("last_rated_at"),
    ]

    def ingest_batch(batch: Lookup, version: int) -> None:
        accepted_df = filter_by_status(batch.frame, ACCEPTED).select(RATING_COLUMNS)
        rejected_df = filter_by_status(batch.frame, REJECTED).select(
            "file_name", "raw_line"
        )
        concurrently(
            spark,
            lambda: write_table(
                accepted_df, job.outputs.path(f"ratings.parquet/batch={version}")
            ),
            lambda: write_table(
                rejected_df, job.outputs.path(f"quarantine.parquet/batch={version}")
            ),
            lambda: loads_table.accumulate(
                version, compute_load_metrics(batch.frame), *merge_exprs
            ),
        )

    job.run(lines_df, ingest_batch)
    avg_rating = F.try_divide("stars", "n_accepted").alias("avg_rating")
    return loads_table.read().select("file_name", *counts, avg_rating, "last_rated_at")


def stream_latest_ratings(
    spark: SparkSession, base: str, config: Config = DEFAULTS
) -> DataFrame:
    """Maintain the latest rating for each user-movie pair, regardless of arrival order.

    Keeps the latest ``rated_at``, breaking ties by highest rating, then lowest ``event_id``.
    """
    job = StreamJob(spark, base, config, "stream_latest_ratings")
    precedence = F.struct(
        "rated_at", "rating", F.bitwise_not("event_id").alias("earliness")
    )
    pairs_df = (
        job.events()
        .groupBy(PAIR_KEYS)
        .agg(*alias_columns(winner=F.max(precedence), n_events=F.count("*")))
    )
    event_id = F.bitwise_not("winner.earliness").alias("event_id")
    latest_df = pairs_df.select(
        *PAIR_KEYS, "winner.rating", "winner.rated_at", event_id, "n_events"
    )
    return job.materialize("current_ratings", latest_df, PAIR_KEYS)
