"""Writers for a job's output directory."""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.config import Config
from starmill.functions.aggregates import rmse_and_mae
from starmill.sources import files
from starmill.sources.dataset import CSV_OPTIONS
from starmill.workspace import (
    StagedFrame,
    get_configured_checkpoint_dir,
    is_local,
    make_unique_path,
    write_table,
)

log = logging.getLogger(__name__)


class Outputs:
    """``<paths.output_dir>/<job>``, in which every writer replaces what an earlier run wrote.

    Without that setting each call gets a new folder in ``spark.checkpoint.dir``, so that it
    replaces nothing and resumes nothing. Only on one machine may both be left out.
    """

    def __init__(self, spark: SparkSession, config: Config, job: str) -> None:
        output_dir = config.paths.output_dir
        if not (output_dir or is_local(spark)):
            if not get_configured_checkpoint_dir(spark):
                raise ValueError(
                    f"set paths.output_dir: {job} must know where to keep its results"
                )
            log.warning(
                "without paths.output_dir, %s replaces and resumes no earlier run", job
            )
        self.spark = spark
        self.job = job
        self.folder = (
            files.join_path(output_dir, job)
            if output_dir
            else make_unique_path(spark, job)
        )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        return files.join_path(self.folder, name)

    def table(self, name: str, frame: DataFrame, **measures: Column) -> StagedFrame:
        return write_table(frame, self.path(f"{name}.parquet"), **measures)

    def json_lines(self, name: str, frame: DataFrame) -> None:
        frame.write.mode("overwrite").json(
            self.path(f"{name}.jsonl"), ignoreNullFields=False
        )

    def single_csv(self, name: str, frame: DataFrame, order_by: str) -> DataFrame:
        """Write a top-k list as a single sorted CSV file with a header, and return its rows."""
        collected_df = self.spark.createDataFrame(frame.toArrow(), frame.schema)
        collected_df.coalesce(1).sortWithinPartitions(order_by).write.options(
            **CSV_OPTIONS
        ).csv(
            self.path(f"{name}.csv"),
            mode="overwrite",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return collected_df

    def scored(self, predictions_df: DataFrame) -> DataFrame:
        """Write predictions and report their count, RMSE and MAE, computed in the same pass."""
        metric_exprs = {"scored_rows": F.count("prediction"), **rmse_and_mae()}
        written = self.table("predictions", predictions_df, **metric_exprs)
        self.report(written.measures)
        return written.frame

    def report(self, metrics: dict[str, Any], name: str = "report") -> None:
        """Log a run's metrics and write them as a JSON document."""
        log.info("%s: %s", self.job, json.dumps(metrics, default=str))
        files.write_json(self.spark, self.path(f"{name}.json"), metrics)
