"""SparkSession setup for command-line runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmill.config import Spark

_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Spark) -> SparkSession:
    """Get or create a SparkSession, using cluster defaults for the master and any unset options."""
    options = {
        **_OPTIONS,
        "spark.sql.shuffle.partitions": settings.shuffle_partitions,
        "spark.driver.memory": settings.driver_memory,
        "spark.executor.memory": settings.executor_memory,
        **settings.options,
    }
    spark_conf = {key: value for key, value in options.items() if value is not None}
    spark = (
        SparkSession.builder.appName(settings.app_name)
        .config(map=spark_conf)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel(settings.log_level)
    return spark
