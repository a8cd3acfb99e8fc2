"""Shared streaming infrastructure: event sources, checkpointing and replayable micro-batches."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.config import Config
from starmill.operators.cleaning import filter_valid_ratings
from starmill.operators.joins import Lookup
from starmill.plans.inputs import Inputs
from starmill.sources.files import join_path
from starmill.sources.keyed_table import KeyedTable
from starmill.sources.outputs import Outputs
from starmill.workspace import scratch_scope

# State grows with the feed, so store it on disk in RocksDB unless the session overrides this.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Starting a query modifies session configuration, which is shared across threads.
_QUERY_START_LOCK = threading.Lock()


class StreamJob:
    """A streaming job's inputs and its output directory, which holds its checkpoint and tables."""

    def __init__(
        self, spark: SparkSession, base: str, config: Config, name: str
    ) -> None:
        self.spark = spark
        self.settings = config.streaming
        self.data = Inputs(spark, base, config)
        self.outputs = Outputs(spark, config, name)

    def deliveries(self) -> DataFrame:
        """Return valid events without deduplication, for jobs that are unaffected by duplicates."""
        return filter_valid_ratings(self.data.feed_stream())

    def events(self) -> DataFrame:
        """Return valid events deduplicated by ``event_id``, however late a duplicate arrives."""
        return self.deliveries().dropDuplicates(["event_id"])

    def table(
        self, name: str, keys: Sequence[str], schema: StructType | str
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self.outputs.path(name), keys, schema, keep_history=False
        )

    def run(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[Lookup, int], object],
        mode: str = "append",
    ) -> None:
        """Run the query, calling ``on_batch(batch, version)`` for each non-empty micro-batch.

        Versions start at 1, reserving 0 for a table's initial load. On restart, an interrupted
        batch is replayed with the same version, so writes keyed by version are idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark) as scratch_dir:
                # Consume the whole batch exactly once so that the state store commits.
                path = join_path(scratch_dir, "batch")
                staged_batch = Lookup.written(batch_df, path)
                if staged_batch.n_rows:
                    # Use the original session, since the stream's cloned session disables AQE.
                    staged_df = self.spark.read.schema(batch_df.schema).parquet(path)
                    on_batch(replace(staged_batch, frame=staged_df), batch_id + 1)

        interval = self.settings.trigger_interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _QUERY_START_LOCK, _temporary_conf_defaults(self.spark, _STATE_OPTIONS):
            writer = (
                stream_df.writeStream.outputMode(mode)
                .foreachBatch(process_batch)
                .trigger(**trigger)
            )
            query = writer.start(checkpointLocation=self.outputs.path("checkpoint"))
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def materialize(
        self, name: str, aggregate_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Materialize a streaming aggregate as a table by upserting the groups that change."""
        table = self.table(name, keys, aggregate_df.schema)
        self.run(
            aggregate_df,
            lambda batch, version: table.upsert(version, batch.frame),
            "update",
        )
        return table.read()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, options: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session options.

    A query copies the session configuration when it starts, so they can safely be unset afterwards.
    """
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
