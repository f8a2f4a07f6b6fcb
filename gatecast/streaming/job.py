"""Base class and session setup for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gatecast.session import get_shared_folder
from gatecast.sources.keyed_table import KeyedTable

STATE_PARTITIONS = 8

# RocksDB keeps state on disk, and changelog checkpointing persists only the entries that a batch updated.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_stateful_session(
    spark: SparkSession, state_partitions: int = STATE_PARTITIONS
) -> SparkSession:
    """Clone the session for a stateful stream, isolating its settings from other queries.

    State is partitioned across ``state_partitions`` stores, a number fixed for the lifetime of the job. Every
    batch commits every store, so use a few for running totals and about one per core for per-plan state.
    """
    # Resolve the application-wide shared folder first so that the new session uses it too.
    get_shared_folder(spark)
    session = spark.newSession()
    settings = (
        spark.conf.getAll
        | _STATE_SETTINGS
        | {"spark.sql.shuffle.partitions": str(state_partitions)}
    )
    for name, value in settings.items():
        is_storage_setting = not name.startswith("spark.")
        if (
            is_storage_setting
            or name in _STATE_SETTINGS
            or spark.conf.isModifiable(name)
        ):
            session.conf.set(name, value)
    return session


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and tables in ``folder``. Keep or delete them together.

    With a trigger ``interval``, such as ``"1 minute"``, the query runs until it is stopped. Without one, it
    processes all available data and then terminates, which suits scheduled runs.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def _start_batches(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its tag. The last batch may be replayed on restart."""
        writer = stream.writeStream.outputMode(mode)
        return self._start(
            writer.foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, f"batch_{batch_id}")
            )
        )

    def _start_upserts(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Keep ``table`` in sync with a streaming aggregation by upserting only the rows each batch changes."""

        def upsert_batch(batch_df: DataFrame, tag: str) -> None:
            if tag in table.tags():
                # The rows are already written, but Spark commits its own state only if the batch is evaluated.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                table.upsert(batch_df, tag)

        return self._start_batches(aggregated_df, upsert_batch, mode="update")
