"""Start checkpointed streaming queries and await their termination."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorlake.session import is_local, unless_configured
from sensorlake.sources.filesystem import read_state_file, write_note
from sensorlake.sources.tables import Table, empty_dataframe

# RocksDB keeps state on disk so it can exceed the heap, and each batch uploads only its changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A cluster may have few executors when a stream starts, and state can't be repartitioned later.
_MIN_CLUSTER_PARTITIONS = 200


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return stream settings, sizing shuffles by core count since AQE doesn't resize them."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    return STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}


@dataclass(frozen=True)
class StreamTarget:
    """The location of a job's tables and checkpoints, and its trigger interval.

    With an ``interval`` such as ``"1 minute"`` the job runs until it is stopped. Without one it
    processes the available data and ends. Restarting at the same location resumes the job.
    """

    location: str
    interval: str | None = None

    def table(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Return the named table under this location, with the schema of ``df``."""
        return Table(
            df.sparkSession, f"{self.location}/{name}", df.schema, partition_by
        )

    def append(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append each row exactly once to a table, which must have no other writers."""
        writer = df.writeStream.format("parquet").partitionBy(*table.partition_by)
        return self._start(
            df.sparkSession, writer.option("path", table.location), table.location
        )

    def upsert(
        self, df: DataFrame, table: Table, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a partitioned table, keeping one row per key."""
        return self.on_changes(
            df, table.location, lambda batch: table.upsert(batch, keys)
        )

    def on_changes(
        self,
        df: DataFrame,
        table_location: str,
        handler: Callable[[DataFrame], None],
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Call ``handler`` on each batch. It must be idempotent: a restart may replay a batch."""
        return self.on_batches(
            df, table_location, lambda batch, _: handler(batch), output_mode
        )

    def on_batches(
        self,
        df: DataFrame,
        table_location: str,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Call ``handler`` with each batch and its ID. A replayed batch keeps the same ID."""

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            # Persist so that each action on the batch doesn't rerun its stateful operators.
            batch.persist()
            try:
                batch.count()
                # A union uses its first DataFrame's session. The batch's own session disables
                # AQE, which the tables need in order to split skewed keys and partitions.
                handler(
                    empty_dataframe(df.sparkSession, batch.schema).union(batch),
                    batch_id,
                )
            finally:
                batch.unpersist()

        writer = df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
        return self._start(df.sparkSession, writer, table_location)

    def query_id(self, spark: SparkSession, table_location: str) -> str:
        """Return the ID of the query writing a table, stable for the life of its checkpoint."""
        return json.loads(
            read_state_file(spark, f"{self._checkpoint(table_location)}/metadata")
        )["id"]

    def begin_batch(
        self, spark: SparkSession, table_location: str, batch_id: int
    ) -> bool:
        """Record that a batch is about to be written, and return whether it may be a replay."""
        marker_path = f"{self._checkpoint(table_location)}/last_begun"
        is_replay = read_state_file(spark, marker_path) != str(batch_id - 1)
        write_note(spark, marker_path, str(batch_id))
        return is_replay

    def _checkpoint(self, table_location: str) -> str:
        return f"{self.location}/checkpoints/{table_location.rpartition('/')[2]}"

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, table_location: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self._checkpoint(table_location)
        with unless_configured(spark, _stream_settings(spark)):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries, with readers for its result and its quarantined rows."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    read_set_aside: Callable[[], DataFrame] | None = None

    def wait(self) -> DataFrame:
        """Wait for all queries to end and return the result. If one fails, stop them and raise."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. Their checkpoints let the job resume later."""
        for query in self.queries:
            query.stop()
