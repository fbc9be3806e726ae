"""Base class for streaming jobs: checkpointing, triggers and exactly-once table updates."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.session import override_settings, get_unset_settings
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.scratch import scratch_scope, stage

# Late events are always processed, so state is never evicted and may outgrow the JVM heap.
_OFF_HEAP_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint in ``folder``.

    After a failure, Spark replays the unfinished micro-batch with the same rows and batch ID.
    Jobs use the batch ID as their tables' commit ID, which makes writes idempotent: a replay
    overwrites the failed attempt, so no rows are lost or double-counted.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, which may be stateful."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, commit_id: int) -> None:
        """Update the output tables with one micro-batch of ``transform``'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current snapshot of the job's main table."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        With a trigger ``interval``, such as "1 minute", the query runs until stopped. Otherwise it
        processes all available data and terminates. ``state_partitions`` defaults to the session's
        shuffle partitions and cannot change after the first start. State is stored in RocksDB
        unless the session configures another state store.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._apply_in_scope)
        )
        # A query snapshots the session config when it starts.
        overrides = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        session = stream_df.sparkSession
        with override_settings(session, overrides):
            # Check inside the block so another thread's override isn't mistaken for user config.
            with override_settings(
                session, get_unset_settings(session, _OFF_HEAP_STATE)
            ):
                return writer.start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return ``read()``."""
        self.start(stream_df, state_partitions=state_partitions).awaitTermination()
        return self.read()

    def _apply_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)

    def _table(
        self, name: str, schema: str, key_cols: list[str], **options
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key_cols, **options
        )

    def _settled(self, batch_df: DataFrame) -> DataFrame:
        """Materialise a micro-batch in the job's session, as the stream's session lacks AQE."""
        return stage(batch_df, self.spark)
