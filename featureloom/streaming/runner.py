"""Starting, stopping and resuming the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featureloom.session import configured
from featureloom.sources.files import Location
from featureloom.sources.table import BatchId

BatchHandler = Callable[[DataFrame, BatchId], None]

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# No job has a watermark, so state outgrows the heap. Use RocksDB unless the session configures a provider.
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming job. By default it processes all available data and stops.

    Attributes:
        checkpoint: Checkpoint location for offsets and state; the next run resumes from it.
        every: Processing-time trigger interval, such as ``"30 seconds"``. If set, the query keeps running.
        state_partitions: Number of state store partitions, defaulting to the session's shuffle partitions.
            It cannot change after the first run, and each partition costs one commit per micro-batch.
    """

    checkpoint: Location
    every: str | None = None
    state_partitions: int | None = None

    def for_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Pass each micro-batch to ``handler``. The last batch may be replayed after a crash."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # The query id is stored in the checkpoint, so batches from a new checkpoint are never mistaken for replays.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, BatchId(query_id, batch_number))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # A query copies the session configuration when it starts.
        with configured(
            stream_df.sparkSession, self._state_settings(stream_df.sparkSession)
        ):
            query = writer.start(checkpointLocation=self.checkpoint.path)
        query.awaitTermination()

    def _state_settings(self, spark: SparkSession) -> dict[str, str]:
        state_store_conf = (
            {} if spark.conf.get(_STATE_PROVIDER_KEY, None) else _ROCKSDB_STATE_CONF
        )
        return state_store_conf | (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
