"""Event topics. Every implementation accepts keyed messages and streams them back with the same record schema."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions.times import from_micros
from featureloom.operators.rows import create_literal_df
from featureloom.sources.files import Location

RECORD_SCHEMA = schemas.build_schema(schemas.MESSAGE_SCHEMA, emit_seq=schemas.COUNT)


class Topic(Protocol):
    """A partitioned log of messages."""

    def publish(self, messages: DataFrame) -> None:
        """Append ``(emit_seq, message_key, message_value)`` rows, preserving emission order per key."""

    def records(self) -> DataFrame:
        """Return all records in the topic as a batch DataFrame with :data:`RECORD_SCHEMA`."""

    def stream(self) -> DataFrame:
        """Return the records as a streaming DataFrame, starting from the earliest."""


def _sort_by_partition(messages: DataFrame, num_partitions: int) -> DataFrame:
    partition_id = F.pmod(F.xxhash64("message_key"), F.lit(num_partitions))
    partitioned_df = messages.withColumn("partition_id", partition_id)
    sort_columns = ["partition_id", "emit_seq"]
    return partitioned_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a directory of Parquet files.

    Offsets increase but may have gaps: each publish assigns them in ``emit_seq`` order, above all existing offsets.
    Each file holds a sorted range of the log, which preserves per-key order without sending all of a
    hot key to a single task. Supports one publisher at a time.
    """

    location: Location
    partitions: int = 16
    files_per_batch: int = 1000

    def publish(self, messages: DataFrame) -> None:
        """Append ``messages``, setting ``broker_ts`` to the time of this call."""
        min_seq, max_seq = messages.selectExpr(
            "coalesce(min(emit_seq), 0)", "coalesce(max(emit_seq), 0)"
        ).collect()[0]
        start_offset = self._reserve(max_seq - min_seq + 1)
        now = from_micros(F.unix_millis(F.current_timestamp()) * 1000)
        records = _sort_by_partition(messages, self.partitions).withColumns(
            {
                "message_offset": F.col("emit_seq") - min_seq + start_offset,
                "broker_ts": now,
            }
        )
        records.select(*RECORD_SCHEMA.names).write.mode("append").parquet(
            self.location.path
        )

    def records(self) -> DataFrame:
        """Return all published records as a batch DataFrame."""
        if not self.location.exists():
            return create_literal_df(self.location.spark, [], RECORD_SCHEMA)
        return self.location.spark.read.schema(RECORD_SCHEMA).parquet(
            self.location.path
        )

    def stream(self) -> DataFrame:
        """Return the records as a streaming DataFrame, oldest files first."""
        reader = self.location.spark.readStream.schema(RECORD_SCHEMA).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.location.path)

    def _reserve(self, count: int) -> int:
        """Reserve ``count`` consecutive unused offsets and return the first."""
        offset_file = self.location / "_next_offset"
        start_offset = offset_file.read_number()
        if start_offset is None:
            start_offset = (
                self.records()
                .selectExpr("coalesce(max(message_offset) + 1, 0)")
                .collect()[0][0]
            )
        offset_file.write_text(f"{start_offset + count}\n")
        return start_offset


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert ``messages`` to Spark's Kafka sink schema, with ``emit_seq`` as a header."""
    emit_seq_bytes = F.col("emit_seq").cast("string").cast("binary")
    header = F.struct(F.lit("emit_seq").alias("key"), emit_seq_bytes.alias("value"))
    return messages.sortWithinPartitions("emit_seq").select(
        F.col("message_key").cast("binary").alias("key"),
        F.col("message_value").cast("binary").alias("value"),
        F.array(header).alias("headers"),
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to :data:`RECORD_SCHEMA`."""
    emit_seq_header = F.get(
        F.filter("headers", lambda header: header["key"] == "emit_seq"), 0
    )
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("message_offset"),
        from_micros(F.unix_micros("timestamp")).alias("broker_ts"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
        emit_seq_header["value"].cast("string").try_cast("long").alias("emit_seq"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str = "raw-events"
    records_per_batch: int = 50_000_000

    def publish(self, messages: DataFrame) -> None:
        """Publish ``messages``. The broker orders by arrival, so each key is sent from a single task."""
        writer = to_kafka_rows(messages.repartition("message_key")).write.format(
            "kafka"
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def records(self) -> DataFrame:
        """Return all records retained by the broker as a batch DataFrame."""
        return from_kafka_rows(
            self.spark.read.format("kafka").options(**self._source()).load()
        )

    def stream(self) -> DataFrame:
        """Return the records as a streaming DataFrame, from the earliest offset unless resuming from a checkpoint."""
        reader = self.spark.readStream.format("kafka").options(**self._source())
        return from_kafka_rows(
            reader.option("maxOffsetsPerTrigger", self.records_per_batch).load()
        )

    def _source(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
