"""Message topics. All backends use the schema ``(message_id, received_at, payload)``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, shiftleft

from flightmill.sources.files import Folder
from flightmill.sources.schemas import TABLES
from flightmill.sources.tables import stream_files

_MESSAGES_TABLE = "request_messages"
_PARTITION_BITS = 16


class Topic(Protocol):
    """The interface that jobs use to publish and consume messages."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the topic."""

    def read(self) -> DataFrame:
        """Read all existing messages as a batch."""

    def stream(self) -> DataFrame:
        """Stream all existing and future messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        messages.select(*TABLES[_MESSAGES_TABLE].names).write.mode("append").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(TABLES[_MESSAGES_TABLE]).parquet(self.path)

    def stream(self) -> DataFrame:
        Folder(self.spark, self.path).create()
        return stream_files(
            self.spark, self.path, _MESSAGES_TABLE, self.files_per_batch
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}

    def publish(self, messages: DataFrame) -> None:
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(**self._options(topic=self.name)).save()

    def read(self) -> DataFrame:
        return self._consume(self.spark.read)

    def stream(self) -> DataFrame:
        return self._consume(self.spark.readStream)

    def _consume(self, reader) -> DataFrame:
        options = self._options(subscribe=self.name, startingOffsets="earliest")
        return from_kafka_records(reader.format("kafka").options(**options).load())


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Key each message by its UUID, which keeps the deliveries of a request in order."""
    key = get_json_object("payload", "$.UUID").alias("key")
    return messages.select(key, col("payload").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique IDs that increase within each partition."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a Kafka topic for ``kafka://<brokers>/<name>``, or a file-backed topic otherwise."""
    if uri.startswith("kafka://"):
        return KafkaTopic(spark, *uri.removeprefix("kafka://").split("/", 1))
    return FolderTopic(spark, uri)
