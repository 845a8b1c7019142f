"""Message topics. Every implementation exposes the columns msg_offset, arrived_at and payload."""

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.functions.times import from_instant
from cardsieve.schemas import MAX_KAFKA_PARTITIONS, MESSAGE_SCHEMA, OFFSET
from cardsieve.session import materialize
from cardsieve.sources import files

TYPICAL_MESSAGE_BYTES = 256


class Topic(ABC):
    """A log of messages. Publishers supply msg_offset and payload."""

    @abstractmethod
    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read the messages as a stream. A micro-batch holds about ``batch_bytes`` unless the topic's options override it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    @abstractmethod
    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages with no ordering guarantee."""

    @abstractmethod
    def publish_in_order(self, messages: DataFrame, step: Column) -> None:
        """Publish messages so that a consumer receives them in offset order, regardless of its batch size.

        Only messages with the same ``step`` may be reordered. There should be few steps, each a contiguous offset range.
        """


class FolderTopic(Topic):
    """A topic backed by a Parquet file or a growing directory of Parquet files.

    ``options`` are passed to Spark's file source, for example ``maxFilesPerTrigger``. Streaming writes are
    exactly-once. Write to a directory either from a single stream or with ``publish``, not both.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self.options = dict(options or {})

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        path, options = files.as_stream_source(self.spark, self.path), self.options
        if batch_bytes and not any(
            name.lower().endswith("pertrigger") for name in options
        ):
            options = {**options, "maxBytesPerTrigger": batch_bytes}
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self._logged(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def publish(self, messages: DataFrame) -> None:
        files.with_isolated_append(self._logged(messages).write).parquet(self.path)

    def publish_in_order(self, messages: DataFrame, step: Column) -> None:
        """Write one file per offset range, in parallel, to a hidden staging directory.

        The files are then moved into the topic one by one with increasing modification times, which is the order
        in which streams read them.
        """
        staging_dir = files.join(self.path, f"_publishing-{uuid.uuid4().hex}")
        files.make_temporary_folder(self.spark, staging_dir)
        self._logged(messages).orderBy(OFFSET).write.mode("append").parquet(staging_dir)
        staged_files = files.last_first(self.spark, staging_dir, "part-*")
        modified_millis = 0
        for path in sorted(
            staged_files, key=lambda path: (int(files.name(path).split("-")[1]), path)
        ):
            modified_millis = max(modified_millis + 1, time.time_ns() // 1_000_000)
            files.deliver(self.spark, path, self.path, modified_millis)

    @staticmethod
    def _logged(messages: DataFrame) -> DataFrame:
        if "arrived_at" not in messages.columns:
            messages = messages.withColumn(
                "arrived_at", from_instant(current_timestamp())
            )
        return messages.select(OFFSET, "arrived_at", "payload")


class KafkaTopic(Topic):
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package in the session.

    ``options`` are passed to Spark's Kafka connector. A stream without a checkpoint starts at the latest offsets
    unless ``startingOffsets`` is set. Publishing is at-least-once.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        rate_limit = (
            {"maxOffsetsPerTrigger": batch_bytes // TYPICAL_MESSAGE_BYTES}
            if batch_bytes
            else {}
        )
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name, **(rate_limit | self.options)
        )
        return from_kafka_records(reader.load())

    def read(self) -> DataFrame:
        options = {
            **self.options,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(topic=self.name, **self.options)
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            topic=self.name, **self.options
        ).save()

    def publish_in_order(self, messages: DataFrame, step: Column) -> None:
        """Publish the steps sequentially, each with parallel tasks, because Kafka assigns its own offsets."""
        sorted_messages = materialize(messages.orderBy(OFFSET))
        offset_ranges = sorted_messages.groupBy(step).agg(
            F.min(OFFSET).alias("first"), F.max(OFFSET).alias("last")
        )
        for first_offset, last_offset in (
            offset_ranges.select("first", "last").orderBy("first").toLocalIterator()
        ):
            self.publish(
                sorted_messages.filter(col(OFFSET).between(first_offset, last_offset))
            )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with an offset that is unique in the topic and ordered within each partition.

    Kafka does not guarantee ordering across partitions, so producers must send all versions of a
    transaction to the same partition.
    """
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias(OFFSET),
        from_instant(col("timestamp")).alias("arrived_at"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with the payload as the value and ``key``, if present, as the partition key."""
    key_cols = [col("key").cast("string")] if "key" in messages.columns else []
    return messages.select(*key_cols, col("payload").alias("value"))
