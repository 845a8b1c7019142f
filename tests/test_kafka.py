"""Tests for the options KafkaTopic passes to Spark's Kafka connector. The connector is mocked, so no broker is needed."""

from unittest.mock import Mock

import pytest

from cardsieve import KafkaTopic
from cardsieve.sources import topics
from tests.support import at, payments, collect_sorted_rows

KAFKA_OPTIONS = {"kafka.bootstrap.servers": "made-up:9092"}


@pytest.mark.parametrize(
    "read, entry, options",
    [
        (KafkaTopic.stream, "readStream", {}),
        (
            lambda topic: topic.stream(batch_bytes=1024),
            "readStream",
            {"maxOffsetsPerTrigger": 4},
        ),
        (KafkaTopic.read, "read", {"startingOffsets": "earliest"}),
    ],
)
def test_reader_subscribes_to_topic(spark, read, entry, options):
    mock_session = Mock()
    mock_format = getattr(mock_session, entry).format
    mock_format.return_value.options.return_value.load.return_value = spark.sql(
        "SELECT 0 AS partition, 0L AS offset, X'01' AS value, TIMESTAMP '2025-04-20 10:00:00Z' AS timestamp"
    )

    assert collect_sorted_rows(
        read(KafkaTopic(mock_session, "made-up:9092", "payments"))
    ) == [(0, at("10:00:00"), b"\1")]
    mock_format.assert_called_once_with("kafka")
    mock_format.return_value.options.assert_called_once_with(
        subscribe="payments", **KAFKA_OPTIONS, **options
    )


@pytest.mark.parametrize(
    "write, entry",
    [(KafkaTopic.stream_writer, "writeStream"), (KafkaTopic.publish, "write")],
)
def test_writer_sets_topic_option(spark, monkeypatch, write, entry):
    mock_records = Mock()
    monkeypatch.setattr(topics, "to_kafka_records", lambda messages_df: mock_records)
    write(KafkaTopic(spark, "made-up:9092", "alerts"), Mock())

    mock_format = getattr(mock_records, entry).format
    mock_format.assert_called_once_with("kafka")
    mock_format.return_value.options.assert_called_once_with(
        topic="alerts", **KAFKA_OPTIONS
    )
