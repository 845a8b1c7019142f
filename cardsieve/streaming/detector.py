"""Streaming fraud detector that routes one input topic to three output topics."""

import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.functions.times import format_time
from cardsieve.operators.decode import TRANSACTION_FIELDS, WIRE_FIELDS, decode
from cardsieve.operators.detect import (
    amount_alerts,
    live_frequency_alerts,
    filter_valid_payments,
)
from cardsieve.operators.encode import (
    AMOUNT_ALERT_FIELDS,
    FREQUENCY_ALERT_FIELDS,
    encode,
)
from cardsieve.operators.keyed import union_by_name
from cardsieve.operators.payloads import may_exceed_threshold
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTION_EVENTS
from cardsieve.session import run_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import create_literal_df
from cardsieve.sources.topics import Topic
from cardsieve.streaming.runner import PUBLISHED_METRIC, QueryProgress, StreamRunner

# Names of the three output topics.
FREQUENCY_ALERT_TOPIC = "fraud-alert-hf"
AMOUNT_ALERT_TOPIC = "fraud-alerts"
VALID_TOPIC = "valid-transactions"
OUTPUT_TOPICS = (FREQUENCY_ALERT_TOPIC, AMOUNT_ALERT_TOPIC, VALID_TOPIC)


def route_messages(
    messages: DataFrame, rules: Rules = DEFAULT_RULES, alert_times: bool = False
) -> dict[str, DataFrame]:
    """Return the messages to publish to each output topic, for streaming or batch input.

    The outputs overlap: the frequency rule counts payments of any amount, and a payment in a flagged
    window is still published as valid. Amount alerts include a timestamp only if ``alert_times`` is set.
    """
    payments = decode(messages, *TRANSACTION_FIELDS)
    candidates = decode(
        messages.filter(may_exceed_threshold(rules.amount_threshold)),
        *TRANSACTION_FIELDS,
    )
    frequency_alerts = live_frequency_alerts(
        decode(messages, "user_id", "event_time"), rules
    )
    amount_fields = (
        (*AMOUNT_ALERT_FIELDS, "timestamp_text") if alert_times else AMOUNT_ALERT_FIELDS
    )
    return {
        FREQUENCY_ALERT_TOPIC: encode(
            frequency_alerts.withColumn("timestamp_text", format_time("window_end")),
            FREQUENCY_ALERT_FIELDS,
        ),
        AMOUNT_ALERT_TOPIC: encode(amount_alerts(candidates, rules), amount_fields),
        VALID_TOPIC: encode(filter_valid_payments(payments, rules), TRANSACTION_FIELDS),
    }


def build_detector_writers(
    source: Topic,
    destinations: Mapping[str, Topic],
    rules: Rules = DEFAULT_RULES,
    alert_times: bool = False,
) -> dict[str, DataStreamWriter]:
    """Build one writer per output topic. The queries run independently, so window state never delays an amount alert."""
    return {
        name: destinations[name].stream_writer(
            messages.observe(PUBLISHED_METRIC, count("*").alias("messages"))
        )
        for name, messages in route_messages(
            source.stream(), rules, alert_times
        ).items()
    }


def run_detector(
    source: Topic,
    destinations: Mapping[str, Topic],
    runner: StreamRunner,
    rules: Rules = DEFAULT_RULES,
    alert_times: bool = False,
) -> dict[str, QueryProgress]:
    """Run the streaming detector. ``destinations`` must map each name in OUTPUT_TOPICS to a topic."""
    return runner.run(build_detector_writers(source, destinations, rules, alert_times))


def output_topics(folder: Folder) -> dict[str, Topic]:
    return {name: folder.topic(name) for name in OUTPUT_TOPICS}


def read_published_messages(destinations: Mapping[str, Topic]) -> DataFrame:
    """Read all messages from the output topics, adding a ``topic`` column with the topic name."""
    return union_by_name(
        topic.read().withColumn("topic", lit(name))
        for name, topic in destinations.items()
    )


def stream_detection_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the streaming detector on the input topic and return every message it published."""
    work = Folder.for_work(spark, work_dir)
    _run_stream_detection(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS), work, rules
    )
    return decode(read_published_messages(output_topics(work)), *WIRE_FIELDS).select(
        "topic", *WIRE_FIELDS
    )


def stream_progress_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the streaming detector and report message counts, open windows and throughput per output topic."""
    source = Folder(spark, data_dir).topic(TRANSACTION_EVENTS)
    progress_by_topic = _run_stream_detection(
        source, Folder.scratch(spark, "live-progress"), rules
    )
    columns = {
        "topic": "string",
        "input_messages": "bigint",
        "output_messages": "bigint",
        "open_windows": "bigint",
        "batch_count": "bigint",
        "rows_per_second": "double",
    }
    metric_rows = [
        (
            name,
            stats.input_rows,
            stats.published_rows,
            stats.state_rows,
            stats.batch_count,
            stats.rows_per_second,
        )
        for name, stats in progress_by_topic.items()
    ]
    return create_literal_df(spark, columns, metric_rows)


def stream_vs_batch_timing(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Benchmark streaming and batch detection on the same messages, reporting total and per-transaction time.

    Both modes decode, apply the same rules and publish to three topics. Batch emits more frequency alerts
    because it also reports the final windows, which the stream leaves open. An untimed warm-up batch runs
    first, so that neither timing includes cold-start costs of the parser, encoder, writer or file cache.
    """
    source = Folder(spark, data_dir).topic(TRANSACTION_EVENTS)
    decoded = decode(source.read(), *TRANSACTION_FIELDS, "is_readable")
    message_count, txn_count = decoded.agg(count("*"), count_if("is_readable")).first()
    _run_batch_detection(source, Folder.scratch(spark, "warm-up"), rules)

    def run_benchmark(
        mode: str, detect: Callable[[Topic, Folder, Rules], object]
    ) -> DataFrame:
        work = Folder.scratch(spark, f"{mode}-timing")
        start_time = time.perf_counter()
        detect(source, work, rules)
        elapsed_seconds = time.perf_counter() - start_time
        return read_published_messages(output_topics(work)).agg(
            lit(mode).alias("mode"),
            lit(message_count).cast("bigint").alias("message_count"),
            lit(txn_count).cast("bigint").alias("txn_count"),
            count_if(col("topic") == AMOUNT_ALERT_TOPIC).alias("amount_alerts"),
            count_if(col("topic") == FREQUENCY_ALERT_TOPIC).alias("frequency_alerts"),
            count_if(col("topic") == VALID_TOPIC).alias("valid_count"),
            lit(elapsed_seconds).alias("total_seconds"),
            try_divide(lit(elapsed_seconds), lit(txn_count)).alias("seconds_per_txn"),
            lit(txn_count / elapsed_seconds).alias("txns_per_second"),
        )

    return run_benchmark("stream", _run_stream_detection).unionByName(
        run_benchmark("batch", _run_batch_detection)
    )


def _run_stream_detection(
    source: Topic, work: Folder, rules: Rules
) -> dict[str, QueryProgress]:
    return run_detector(source, output_topics(work), StreamRunner.within(work), rules)


def _run_batch_detection(source: Topic, work: Folder, rules: Rules) -> None:
    routed = route_messages(source.read(), rules)
    run_concurrently(
        work.spark,
        *(
            partial(topic.publish, routed[name])
            for name, topic in output_topics(work).items()
        ),
    )
