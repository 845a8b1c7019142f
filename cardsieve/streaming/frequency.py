"""Streaming frequency alerts: checkpoint restarts, incremental runs, deduplication, sliding and session windows."""

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    session_window,
)

from cardsieve.functions.times import format_duration, format_time, moment
from cardsieve.operators.decode import decode
from cardsieve.operators.detect import (
    EVENT_INSTANT_COLUMN,
    EventTimeConverter,
    live_frequency_alerts,
)
from cardsieve.operators.encode import FREQUENCY_ALERT_FIELDS, to_message_json
from cardsieve.operators.keyed import filter_not_null
from cardsieve.rules import DEFAULT_RULES, FREQUENCY_REASON, Rules
from cardsieve.schemas import OFFSET, TRANSACTION_EVENTS
from cardsieve.sources.folder import Folder
from cardsieve.streaming.runner import append_backlog

SLIDE = timedelta(minutes=5)
SESSION_GAP = timedelta(minutes=5)
RESTART_AT = datetime(2026, 3, 5, 12)
NUM_DELIVERIES = 5


def distinct_frequency_alerts(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the streaming frequency rule to distinct transaction ids.

    Deduplication uses an aggregation which, unlike ``dropDuplicates``, collapses large numbers of
    redeliveries before the shuffle. Transaction ids are evicted from state when their window closes.
    """
    events = filter_not_null(
        decode(messages, "transaction_id", "user_id", "event_time"),
        "transaction_id",
        "user_id",
    )
    converter = EventTimeConverter(rules, rules.live_window)
    window = F.window(EVENT_INSTANT_COLUMN, format_duration(rules.live_window))
    transactions = (
        converter.with_watermark(events)
        .groupBy("user_id", window, "transaction_id")
        .count()
    )
    counts = transactions.groupBy("user_id", "window").agg(
        count("*").alias("txn_count")
    )
    alerts = converter.with_window_bounds(counts.filter(rules.is_frequent()))
    return alerts.select(
        "user_id", "window_end", "txn_count", lit(FREQUENCY_REASON).alias("reason")
    )


def sliding_frequency_alerts(
    messages: DataFrame, rules: Rules = DEFAULT_RULES, slide: timedelta = SLIDE
) -> DataFrame:
    """Apply the streaming frequency rule to sliding windows that start every ``slide``."""
    alerts = live_frequency_alerts(
        decode(messages, "user_id", "event_time"), rules, slide
    )
    return alerts.select("user_id", "window_start", "window_end", "txn_count")


def burst_sessions(
    messages: DataFrame, rules: Rules = DEFAULT_RULES, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return user sessions that exceed the frequency threshold. Messages at most ``gap`` apart share a session."""
    events = filter_not_null(
        decode(messages, "user_id", "amount", "event_time"), "user_id"
    )
    converter = EventTimeConverter(rules, gap)
    sessions = (
        converter.with_watermark(events)
        .groupBy("user_id", session_window(EVENT_INSTANT_COLUMN, format_duration(gap)))
        .agg(
            count("*").alias("message_count"),
            count_if(rules.is_large()).alias("large_count"),
        )
    )
    bursts = converter.with_window_bounds(
        sessions.filter(rules.is_frequent("message_count")), "session_window"
    )
    return bursts.selectExpr(
        "user_id",
        "window_start AS session_start",
        "window_end AS session_end",
        "message_count",
        "large_count",
    )


def run_detector_per_delivery(
    deliveries: Iterable[DataFrame], work: Folder, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish each delivery to a topic in ``work`` and run the frequency detector after each one.

    Every run resumes from the checkpoint, reads only the new delivery, appends the alerts for the
    windows it closes, tagged with its run_number, and stops. Returns the alerts from all runs.
    """
    input_topic = work.topic(TRANSACTION_EVENTS)
    published = None
    for run_number, delivery in enumerate(deliveries, start=1):
        input_topic.publish(delivery)
        alerts = (
            live_frequency_alerts(
                decode(input_topic.stream(), "user_id", "event_time"), rules
            )
            .withColumns(
                {
                    "timestamp_text": format_time("window_end"),
                    "run_number": lit(run_number),
                }
            )
            .withColumn("message", to_message_json(FREQUENCY_ALERT_FIELDS))
        )
        published = append_backlog(alerts, "frequency_alerts", work)
    if published is None:
        raise ValueError("there must be at least one delivery")
    return published


def split_by_offset_range(messages: DataFrame, deliveries: int) -> Iterator[DataFrame]:
    """Split messages into up to ``deliveries`` consecutive offset ranges of roughly equal size."""
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = (
        messages.agg(array_distinct(percentile_approx(OFFSET, quantiles))).first()[0]
        or []
    )
    for low, high in pairwise([None, *upper_bounds[:-1], None]):
        delivery = messages if low is None else messages.filter(col(OFFSET) > low)
        yield delivery if high is None else delivery.filter(col(OFFSET) <= high)


def stream_frequency_restart(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Restart the frequency detector from its checkpoint at ``restart_at``, without losing counts or duplicating alerts."""
    messages = Folder(spark, data_dir).topic(TRANSACTION_EVENTS).read()
    is_before_restart = col("arrived_at") < moment(restart_at)
    backlogs = [messages.filter(is_before_restart), messages.filter(~is_before_restart)]
    alerts = run_detector_per_delivery(
        backlogs, Folder.scratch(spark, "frequency-restart"), rules
    )
    return alerts.select("user_id", "window_end", "txn_count", "run_number", "message")


def stream_frequency_live(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay messages in arrival order, so that the frequency detector closes windows and drops late data as in a live run."""
    messages = Folder(spark, data_dir).topic(TRANSACTION_EVENTS).read()
    backlogs = split_by_offset_range(messages, deliveries)
    alerts = run_detector_per_delivery(
        backlogs, Folder.scratch(spark, "frequency-live"), rules
    )
    return alerts.select("user_id", "window_end", "txn_count", "reason")


def stream_deduplicated_frequency_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream frequency alerts on deduplicated transactions, so redeliveries and corrections cannot trigger them."""
    alerts = distinct_frequency_alerts(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS).stream(), rules
    )
    return append_backlog(
        alerts, "distinct_frequency_alerts", Folder.for_work(spark, work_dir)
    )


def stream_sliding_frequency_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream frequency alerts on sliding windows, which catch bursts that span a 15-minute window boundary."""
    alerts = sliding_frequency_alerts(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS).stream(), rules
    )
    return append_backlog(
        alerts, "sliding_frequency_alerts", Folder.for_work(spark, work_dir)
    )


def stream_burst_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Emit one row per burst of a user's payments, regardless of its duration, once its session window closes."""
    sessions = burst_sessions(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS).stream(), rules
    )
    return append_backlog(sessions, "burst_sessions", Folder.for_work(spark, work_dir))
