"""Allowed lateness trade-offs: a short watermark delay loses frequency alerts, a long one increases their latency.

These jobs assume the worst case, a watermark that advances after every message. A message is then late if any
earlier message has an event time at or after the late message's window end plus the allowed lateness.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    stack,
    struct,
    zeroifnull,
)

from cardsieve.functions.times import to_day, interval, seconds, window_start
from cardsieve.operators.decode import decode
from cardsieve.operators.keyed import lookup_join, top_n_per_key
from cardsieve.operators.ordered import Ordering, RunningAggregate
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import OFFSET, TRANSACTION_EVENTS
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

DELAY_MINUTES = (0, 5, 15, 60, 360, 1440)


def sweep_allowed_lateness(
    messages: DataFrame,
    rules: Rules = DEFAULT_RULES,
    delays: Sequence[int] = DELAY_MINUTES,
) -> DataFrame:
    """Count the late messages and lost alerts for each allowed lateness, given in minutes."""
    window_counts = _count_late_events(
        messages,
        rules,
        **{f"late_{delay}": timedelta(minutes=delay) for delay in delays},
    )

    def build_loss_metrics(delay: int) -> Column:
        late_count = col(f"late_{delay}")
        is_within_threshold = col("txn_count") - late_count <= rules.count_threshold
        return struct(
            lit(delay).alias("delay_minutes"),
            zeroifnull(F.sum("txn_count")).alias("message_count"),
            zeroifnull(F.sum(late_count)).alias("late_messages"),
            count_if(rules.is_frequent()).alias("full_alerts"),
            count_if(rules.is_frequent() & is_within_threshold).alias("lost_alerts"),
        )

    return window_counts.agg(
        array(*map(build_loss_metrics, delays)).alias("delays")
    ).select(inline("delays"))


def find_alerts_at_risk(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the windows that trigger the frequency rule only when their late messages are counted."""
    window_counts = _count_late_events(
        messages, rules, late_count=rules.allowed_lateness
    ).selectExpr(
        "user_id", "window_end", "txn_count", "txn_count - late_count AS on_time_count"
    )
    return window_counts.filter(
        rules.is_frequent() & ~rules.is_frequent("on_time_count")
    )


def compute_alert_latencies(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each frequency alert, return when its triggering message arrived and when its window closed.

    The triggering message is the one that takes the count above the threshold. A window has an alert if and only
    if that message precedes the one that closes it, so only the first few messages of each window are needed.
    """
    events = _decode_windowed_events(messages, rules)
    trigger_position = rules.count_threshold + 1
    trigger_events = top_n_per_key(
        events, ["user_id", "window_end"], [OFFSET], trigger_position, "position"
    ).filter(col("position") == trigger_position)
    alert_times = lookup_join(
        trigger_events, _find_window_closing_messages(events, rules), ["window_end"]
    ).selectExpr("*", "arrived_at AS decided_at", "closing.arrived_at AS closed_at")
    return alert_times.filter(f"closing IS NULL OR {OFFSET} < closing.{OFFSET}").select(
        "user_id",
        "window_end",
        "decided_at",
        "closed_at",
        seconds(col("closed_at") - col("decided_at")).alias("wait_seconds"),
    )


def watermark_delay_sweep(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the worst-case loss of messages and frequency alerts for each allowed lateness."""
    return sweep_allowed_lateness(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS).read(), rules
    )


def lost_frequency_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the bursts that the streaming detector may have missed because their messages arrived late."""
    return find_alerts_at_risk(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS).read(), rules
    )


def frequency_alert_latency(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the latency of each frequency alert, from its triggering message to the close of its window."""
    return compute_alert_latencies(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS).read(), rules
    )


def _decode_windowed_events(messages: DataFrame, rules: Rules) -> DataFrame:
    """Decode and materialize the messages that the frequency rule counts, adding the end of their streaming window."""
    events = (
        decode(messages, "user_id", "event_time")
        .filter(rules.has_usable_time())
        .drop("payload")
    )
    window_end = window_start("event_time", rules.live_window) + interval(
        rules.live_window
    )
    return materialize(events.withColumn("window_end", window_end))


def _count_late_events(
    messages: DataFrame, rules: Rules, **delays: timedelta
) -> DataFrame:
    """Return txn_count per user and window, plus a count of late events for each named allowed lateness."""
    events = _decode_windowed_events(messages, rules)
    with_running_max = Ordering.balanced(events, [OFFSET]).accumulate(
        events, latest_before=RunningAggregate("max", col("event_time"))
    )
    late_counts = [
        count_if(col("overdue") >= interval(delay)).alias(name)
        for name, delay in delays.items()
    ]
    return (
        with_running_max.withColumn("overdue", col("latest_before") - col("window_end"))
        .groupBy("user_id", "window_end")
        .agg(count("*").alias("txn_count"), *late_counts)
    )


def _find_window_closing_messages(events: DataFrame, rules: Rules) -> DataFrame:
    """For each window_end, return the first message that advances the watermark to or past it, as the struct ``closing``."""
    with_watermark = events.withColumn(
        "watermark", col("event_time") - interval(rules.allowed_lateness)
    ).withColumn("closes_up_to", window_start("watermark", rules.live_window))
    stacked_boundaries = stack(
        lit(2), "closes_up_to", struct(OFFSET, "arrived_at"), "window_end", lit(None)
    )
    window_ends = (
        with_watermark.select(stacked_boundaries.alias("window_end", "own"))
        .groupBy("window_end")
        .agg(F.min("own").alias("own"))
    )
    ordering = Ordering(
        group_by=[], order_by=["window_end"], slice_steps=[to_day("window_end")]
    )
    with_following_min = ordering.accumulate(
        window_ends, later=RunningAggregate("min", col("own"), over="after")
    )
    return with_following_min.select(
        "window_end", least("own", "later").alias("closing")
    )
