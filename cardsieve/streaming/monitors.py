"""Streaming monitors for the input topic: dead letters, user activity and traffic per location."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from cardsieve.functions.times import interval, window_start
from cardsieve.operators.decode import decode
from cardsieve.operators.keyed import filter_not_null
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import OFFSET, TIMESTAMP_TYPE, TRANSACTION_EVENTS, TableSpec
from cardsieve.sources.folder import Folder
from cardsieve.streaming.runner import (
    append_backlog,
    run_backlog_into_table,
    upsert_writer,
)

# message_count increases monotonically, so it serves as the row version for upserts.
USER_ACTIVITY = TableSpec(
    "user_activity",
    {
        "user_id": "bigint",
        "message_count": "bigint",
        "alert_count": "bigint",
        "first_event_time": TIMESTAMP_TYPE,
        "last_event_time": TIMESTAMP_TYPE,
        "last_location": "string",
    },
    ("user_id",),
    "message_count",
)
LOCATION_HOURS = TableSpec(
    "location_hours",
    {
        "location_code": "string",
        "hour_start": TIMESTAMP_TYPE,
        "message_count": "bigint",
        "alert_count": "bigint",
        "delayed_count": "bigint",
        "alert_share": "double",
    },
    ("location_code", "hour_start"),
    "message_count",
)


def dead_letters(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the messages that at least one streaming rule cannot evaluate, including their raw payload."""
    events = decode(messages, "transaction_id", "user_id", "amount", "event_time")
    flagged = events.select(
        *messages.columns,
        "transaction_id",
        "user_id",
        col("amount").isNull().alias("skipped_by_amount"),
        (~rules.has_usable_time()).alias("skipped_by_frequency"),
    )
    return flagged.filter("skipped_by_amount OR skipped_by_frequency")


def user_activity(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate each user's totals and latest location by event time, breaking ties by offset."""
    events = filter_not_null(
        decode(messages, "user_id", "amount", "event_time", "location_code"), "user_id"
    )
    timestamped_location = when(
        col("event_time").isNotNull(), struct("event_time", OFFSET, "location_code")
    )
    return events.groupBy("user_id").agg(
        count("*").alias("message_count"),
        count_if(rules.is_large()).alias("alert_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.max(timestamped_location)["location_code"].alias("last_location"),
    )


def location_hours(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate traffic per location and hour. No watermark is set, so that lagging locations remain visible."""
    events = filter_not_null(
        decode(messages, "amount", "event_time", "location_code"), "event_time"
    )
    is_delayed = col("arrived_at") > col("event_time") + interval(
        rules.allowed_lateness
    )
    return (
        events.withColumn("hour_start", window_start("event_time", timedelta(hours=1)))
        .groupBy("location_code", "hour_start")
        .agg(
            count("*").alias("message_count"),
            count_if(rules.is_large()).alias("alert_count"),
            count_if(is_delayed).alias("delayed_count"),
        )
        .withColumn("alert_share", col("alert_count") / col("message_count"))
    )


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the messages that the streaming rules skip, so that no transaction is silently dropped."""
    skipped = dead_letters(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS).stream(), rules
    )
    return append_backlog(
        skipped, "dead_letters", Folder.for_work(spark, work_dir)
    ).drop("payload")


def stream_user_activity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain a table of each user's running totals and last known location."""
    messages = Folder(spark, data_dir).topic(TRANSACTION_EVENTS).stream()
    return _upsert_backlog(
        user_activity(messages, rules), USER_ACTIVITY, Folder.for_work(spark, work_dir)
    )


def stream_location_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain a table of hourly traffic, alert rate and delays per location."""
    messages = Folder(spark, data_dir).topic(TRANSACTION_EVENTS).stream()
    return _upsert_backlog(
        location_hours(messages, rules),
        LOCATION_HOURS,
        Folder.for_work(spark, work_dir),
    )


def _upsert_backlog(aggregates: DataFrame, spec: TableSpec, work: Folder) -> DataFrame:
    return run_backlog_into_table(
        upsert_writer(aggregates, work.table(spec)), spec, work
    )
