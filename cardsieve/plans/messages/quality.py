"""Data quality checks on raw messages: parsing, arrival delay, and records the rules and stores cannot use."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    octet_length,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from cardsieve.functions.times import to_day, interval, seconds, window_start
from cardsieve.operators.decode import decode
from cardsieve.operators.keyed import filter_not_null, union_by_name
from cardsieve.operators.validate import TRANSACTION_RECORD, validate
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import (
    AMOUNT_ALERT_MESSAGES,
    FREQUENCY_ALERT_MESSAGES,
    OFFSET,
    TIMESTAMP_TYPE,
    TRANSACTION_EVENTS,
    VALID_MESSAGES,
    TableSpec,
)
from cardsieve.sources.folder import Folder

QUARANTINE = TableSpec(
    "quarantine",
    {
        OFFSET: "bigint",
        "arrived_at": TIMESTAMP_TYPE,
        "bad_fields": "string",
        "payload": "binary",
    },
    (OFFSET,),
)


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that the transaction store rejects, with their raw payload and invalid fields."""
    return (
        validate(messages, TRANSACTION_RECORD)
        .filter("bad_fields IS NOT NULL")
        .select(*QUARANTINE.columns)
    )


def find_route_mismatches(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the messages routed differently by their raw amount and their stored amount (null if rejected)."""
    stored = validate(messages, TRANSACTION_RECORD).select(
        OFFSET,
        "payload",
        when(col("bad_fields").isNull(), col("amount")).alias("stored_amount"),
    )
    # Rounding changes an amount by less than a cent, so only decode null or near-threshold stored amounts.
    candidates = stored.filter(
        f"stored_amount IS NULL OR abs(stored_amount - {rules.amount_threshold}) < 0.01"
    )
    routes = decode(candidates, "transaction_id", "amount").select(
        OFFSET,
        "transaction_id",
        "stored_amount",
        rules.route("amount").alias("wire_route"),
        rules.route("stored_amount").alias("stored_route"),
    )
    return routes.filter("wire_route <> stored_route")


def compute_daily_quality(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count unreadable, incomplete and redelivered messages per topic and arrival date.

    A message is a redelivery if an earlier one in the topic has an identical payload. Payloads are
    deduplicated by SHA-256 digest, so neither large payloads nor floods of duplicates are shuffled.
    """
    topic_dfs = [
        messages.withColumn("source_table", lit(name))
        for name, messages in topics.items()
    ]
    messages = union_by_name(topic_dfs).withColumn("arrival_date", to_day("arrived_at"))
    group_keys = ["source_table", "arrival_date"]

    first_deliveries = (
        filter_not_null(messages, "payload")
        .groupBy("source_table", unhex(sha2("payload", 256)))
        .agg(min_by("arrival_date", OFFSET).alias("arrival_date"))
        .groupBy(*group_keys)
        .agg(count("*").alias("first_deliveries"))
    )
    quality_metrics = (
        decode(messages, "user_id", "event_time", "is_readable")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("message_count"),
            count("payload").alias("payloads"),
            expr("count_if(NOT is_readable)").alias("unreadable"),
            expr("count_if(is_readable AND user_id IS NULL)").alias("no_user"),
            expr("count_if(is_readable AND event_time IS NULL)").alias("no_time"),
            zeroifnull(F.max(octet_length("payload")))
            .cast("bigint")
            .alias("max_bytes"),
        )
    )
    redelivered = (col("payloads") - zeroifnull("first_deliveries")).alias(
        "redelivered"
    )
    return quality_metrics.join(first_deliveries, group_keys, "left").select(
        *group_keys,
        "message_count",
        "unreadable",
        "no_user",
        "no_time",
        redelivered,
        "max_bytes",
    )


def compute_hourly_delays(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise the delay from event time to arrival per arrival hour, for messages with an event time.

    A message is delayed if it exceeds the allowed lateness. Future-dated messages are just as harmful:
    each advances the watermark and closes other users' windows early.
    """
    events = filter_not_null(decode(messages, "event_time"), "event_time").select(
        window_start("arrived_at", timedelta(hours=1)).alias("hour_start"),
        (col("arrived_at") - col("event_time")).alias("delay"),
    )
    return events.groupBy("hour_start").agg(
        count("*").alias("message_count"),
        count_if(col("delay") > interval(rules.allowed_lateness)).alias(
            "delayed_count"
        ),
        count_if(col("delay") < interval(timedelta(0))).alias("ahead_count"),
        seconds(F.min("delay")).alias("min_delay_seconds"),
        seconds(F.max("delay")).alias("max_delay_seconds"),
    )


def parse_transaction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each input message into typed columns, including its event time. Unparseable values become null."""
    return decode(Folder(spark, data_dir).topic(TRANSACTION_EVENTS).read()).drop(
        "arrived_at", "payload"
    )


def rejected_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the input messages that the transaction store rejects, listing their invalid fields."""
    rejected = find_rejected_messages(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS).read()
    )
    return Folder.for_work(spark, work_dir).save(QUARANTINE, rejected).drop("payload")


def wire_vs_stored_routes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return messages that the streaming and batch amount rules route differently, e.g. an amount of 90000.004."""
    return find_route_mismatches(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS).read(), rules
    )


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreadable, incomplete and redelivered messages per topic and day."""
    data = Folder(spark, data_dir)
    topic_names = (
        TRANSACTION_EVENTS,
        VALID_MESSAGES,
        AMOUNT_ALERT_MESSAGES,
        FREQUENCY_ALERT_MESSAGES,
    )
    return compute_daily_quality(
        {name: data.topic(name).read() for name in topic_names}
    )


def arrival_delay_by_hour(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report late and future-dated input messages by arrival hour, to detect stalled producers or clock skew."""
    return compute_hourly_delays(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS).read(), rules
    )
