"""Join streaming amount alerts to the verdict stream, and mark those without a timely verdict as overdue."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cardsieve.functions.times import interval
from cardsieve.operators.decode import decode
from cardsieve.operators.detect import EVENT_INSTANT_COLUMN, EventTimeConverter
from cardsieve.operators.keyed import broadcast_if_small, lookup_join, filter_not_null
from cardsieve.operators.payloads import may_exceed_threshold
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import (
    TRANSACTION_KEY,
    OFFSET,
    TRANSACTION_EVENTS,
    VERDICTS,
    TableSpec,
)
from cardsieve.sources import files
from cardsieve.sources.folder import Folder
from cardsieve.sources.topics import Topic
from cardsieve.streaming.runner import StreamRunner, append_backlog

VERDICT_TIMEOUT = timedelta(hours=24)
# Alerts for a heavily redelivered message are spread over this many salts; the verdict is replicated to each.
NUM_SALTS = 16
# Transactions with up to this many alerts are not salted, so their verdict is stored in state only once.
HOT_KEY_THRESHOLD = 1000

_OUTPUT_NAME = "alert_outcomes"
_HOT_KEYS = TableSpec(
    "often_repeated_alerts", {"transaction_id": "bigint"}, TRANSACTION_KEY
)


def find_hot_keys(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each transaction_id with more than HOT_KEY_THRESHOLD alerts in a static DataFrame of messages."""
    counts = _extract_amount_alerts(messages, rules).groupBy(*TRANSACTION_KEY).count()
    return counts.filter(col("count") > HOT_KEY_THRESHOLD).select(*TRANSACTION_KEY)


def alert_outcomes(
    messages: DataFrame,
    verdicts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    verdict_timeout: timedelta = VERDICT_TIMEOUT,
    allowed_lateness: timedelta = timedelta(0),
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Label each amount alert 'confirmed' or 'dismissed' when its verdict arrives, or 'overdue' on timeout.

    Both inputs are streams. An alert stays in the join state until both have passed its deadline by
    ``allowed_lateness``, which bounds how far either may be out of order across batches. Spark tracks
    watermarks with millisecond precision.

    ``repeated`` holds the hot keys, as returned by ``find_hot_keys``. Only those transactions are salted;
    if it is omitted, all are, which multiplies the verdicts held in state. It does not affect the results,
    but must not change for a given checkpoint.
    """
    converter = EventTimeConverter(
        Rules(allowed_lateness=allowed_lateness), verdict_timeout
    )

    def add_watermark(df: DataFrame, time_column: str) -> DataFrame:
        return converter.with_watermark(
            df.withColumn("event_time", col(time_column))
        ).drop("event_time")

    salted_alerts = _add_salt(
        _extract_amount_alerts(messages, rules),
        repeated,
        f"pmod(hash({OFFSET}), salts)",
    )
    salted_verdicts = _add_salt(
        filter_not_null(verdicts, "is_fraud", "reviewed_at"),
        repeated,
        "explode(sequence(0, salts - 1))",
    )

    alert_time = col(f"alert.{EVENT_INSTANT_COLUMN}")
    verdict_time = col(f"answer.{EVENT_INSTANT_COLUMN}")
    join_condition = (
        expr(
            "alert.transaction_id = answer.transaction_id AND alert.salt = answer.salt"
        )
        & (verdict_time >= alert_time)
        & (verdict_time <= alert_time + interval(verdict_timeout))
    )
    alerts = add_watermark(salted_alerts, "raised_at").alias("alert")
    joined = alerts.join(
        add_watermark(salted_verdicts, "reviewed_at").alias("answer"),
        join_condition,
        "left",
    )
    outcome_expr = "CASE is_fraud WHEN true THEN 'confirmed' WHEN false THEN 'dismissed' ELSE 'overdue' END AS outcome"
    return joined.selectExpr(
        OFFSET,
        "alert.transaction_id",
        "user_id",
        "raised_at",
        outcome_expr,
        "reviewed_at",
    )


def stream_alert_outcomes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Emit each streaming amount alert with its verdict, or as overdue if none arrives within 24 hours."""
    data = Folder(spark, data_dir)
    work = Folder.for_work(spark, work_dir)
    source = data.topic(TRANSACTION_EVENTS)
    verdict_files = files.as_stream_source(spark, data.table(VERDICTS).location())
    verdicts = spark.readStream.schema(VERDICTS.schema).parquet(verdict_files)
    outcomes = alert_outcomes(
        source.stream(),
        verdicts,
        rules,
        repeated=_load_or_init_hot_keys(source, work, rules),
    )
    return append_backlog(outcomes, _OUTPUT_NAME, work)


def _extract_amount_alerts(messages: DataFrame, rules: Rules) -> DataFrame:
    candidates = decode(
        messages.filter(may_exceed_threshold(rules.amount_threshold)),
        "transaction_id",
        "user_id",
        "amount",
    )
    alerts = filter_not_null(candidates.filter(rules.is_large()), "transaction_id")
    return alerts.selectExpr(
        OFFSET, "transaction_id", "user_id", "arrived_at AS raised_at"
    )


def _add_salt(df: DataFrame, repeated: DataFrame | None, salt_expr: str) -> DataFrame:
    """Add a ``salt`` column from ``salt_expr``, which may reference ``salts``, the transaction's number of salt buckets."""
    if repeated is None:
        with_salt_count = df.withColumn("salts", lit(NUM_SALTS))
    else:
        hot_key_salts = broadcast_if_small(
            repeated.withColumn("salts", lit(NUM_SALTS)), repeated.count()
        )
        with_salt_count = lookup_join(df, hot_key_salts, TRANSACTION_KEY).fillna(
            {"salts": 1}
        )
    return with_salt_count.selectExpr(*df.columns, f"{salt_expr} AS salt")


def _load_or_init_hot_keys(
    source: Topic, work: Folder, rules: Rules
) -> DataFrame | None:
    """Load the saved hot keys, or compute and save them on the first run.

    They are saved because alerts already in state keep their salts. Returns None if a checkpoint
    exists without saved hot keys, since that query salted every transaction.
    """
    if work.table(_HOT_KEYS).exists():
        return work.read(_HOT_KEYS)
    if files.exists(
        work.spark, files.join(StreamRunner.within(work).checkpoint_root, _OUTPUT_NAME)
    ):
        return None
    return work.save(_HOT_KEYS, find_hot_keys(source.read(), rules))
