"""Streaming card testing detection: a large payment shortly after small probe payments by the same user.

A stream-stream join would emit every matching pair for a shared account and delay the last alerts until
the watermark passes them. Instead, each micro-batch stores its probes and large payments and recomputes
probe counts for the large payments it may have affected, so a late-arriving probe updates its alert.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.functions.times import interval, window_start
from cardsieve.operators.decode import decode
from cardsieve.operators.keyed import lookup_join, filter_not_null
from cardsieve.operators.ordered import MergeableAggregate
from cardsieve.operators.trailing import compute_trailing_totals
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import (
    OFFSET,
    TIMESTAMP_TYPE,
    TRANSACTION_EVENTS,
    BlockPartitioning,
    TableSpec,
)
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Warehouse
from cardsieve.sources.topics import Topic
from cardsieve.streaming.runner import cached, run_backlog_into_table

MAX_PROBE_AMOUNT = 100
PROBE_LOOKBACK = timedelta(minutes=15)

_MESSAGE_COLUMNS = {
    OFFSET: "bigint",
    "transaction_id": "bigint",
    "user_id": "bigint",
    "event_time": TIMESTAMP_TYPE,
}
CARD_TESTING_ALERTS = TableSpec(
    "card_testing_alerts",
    {**_MESSAGE_COLUMNS, "probe_count": "bigint", "first_probe_time": TIMESTAMP_TYPE},
    (OFFSET,),
    "probe_count",
)
CARD_TESTING_PAYMENTS = TableSpec(
    "card_testing_payments",
    {**_MESSAGE_COLUMNS, "is_large": "boolean"},
    (OFFSET,),
    blocks=BlockPartitioning("event_time", is_time=True),
)


def match_probes(
    large_payments: DataFrame, probes: DataFrame, lookback: timedelta = PROBE_LOOKBACK
) -> DataFrame:
    """Return large payments preceded by a probe within ``lookback``, with the probe count and first probe time."""
    probe_stats = compute_trailing_totals(
        probes.selectExpr("user_id", "event_time AS time"),
        large_payments.selectExpr("user_id", "event_time AS moment"),
        lookback,
        {
            "probe_count": MergeableAggregate("sum", lit(1)),
            "first_probe_time": MergeableAggregate("min", col("time")),
        },
    )
    matched = probe_stats.filter("probe_count > 0").withColumnRenamed(
        "moment", "event_time"
    )
    return lookup_join(large_payments, matched, ["user_id", "event_time"], "inner")


def card_testing_writer(
    source: Topic, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Build a writer that upserts card testing alerts. It is idempotent and tolerates out-of-order batches."""
    warehouse.create_missing(CARD_TESTING_ALERTS, CARD_TESTING_PAYMENTS)
    events = decode(
        source.stream(), "transaction_id", "user_id", "amount", "event_time"
    )
    is_probe = (col("amount") > 0) & (col("amount") <= MAX_PROBE_AMOUNT)
    candidates = filter_not_null(events, "user_id", "event_time").filter(
        is_probe | rules.is_large()
    )
    payments = candidates.select(*_MESSAGE_COLUMNS, rules.is_large().alias("is_large"))
    return payments.writeStream.foreachBatch(
        lambda batch, _: _update_probe_alerts(batch, warehouse)
    )


def stream_probe_then_large(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Detect large payments made within 15 minutes after a probe payment by the same user."""
    work = Folder.for_work(spark, work_dir)
    writer = card_testing_writer(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS), work, rules
    )
    return run_backlog_into_table(writer, CARD_TESTING_ALERTS, work)


def _update_probe_alerts(batch: DataFrame, warehouse: Warehouse) -> None:
    payments_table = warehouse.table(CARD_TESTING_PAYMENTS)
    with cached(batch) as new_payments:
        payments_table.add_missing(new_payments)

        # A new payment can only affect large payments in its own time bucket or the next one, and
        # their lookback extends no further than the previous bucket.
        bucket = window_start("event_time", PROBE_LOOKBACK)
        bucket_size = interval(PROBE_LOOKBACK)
        buckets = new_payments.select("user_id", bucket.alias("start"))
        time_bounds = buckets.select(
            explode(array(col("start") - bucket_size, col("start") + bucket_size * 2))
        )
        payments = payments_table.near(time_bounds.toDF("event_time"))

        affected_buckets = buckets.select(
            "user_id",
            explode(array("start", col("start") + bucket_size)).alias("bucket"),
        )
        large_payments = payments.filter("is_large").withColumn("bucket", bucket)
        affected_payments = lookup_join(
            large_payments,
            affected_buckets.distinct(),
            affected_buckets.columns,
            "left_semi",
        )
        warehouse.table(CARD_TESTING_ALERTS).upsert(
            match_probes(affected_payments, payments.filter("NOT is_large"))
        )
