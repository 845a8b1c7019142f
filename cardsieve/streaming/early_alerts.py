"""Alert as soon as a message exceeds the frequency threshold, without waiting for its window to close.

Late messages are never dropped, so window state can never be evicted. The counts are therefore stored
in a table instead of the executors' state store.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_size, col, collect_list, row_number, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.functions.times import interval, window_start
from cardsieve.operators.decode import decode
from cardsieve.operators.keyed import lookup_join, filter_not_null, top_n_per_key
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

_WINDOW_KEY = ("user_id", "window_end")

EARLY_ALERTS = TableSpec(
    "early_frequency_alerts",
    {
        "user_id": "bigint",
        "window_end": TIMESTAMP_TYPE,
        "trigger_offset": "bigint",
        "transaction_id": "bigint",
        "raised_at": TIMESTAMP_TYPE,
    },
    ("trigger_offset",),
)
# Counting stops once the alert fires, so each window stores only a few rows regardless of its volume.
COUNTED_MESSAGES = TableSpec(
    "early_counted_messages",
    {OFFSET: "bigint", "user_id": "bigint", "window_end": TIMESTAMP_TYPE},
    (OFFSET,),
    blocks=BlockPartitioning("window_end", is_time=True),
)


def early_alert_writer(
    source: Topic, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Build a writer that records each alert in the same micro-batch as the message that triggers it.

    Messages are ordered by batch and then by offset, so messages from a lagging partition are still counted.
    """
    warehouse.create_missing(EARLY_ALERTS, COUNTED_MESSAGES)
    events = filter_not_null(
        decode(source.stream(), "transaction_id", "user_id", "event_time"), "event_time"
    )
    window_end = window_start("event_time", rules.live_window) + interval(
        rules.live_window
    )
    windowed = events.select(
        OFFSET,
        "arrived_at",
        "transaction_id",
        "user_id",
        window_end.alias("window_end"),
    )
    return windowed.writeStream.foreachBatch(
        lambda batch, _: _process_batch(batch, warehouse, rules.count_threshold + 1)
    )


def stream_early_frequency_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Raise frequency alerts when the triggering message arrives instead of up to 30 minutes later."""
    work = Folder.for_work(spark, work_dir)
    writer = early_alert_writer(
        Folder(spark, data_dir).topic(TRANSACTION_EVENTS), work, rules
    )
    return run_backlog_into_table(writer, EARLY_ALERTS, work)


def _process_batch(
    batch: DataFrame, warehouse: Warehouse, trigger_position: int
) -> None:
    """Count new messages per user and window, and alert on the message at ``trigger_position``.

    Alerts are written before counts, and offsets already counted are skipped, so an interrupted or
    replayed batch neither loses nor duplicates an alert.
    """
    counted_table = warehouse.table(COUNTED_MESSAGES)
    with cached(
        top_n_per_key(batch, _WINDOW_KEY, [OFFSET], trigger_position, "position")
    ) as first_messages:
        window_keys = first_messages.filter("position = 1").select(*_WINDOW_KEY)
        seen_offsets = (
            lookup_join(
                counted_table.near(first_messages),
                window_keys,
                _WINDOW_KEY,
                "left_semi",
            )
            .groupBy(*_WINDOW_KEY)
            .agg(collect_list(OFFSET).alias("seen"))
        )
        new_messages = lookup_join(first_messages, seen_offsets, _WINDOW_KEY).filter(
            f"array_contains(seen, {OFFSET}) IS NOT TRUE"
        )
        position_in_batch = row_number().over(
            Window.partitionBy(*_WINDOW_KEY).orderBy(OFFSET)
        )
        ranked = new_messages.withColumn(
            "position", zeroifnull(array_size("seen")) + position_in_batch
        )

        alerts = ranked.filter(col("position") == trigger_position)
        warehouse.table(EARLY_ALERTS).upsert(
            alerts.withColumnsRenamed(
                {OFFSET: "trigger_offset", "arrived_at": "raised_at"}
            )
        )
        counted_table.append(ranked.filter(col("position") <= trigger_position))
