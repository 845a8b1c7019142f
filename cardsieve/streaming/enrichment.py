"""Enrich streaming amount alerts with the user's stored history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.functions.scores import holds
from cardsieve.operators.decode import decode
from cardsieve.operators.keyed import lookup_join_small_batch, filter_not_null
from cardsieve.operators.payloads import may_exceed_threshold
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import (
    AMOUNT,
    AMOUNT_ALERTS,
    OFFSET,
    OFFSET_PARTITIONING,
    TIMESTAMP_TYPE,
    TRANSACTION_EVENTS,
    TRANSACTIONS,
    TableSpec,
)
from cardsieve.session import materialize, run_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Warehouse
from cardsieve.sources.topics import Topic
from cardsieve.streaming.runner import insert_missing_writer, run_backlog_into_table

ENRICHED_ALERTS = TableSpec(
    "enriched_amount_alerts",
    {
        **dict.fromkeys((OFFSET, "transaction_id", "user_id"), "bigint"),
        "amount": "double",
        "event_time": TIMESTAMP_TYPE,
        "history_count": "bigint",
        "history_max": AMOUNT,
        "known_location": "boolean",
        "earlier_alerts": "bigint",
    },
    (OFFSET,),
    blocks=OFFSET_PARTITIONING,
)


def enriched_alert_writer(
    source: Topic,
    stores: Warehouse,
    destination: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Build a writer for amount alerts enriched with their event time and a snapshot of the user's history.

    The history is aggregated once, when the writer is built, per user and per (user, location). Each
    micro-batch filters these lookup tables to its own users before joining, so they are not shuffled.
    """
    history = filter_not_null(stores.read(TRANSACTIONS), "user_id")
    stored_alerts = stores.read(AMOUNT_ALERTS)
    records = history.selectExpr("user_id", "amount", "false AS is_alert").unionByName(
        filter_not_null(stored_alerts, "user_id").selectExpr(
            "user_id", "true AS is_alert"
        ),
        allowMissingColumns=True,
    )
    user_stats = records.groupBy("user_id").agg(
        count_if(~col("is_alert")).alias("history_count"),
        F.max("amount").alias("history_max"),
        count_if("is_alert").alias("earlier_alerts"),
    )
    user_locations = (
        filter_not_null(history, "location_code")
        .groupBy("user_id", "location_code")
        .agg(lit(True).alias("visited"))
    )
    user_stats, user_locations = run_concurrently(
        stores.spark,
        partial(materialize, user_stats),
        partial(materialize, user_locations),
    )

    def enrich(alerts: DataFrame) -> DataFrame:
        joined = lookup_join_small_batch(
            lookup_join_small_batch(alerts, user_stats, ["user_id"]),
            user_locations,
            ["user_id", "location_code"],
        )
        counts = {
            name: zeroifnull(name) for name in ("history_count", "earlier_alerts")
        }
        return joined.withColumns({**counts, "known_location": holds("visited")})

    alerts = decode(
        source.stream().filter(may_exceed_threshold(rules.amount_threshold))
    ).filter(rules.is_large())
    return insert_missing_writer(
        alerts.drop("payload"), enrich, destination.table(ENRICHED_ALERTS)
    )


def stream_enriched_amount_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish streaming amount alerts with the user's stored history, so that analysts can triage them immediately."""
    data = Folder(spark, data_dir)
    work = Folder.for_work(spark, work_dir)
    writer = enriched_alert_writer(data.topic(TRANSACTION_EVENTS), data, work, rules)
    return run_backlog_into_table(writer, ENRICHED_ALERTS, work)
