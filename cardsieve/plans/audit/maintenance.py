"""Maintenance jobs for the two alert stores. Each job is idempotent and updates its store in a single write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, min_by, struct

from cardsieve.operators.detect import amount_alerts
from cardsieve.operators.keyed import filter_not_null
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import AMOUNT_ALERTS, FREQUENCY_ALERTS, OFFSET, TRANSACTIONS
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Warehouse


def repair_alert_store(
    warehouse: Warehouse, transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill missed amount alerts and null timestamps, and return the upserted rows with a ``repair`` column."""
    store = warehouse.table(AMOUNT_ALERTS)
    alerts = store.read()
    txn_times = filter_not_null(transactions, "txn_time").select(
        "transaction_id", "txn_time"
    )
    backfilled_alerts = (
        alerts.filter("txn_time IS NULL")
        .drop("txn_time")
        .join(txn_times, "transaction_id")
    )
    missed_alerts = amount_alerts(transactions, rules).join(
        alerts, "transaction_id", "left_anti"
    )
    repairs = materialize(
        backfilled_alerts.withColumn("repair", lit("time_filled")).unionByName(
            missed_alerts.withColumn("repair", lit("inserted")),
            allowMissingColumns=True,
        )
    )
    store.upsert(repairs)
    return repairs


def deduplicate_frequency_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the alert with the highest count per user and alert time, adding the group size as ``copies``.

    Ties are broken by the smallest reason, and nulls sort last. Alerts with a null user or time are all kept.
    """
    has_dedup_key = col("user_id").isNotNull() & col("alert_time").isNotNull()
    # Bitwise NOT reverses the sort order of the counts and, unlike negation, cannot overflow.
    sort_key = expr("struct(txn_count IS NULL, ~txn_count, reason IS NULL, reason)")
    deduplicated = (
        alerts.filter(has_dedup_key)
        .groupBy("user_id", "alert_time")
        .agg(
            min_by(struct(*alerts.columns), sort_key).alias("kept"),
            count("*").alias("copies"),
        )
        .select("kept.*", "copies")
    )
    return deduplicated.unionByName(
        alerts.filter(~has_dedup_key).withColumn("copies", lit(1))
    )


def compact_alert_store(warehouse: Warehouse) -> DataFrame:
    """Overwrite the frequency-alert store with one alert per user and window, and return its rows with ``copies``.

    The offsets of the dropped duplicates are retired first, so that a replay does not append them again.
    """
    store = warehouse.table(FREQUENCY_ALERTS)
    alerts = store.snapshot()
    compacted = materialize(deduplicate_frequency_alerts(alerts))
    warehouse.retire(
        FREQUENCY_ALERTS,
        filter_not_null(alerts, OFFSET).join(compacted, OFFSET, "left_anti"),
    )
    store.overwrite(compacted)
    return compacted.select(*FREQUENCY_ALERTS.columns, "copies")


def repair_amount_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill a copy of the amount-alert store with missed alerts and the timestamps missing from alert messages."""
    folder = Folder(spark, data_dir)
    working_copy = folder.working_copy(AMOUNT_ALERTS)
    repairs = repair_alert_store(working_copy, folder.read(TRANSACTIONS), rules).select(
        "transaction_id", "repair"
    )
    return (
        working_copy.read(AMOUNT_ALERTS)
        .join(repairs, "transaction_id", "left")
        .fillna({"repair": "unchanged"})
    )


def compact_frequency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a copy of the append-only frequency-alert store with one alert per user and window."""
    return compact_alert_store(Folder(spark, data_dir).working_copy(FREQUENCY_ALERTS))
