"""Consolidate the alerts from every rule and detector into one current table for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, expr, isnotnull, lit, struct

from cardsieve.functions.scores import holds
from cardsieve.functions.times import interval, window_start
from cardsieve.operators.detect import frequency_alerts
from cardsieve.operators.keyed import filter_not_null, union_by_name
from cardsieve.rules import AMOUNT_REASON, DEFAULT_RULES, FREQUENCY_REASON, Rules
from cardsieve.schemas import (
    AMOUNT,
    AMOUNT_ALERTS,
    FREQUENCY_ALERTS,
    TIMESTAMP_TYPE,
    TRANSACTIONS,
    TableSpec,
)
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Warehouse

ALERT_FEED = TableSpec(
    "alert_feed",
    {
        "rule_name": "string",
        "transaction_id": "bigint",
        "user_id": "bigint",
        "alert_time": TIMESTAMP_TYPE,
        "amount": AMOUNT,
        "reason": "string",
        "seen_live": "boolean",
        "seen_batch": "boolean",
    },
)


def merge_alerts(stores: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per alerted transaction and per alerted (user, live window), flagging the detectors that fired."""
    transactions_df = stores.read(TRANSACTIONS)
    amount_alerts_df = _merge_amount_alerts(
        transactions_df, stores.read(AMOUNT_ALERTS), rules
    )
    frequency_alerts_df = _merge_frequency_alerts(
        transactions_df, stores.read(FREQUENCY_ALERTS), rules
    )
    return union_by_name(
        alerts_df.withColumns({"rule_name": lit(rule_name), "reason": lit(reason)})
        for alerts_df, rule_name, reason in (
            (amount_alerts_df, "amount", AMOUNT_REASON),
            (frequency_alerts_df, "frequency", FREQUENCY_REASON),
        )
    )


def publish_alert_feed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    catalog: str = "default",
) -> DataFrame:
    """Overwrite the catalog table alert_feed with the live and batch alerts of both rules."""
    feed_table = Folder.for_work(spark, work_dir, catalog).table(ALERT_FEED)
    feed_table.overwrite(merge_alerts(Folder(spark, data_dir), rules))
    return spark.read.parquet(feed_table.location())


def _merge_amount_alerts(
    transactions_df: DataFrame, stored_alerts_df: DataFrame, rules: Rules
) -> DataFrame:
    """Merge amount alerts using the transaction's current values, or the live alert's if the transaction is missing."""
    payload = struct("user_id", col("txn_time").alias("alert_time"), "amount")
    current_df = transactions_df.select("transaction_id", payload.alias("current"))
    return (
        current_df.join(
            stored_alerts_df.select("transaction_id", payload.alias("live")),
            "transaction_id",
            "full",
        )
        .withColumns(
            {
                "seen_live": isnotnull("live"),
                "seen_batch": holds(rules.is_large("current.amount")),
            }
        )
        .filter("seen_live OR seen_batch")
        .withColumn("best", coalesce("current", "live"))
        .select("transaction_id", "best.*", "seen_live", "seen_batch")
    )


def _merge_frequency_alerts(
    transactions_df: DataFrame, stored_alerts_df: DataFrame, rules: Rules
) -> DataFrame:
    """Merge frequency alerts, timestamping batch alerts like live ones: at the end of the enclosing live window."""
    live_window_end = window_start("window_start", rules.live_window) + interval(
        rules.live_window
    )
    flagged_windows_df = frequency_alerts(transactions_df, rules)
    batch_df = flagged_windows_df.select(
        "user_id", live_window_end.alias("alert_time"), lit(False).alias("is_live")
    )
    live_df = filter_not_null(stored_alerts_df, "alert_time").selectExpr(
        "user_id", "alert_time", "true AS is_live"
    )
    grouped_alerts = batch_df.unionByName(live_df).groupBy("user_id", "alert_time")
    return grouped_alerts.agg(
        bool_or("is_live").alias("seen_live"),
        expr("bool_or(NOT is_live)").alias("seen_batch"),
    )
