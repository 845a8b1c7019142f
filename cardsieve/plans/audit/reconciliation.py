"""Reconcile the streaming detector's output with the rules applied to the stored transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from cardsieve.functions.money import total
from cardsieve.functions.scores import holds
from cardsieve.functions.times import to_day, interval, window_start
from cardsieve.operators.keyed import filter_not_null
from cardsieve.operators.ordered import Ordering, RunningAggregate
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import (
    AMOUNT_ALERTS,
    FREQUENCY_ALERTS,
    TRANSACTIONS,
    VALID_TRANSACTIONS,
)
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

MIN_OUTAGE_LENGTH = 5


def reconcile_amount_alerts(
    transactions: DataFrame, alerts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one finding per transaction id on which the amount rule and the alert store disagree.

    The finding is 'missed' if there is no alert, 'orphan' if there is no transaction, 'stale' if the amount
    no longer exceeds the threshold, and 'amount_differs' if the alert has a different amount.
    """
    txn_amounts = transactions.selectExpr(
        "transaction_id", "amount AS txn_amount", "true AS is_stored"
    )
    alert_amounts = alerts.selectExpr(
        "transaction_id", "amount AS alert_amount", "true AS is_alerted"
    )
    is_large = holds(rules.is_large("txn_amount"))
    # Most transactions are neither large nor alerted. The semi-join can drop them without a shuffle,
    # which the full join cannot.
    no_longer_large = txn_amounts.filter(~is_large).join(
        alert_amounts, "transaction_id", "left_semi"
    )
    candidates = txn_amounts.filter(is_large).unionByName(no_longer_large)
    finding = (
        when(col("is_alerted").isNull(), "missed")
        .when(col("is_stored").isNull(), "orphan")
        .when(~is_large, "stale")
        .when(expr("alert_amount IS DISTINCT FROM txn_amount"), "amount_differs")
    )
    joined = candidates.join(alert_amounts, "transaction_id", "full")
    return filter_not_null(
        joined.select(
            "transaction_id", finding.alias("finding"), "txn_amount", "alert_amount"
        ),
        "finding",
    )


def reconcile_frequency_alerts(
    transactions: DataFrame, alerts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one finding per user and streaming window that exceeds the frequency threshold or has a stored alert.

    Transactions and alerts are unioned and counted in a single aggregation to avoid a join.
    """
    window_end = window_start("txn_time", rules.live_window) + interval(
        rules.live_window
    )
    txn_windows = filter_not_null(transactions, "user_id", "txn_time").select(
        "user_id", window_end.alias("window_end"), lit(False).alias("is_alert")
    )
    alert_windows = filter_not_null(alerts, "user_id", "alert_time").selectExpr(
        "user_id", "alert_time AS window_end", "true AS is_alert", "txn_count"
    )
    windows = (
        txn_windows.unionByName(alert_windows, allowMissingColumns=True)
        .groupBy("user_id", "window_end")
        .agg(
            count_if(~col("is_alert")).alias("stored_count"),
            count_if("is_alert").alias("alert_rows"),
            F.max("txn_count").alias("alert_count"),
        )
    )
    is_flagged = rules.is_frequent("stored_count")
    is_alerted = col("alert_rows") > 0
    finding = (
        when(~is_alerted, "missed")
        .when(~is_flagged, "unsupported")
        .when(expr("alert_count IS DISTINCT FROM stored_count"), "count_differs")
        .otherwise("matched")
    )
    return windows.filter(is_flagged | is_alerted).withColumn("finding", finding)


def reconcile_valid_store(
    transactions: DataFrame, valid_txns: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one finding per valid-store record that no longer matches its transaction.

    The valid store keeps only the first version of a record, so it never receives corrections. The finding is
    the first that applies: 'orphan' if there is no transaction, 'now_large' if its amount is above the threshold,
    'amount_differs', or 'details_differ' if the user, time or location changed.
    """
    details_expr = "struct(user_id, txn_time, location_code)"
    original = valid_txns.selectExpr(
        "transaction_id", "amount AS passed_amount", f"{details_expr} AS passed_details"
    )
    current = transactions.selectExpr(
        "transaction_id", "amount AS txn_amount", f"{details_expr} AS txn_details"
    )
    finding = (
        when(col("txn_details").isNull(), "orphan")
        .when(rules.is_large("txn_amount"), "now_large")
        .when(expr("passed_amount IS DISTINCT FROM txn_amount"), "amount_differs")
        .when(expr("passed_details IS DISTINCT FROM txn_details"), "details_differ")
    )
    joined = original.join(current, "transaction_id", "left").withColumn(
        "finding", finding
    )
    return filter_not_null(joined, "finding").select(
        "transaction_id", "finding", "txn_amount", "passed_amount"
    )


def audit_routes(
    transactions: DataFrame,
    valid_txns: DataFrame,
    alerts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the transactions in the valid store, the alert store, both or neither, per day and expected route."""
    with_flags = _with_exists_flag(
        _with_exists_flag(transactions, valid_txns, "in_valid"), alerts, "in_alerts"
    )
    in_valid = col("in_valid")
    in_alerts = col("in_alerts")
    in_neither = ~in_valid & ~in_alerts
    return with_flags.groupBy(
        to_day("txn_time").alias("txn_date"), rules.route().alias("expected_route")
    ).agg(
        count("*").alias("txn_count"),
        count_if(in_valid & ~in_alerts).alias("only_valid"),
        count_if(~in_valid & in_alerts).alias("only_alert"),
        count_if(in_valid & in_alerts).alias("in_both"),
        count_if(in_neither).alias("in_neither"),
        total(when(in_neither, col("amount"))).alias("unrouted_amount"),
    )


def find_outages(
    transactions: DataFrame,
    alerts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_length: int = MIN_OUTAGE_LENGTH,
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive large transactions, in time order, with no alert.

    This is a gaps-and-islands query: missed transactions in one run share the same running count of alerted ones.
    """
    large_txns = (
        filter_not_null(transactions, "txn_time")
        .filter(rules.is_large())
        .select("transaction_id", "txn_time", "amount")
    )
    large_txns = materialize(_with_exists_flag(large_txns, alerts, "is_alerted"))
    time_ordering = Ordering.balanced(large_txns, ["txn_time", "transaction_id"])
    runs = (
        time_ordering.accumulate(
            large_txns, run=RunningAggregate("sum", col("is_alerted").cast("int"))
        )
        .filter("NOT is_alerted")
        .groupBy("run")
        .agg(
            F.min(struct("txn_time", "transaction_id"))["transaction_id"].alias(
                "first_transaction_id"
            ),
            F.min("txn_time").alias("start_time"),
            F.max("txn_time").alias("end_time"),
            count("*").alias("missed_count"),
            total("amount").alias("missed_amount"),
        )
    )
    return runs.filter(col("missed_count") >= min_length).drop("run")


def amount_alert_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report every mismatch between the stored amount alerts and the current transactions."""
    folder = Folder(spark, data_dir)
    return reconcile_amount_alerts(
        folder.read(TRANSACTIONS), folder.read(AMOUNT_ALERTS), rules
    )


def frequency_alert_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the stored frequency alerts with recomputed window counts."""
    folder = Folder(spark, data_dir)
    return reconcile_frequency_alerts(
        folder.read(TRANSACTIONS), folder.read(FREQUENCY_ALERTS), rules
    )


def valid_store_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report transactions corrected after being routed as valid, especially those now above the amount threshold."""
    folder = Folder(spark, data_dir)
    return reconcile_valid_store(
        folder.read(TRANSACTIONS), folder.read(VALID_TRANSACTIONS), rules
    )


def routing_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each day's transactions reached exactly one of the valid store and the alert store."""
    folder = Folder(spark, data_dir)
    return audit_routes(
        folder.read(TRANSACTIONS),
        folder.read(VALID_TRANSACTIONS),
        folder.read(AMOUNT_ALERTS),
        rules,
    )


def stream_outage_periods(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Infer streaming detector outages from long runs of large transactions without an alert."""
    folder = Folder(spark, data_dir)
    return find_outages(folder.read(TRANSACTIONS), folder.read(AMOUNT_ALERTS), rules)


def _with_exists_flag(
    transactions: DataFrame, store: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the transaction id exists in ``store``.

    Ids are unique on both sides, so a plain join has no skew and the next join reuses its shuffle.
    """
    stored_ids = store.select("transaction_id", lit(True).alias(flag_col))
    return transactions.join(stored_ids, "transaction_id", "left").withColumn(
        flag_col, holds(flag_col)
    )
