"""Build cases from raw alerts: evidence summaries, episodes, subsequent payments and throttled notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct

from cardsieve.functions.money import total
from cardsieve.functions.times import interval, count_whole_units, window_start
from cardsieve.operators.cooldown import throttle_notifications
from cardsieve.operators.detect import window_counts
from cardsieve.operators.keyed import lookup_join, filter_not_null, union_by_name
from cardsieve.operators.ordered import Ordering, RunningAggregate, MergeableAggregate
from cardsieve.operators.trailing import compute_trailing_totals
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import FREQUENCY_ALERTS, TOTAL_TYPE, TRANSACTIONS
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

HOLD_PERIOD = timedelta(hours=24)
COOLDOWN_PERIOD = timedelta(minutes=15)


def summarise_evidence(
    transactions_df: DataFrame, alerts_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise the user's transactions in the trailing window that ends at each distinct frequency alert."""
    sort_key = struct("time", "transaction_id")
    evidence_df = compute_trailing_totals(
        filter_not_null(transactions_df, "user_id", "txn_time").withColumnRenamed(
            "txn_time", "time"
        ),
        filter_not_null(alerts_df, "user_id", "alert_time").withColumnRenamed(
            "alert_time", "moment"
        ),
        rules.live_window,
        totals={
            "evidence_count": MergeableAggregate("sum", lit(1)),
            "large_count": MergeableAggregate("sum", rules.is_large().cast("int")),
            "total_amount": MergeableAggregate("sum", col("amount")),
            "first": MergeableAggregate("min", sort_key),
            "last": MergeableAggregate("max", sort_key),
        },
        distinct={"location_count": "location_code"},
    )
    return evidence_df.select(
        "user_id",
        col("moment").alias("alert_time"),
        "evidence_count",
        "large_count",
        "location_count",
        col("total_amount").cast(TOTAL_TYPE),
        col("first.transaction_id").alias("first_transaction_id"),
        col("last.transaction_id").alias("last_transaction_id"),
    )


def merge_into_episodes(
    transactions_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge each user's consecutive flagged windows into episodes. As in the detector, null ids count as one user.

    Only flagged windows are sorted per user, and there are at most 288 of them per user per day.
    """
    window_duration = interval(rules.batch_window)
    windows_df = window_counts(
        transactions_df, rules.batch_window, [F.sum("amount").alias("amount")]
    )
    # Gaps and islands: window_start - duration * row number is constant within an episode, so it is the group key.
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("window_start")
    )
    return (
        windows_df.filter(rules.is_frequent())
        .withColumn("chain", col("window_start") - window_duration * row_number)
        .groupBy("user_id", "chain")
        .agg(
            F.min("window_start").alias("episode_start"),
            (F.max("window_start") + window_duration).alias("episode_end"),
            count("*").alias("window_count"),
            F.sum("txn_count").alias("txn_count"),
            F.max("txn_count").alias("peak_count"),
            total("amount").alias("total_amount"),
        )
        .drop("chain")
    )


def find_payments_during_hold(
    transactions_df: DataFrame,
    alerts_df: DataFrame,
    hold_period: timedelta = HOLD_PERIOD,
) -> DataFrame:
    """Return payments made less than ``hold_period`` after the user's latest frequency alert, with that alert.

    This is an as-of join. Alerts and candidate payments are unioned into one timeline and the latest
    alert time is forward-filled, so each payment matches at most one alert.
    """
    distinct_alerts_df = (
        filter_not_null(alerts_df, "user_id", "alert_time")
        .select("user_id", "alert_time")
        .distinct()
    )
    covered_buckets = explode(
        array("bucket", col("bucket") + interval(hold_period))
    ).alias("bucket")
    hold_buckets_df = (
        distinct_alerts_df.withColumn("bucket", window_start("alert_time", hold_period))
        .select("user_id", covered_buckets)
        .distinct()
    )
    payments_df = filter_not_null(transactions_df, "user_id", "txn_time").withColumn(
        "bucket", window_start("txn_time", hold_period)
    )
    candidates_df = lookup_join(
        payments_df, hold_buckets_df, hold_buckets_df.columns, "left_semi"
    ).select("transaction_id", "user_id", "amount", "txn_time")

    # Alerts have a null transaction_id, so they sort before payments with the same timestamp.
    timeline_df = materialize(
        union_by_name(
            [
                candidates_df,
                distinct_alerts_df.withColumn("txn_time", col("alert_time")),
            ]
        )
    )
    time_ordering = Ordering.balanced(
        timeline_df, ["txn_time", "transaction_id"], per="user_id"
    )
    filled_df = filter_not_null(
        time_ordering.accumulate(
            timeline_df, latest=RunningAggregate("max", col("alert_time"))
        ),
        "transaction_id",
    )
    elapsed = col("txn_time") - col("latest")
    return filled_df.filter(elapsed < interval(hold_period)).select(
        *candidates_df.columns,
        col("latest").alias("alert_time"),
        count_whole_units(elapsed, timedelta(seconds=1)).alias("seconds_after"),
    )


def build_amount_notifications(
    transactions_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    cooldown: timedelta = COOLDOWN_PERIOD,
) -> DataFrame:
    """Throttle amount alerts to one notification per user per ``cooldown``, aggregating suppressed alerts into it."""
    return throttle_notifications(
        filter_not_null(transactions_df, "user_id", "txn_time").filter(
            rules.is_large()
        ),
        cooldown,
    )


def frequency_alert_evidence(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each stored frequency alert with a summary of the transactions that triggered it."""
    data_folder = Folder(spark, data_dir)
    return summarise_evidence(
        data_folder.read(TRANSACTIONS), data_folder.read(FREQUENCY_ALERTS), rules
    )


def frequency_episodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge each user's consecutive flagged windows into one case, with its time range and counts."""
    return merge_into_episodes(Folder(spark, data_dir).read(TRANSACTIONS), rules)


def transactions_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that a one-day hold after each frequency alert would have blocked."""
    data_folder = Folder(spark, data_dir)
    return find_payments_during_hold(
        data_folder.read(TRANSACTIONS), data_folder.read(FREQUENCY_ALERTS)
    )


def amount_alert_cooldown(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return at most one amount notification per user every 15 minutes, with suppressed alerts aggregated into it."""
    return build_amount_notifications(Folder(spark, data_dir).read(TRANSACTIONS), rules)
