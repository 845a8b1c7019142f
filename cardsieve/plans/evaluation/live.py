"""Evaluate the streaming alerts against the transactions they actually cover.

The standard evaluation attributes a frequency alert to the minutes after its window. This module
attributes it to the window itself.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, unix_date, when

from cardsieve.functions.scores import (
    confusion_counts,
    count_where,
    fraud_scores,
    holds,
    precision,
    safe_divide,
    recall,
)
from cardsieve.functions.times import to_day
from cardsieve.operators.detect import window_counts
from cardsieve.operators.keyed import (
    add_membership_flags_unique,
    filter_not_null,
    union_by_name,
)
from cardsieve.operators.trailing import flag_covered_by_alert
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import AMOUNT_ALERTS, FREQUENCY_ALERTS, TRANSACTIONS
from cardsieve.sources.folder import Folder

TREND_DAYS = 7


def score_aligned_windows(
    transactions: DataFrame, frequency_alerts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the streaming frequency alerts against ground truth from both the batch and streaming windows."""
    coverage = _mark_alert_coverage(
        filter_not_null(transactions, "user_id"), frequency_alerts, rules
    )
    counts_by_duration = [
        window_counts(
            coverage, duration, [count_if("is_covered").alias("covered_count")]
        ).agg(
            lit(duration // timedelta(minutes=1)).alias("truth_minutes"),
            *_window_confusion_aggregates(rules)
        )
        for duration in (rules.batch_window, rules.live_window)
    ]
    return union_by_name(counts_by_duration).select("*", *fraud_scores())


def score_by_day(
    transactions: DataFrame,
    amount_alerts: DataFrame,
    frequency_alerts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute daily precision and recall, and rolling seven-day recall, for both streaming detectors."""
    timestamped = filter_not_null(transactions, "txn_time")
    amount_counts = (
        add_membership_flags_unique(
            timestamped, ["transaction_id"], is_alerted=amount_alerts
        )
        .groupBy(to_day("txn_time").alias("txn_date"))
        .agg(
            confusion_counts(holds(rules.is_large()), col("is_alerted")).alias("counts")
        )
        .select("txn_date", lit("stream_amount").alias("detector"), "counts.*")
    )
    coverage = _mark_alert_coverage(timestamped, frequency_alerts, rules)
    frequency_counts = (
        window_counts(
            coverage,
            rules.batch_window,
            [count_if("is_covered").alias("covered_count")],
        )
        .groupBy(to_day("window_start").alias("txn_date"))
        .agg(
            lit("stream_hf_aligned").alias("detector"),
            *_window_confusion_aggregates(rules)
        )
    )

    # Aggregation leaves one row per date and detector, so the window partitions are small.
    rolling_window = (
        Window.partitionBy("detector")
        .orderBy(unix_date("txn_date"))
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    return amount_counts.unionByName(frequency_counts).select(
        "txn_date",
        "detector",
        "tp",
        "fp",
        "fn",
        precision().alias("precision_score"),
        recall().alias("recall_score"),
        safe_divide(
            F.sum("tp").over(rolling_window),
            F.sum(expr("tp + fn")).over(rolling_window),
        ).alias("recall_7d"),
    )


def aligned_frequency_scores(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the streaming frequency alerts on their own windows, against 5- and 15-minute ground truth."""
    data = Folder(spark, data_dir)
    return score_aligned_windows(
        data.read(TRANSACTIONS), data.read(FREQUENCY_ALERTS), rules
    )


def daily_detector_scores(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily precision and recall for both streaming detectors, with rolling seven-day recall."""
    data = Folder(spark, data_dir)
    return score_by_day(
        data.read(TRANSACTIONS),
        data.read(AMOUNT_ALERTS),
        data.read(FREQUENCY_ALERTS),
        rules,
    )


def _mark_alert_coverage(
    transactions: DataFrame, frequency_alerts: DataFrame, rules: Rules
) -> DataFrame:
    return flag_covered_by_alert(
        transactions.select("user_id", "txn_time"),
        frequency_alerts,
        rules.live_window,
        "is_covered",
    )


def _window_confusion_aggregates(rules: Rules) -> list:
    """Build aggregates that count the windows' transactions by true label and alert coverage, excluding null users."""
    true_label = when(col("user_id").isNotNull(), rules.is_frequent())
    covered_count = col("covered_count")
    uncovered_count = expr("txn_count - covered_count")
    return [
        count_where(true_label, covered_count).alias("tp"),
        count_where(~true_label, covered_count).alias("fp"),
        count_where(true_label, uncovered_count).alias("fn"),
        count_where(~true_label, uncovered_count).alias("tn"),
    ]
