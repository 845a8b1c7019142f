"""Ground-truth labels and predictions for the four detectors, per transaction and aggregated."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit

from cardsieve.functions.scores import confusion_counts, count_where, holds
from cardsieve.functions.times import window_start
from cardsieve.operators.detect import USER_WINDOW_KEY, window_counts
from cardsieve.operators.keyed import (
    lookup_join,
    add_membership_flags,
    add_membership_flags_unique,
    filter_not_null,
    union_by_name,
)
from cardsieve.rules import DEFAULT_RULES, Rules

LABEL_COLUMNS = (
    "is_fraud_amount",
    "is_fraud_hf",
    "stream_pred_amount",
    "stream_pred_hf",
    "batch_pred_amount",
    "batch_pred_hf",
)
_WINDOW_FLAGS = ("in_burst", "stream_pred_hf", "batch_pred_hf")


@dataclass(frozen=True)
class DetectorAlerts:
    """The alerts emitted by each of the four detectors."""

    stream_amount: DataFrame
    stream_hf: DataFrame
    batch_amount: DataFrame
    batch_hf: DataFrame


def label(
    transactions: DataFrame, alerts: DetectorAlerts, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add time_window, plus the two ground-truth labels and four predictions as 1 or 0.

    Ground truth comes from the rules themselves, so the batch amount detector is perfect by construction.
    The frequency label is null if the user or time is null. A batch frequency alert identifies only a user
    and flags all of that user's transactions. A streaming alert flags the batch window containing its
    timestamp. That timestamp is the end of the alert's own window, so it flags the minutes after the burst.
    """
    windowed = _with_amount_labels(transactions, alerts, rules).withColumn(
        "window_start", window_start("txn_time", rules.batch_window)
    )
    joined = lookup_join(
        windowed, _find_flagged_windows(transactions, alerts, rules), USER_WINDOW_KEY
    )
    labelled = joined.withColumns(
        {flag: holds(flag) for flag in _WINDOW_FLAGS}
    ).withColumn(
        "is_fraud_hf",
        expr(
            "CASE WHEN user_id IS NOT NULL AND txn_time IS NOT NULL THEN in_burst END"
        ),
    )
    return labelled.selectExpr(
        *transactions.columns,
        "window_start AS time_window",
        *(f"int({name}) AS {name}" for name in LABEL_COLUMNS),
    )


def compute_rule_outcomes(
    transactions: DataFrame, alerts: DetectorAlerts, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the labels defined by ``label`` into one row per ``rule`` ('amount' and 'hf').

    ``stream`` and ``batch`` hold the confusion counts of the rule's two detectors. Frequency labels are joined
    to pre-aggregated counts instead of transactions: first per window, then to at most four rows per user.
    """
    windows = window_counts(
        filter_not_null(transactions, "user_id"), rules.batch_window
    )
    user_counts = (
        add_membership_flags_unique(
            windows,
            USER_WINDOW_KEY,
            stream_pred_hf=_get_stream_alert_windows(alerts, rules),
        )
        .groupBy("user_id", "stream_pred_hf", rules.is_frequent().alias("is_fraud_hf"))
        .agg(F.sum("txn_count").alias("txn_count"))
    )
    return _aggregate_outcomes(
        _with_amount_labels(transactions, alerts, rules), "amount", 1
    ).unionByName(
        _aggregate_outcomes(
            add_membership_flags(
                user_counts, ["user_id"], batch_pred_hf=alerts.batch_hf
            ),
            "hf",
            col("txn_count"),
        )
    )


def detector_counts(outcomes: DataFrame) -> DataFrame:
    """Unpivot the output of ``compute_rule_outcomes`` into one row per detector with tp, fp, fn and tn."""
    by_mode = outcomes.unpivot("rule", ["stream", "batch"], "mode", "counts")
    return by_mode.select(concat_ws("_", "mode", "rule").alias("detector"), "counts.*")


def _with_amount_labels(
    transactions: DataFrame, alerts: DetectorAlerts, rules: Rules
) -> DataFrame:
    return add_membership_flags_unique(
        transactions.withColumn("is_fraud_amount", holds(rules.is_large())),
        ["transaction_id"],
        stream_pred_amount=alerts.stream_amount,
        batch_pred_amount=alerts.batch_amount,
    )


def _find_flagged_windows(
    transactions: DataFrame, alerts: DetectorAlerts, rules: Rules
) -> DataFrame:
    """Return one row per user and window with at least one frequency flag set.

    Batch alerts are joined to the user's windows, whose number is bounded by the time range, and to the null
    window for transactions without a time. This avoids shuffling transactions by user alone.
    """
    windows = filter_not_null(
        window_counts(transactions, rules.batch_window), "user_id"
    )
    stream_flags = add_membership_flags_unique(
        windows,
        USER_WINDOW_KEY,
        stream_pred_hf=_get_stream_alert_windows(alerts, rules),
    )
    window_flags = add_membership_flags(
        stream_flags.withColumn("in_burst", rules.is_frequent()),
        ["user_id"],
        batch_pred_hf=alerts.batch_hf,
    )
    null_window_flags = (
        filter_not_null(alerts.batch_hf, "user_id")
        .selectExpr("user_id", "true AS batch_pred_hf")
        .distinct()
    )
    return union_by_name(
        [window_flags.filter(" OR ".join(_WINDOW_FLAGS)), null_window_flags]
    ).select(*USER_WINDOW_KEY, *_WINDOW_FLAGS)


def _get_stream_alert_windows(alerts: DetectorAlerts, rules: Rules) -> DataFrame:
    return alerts.stream_hf.withColumn(
        "window_start", window_start("alert_time", rules.batch_window)
    )


def _aggregate_outcomes(
    labelled: DataFrame, rule: str, weight: Column | int
) -> DataFrame:
    actual, stream_pred, batch_pred = (
        col(f"{prefix}_{rule}") for prefix in ("is_fraud", "stream_pred", "batch_pred")
    )
    return labelled.agg(
        lit(rule).alias("rule"),
        confusion_counts(actual, stream_pred, weight).alias("stream"),
        confusion_counts(actual, batch_pred, weight).alias("batch"),
        count_where((stream_pred == actual) & (batch_pred != actual), weight).alias(
            "only_stream_right"
        ),
        count_where((batch_pred == actual) & (stream_pred != actual), weight).alias(
            "only_batch_right"
        ),
    )
