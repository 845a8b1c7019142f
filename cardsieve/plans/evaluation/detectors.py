"""Evaluate the streaming and batch detectors, using the rules applied to stored transactions as ground truth."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from cardsieve.functions.scores import f1, precision, safe_divide, recall
from cardsieve.functions.times import seconds
from cardsieve.operators.detect import amount_alerts, frequency_alerts
from cardsieve.operators.labels import (
    DetectorAlerts,
    detector_counts,
    label,
    compute_rule_outcomes,
)
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import (
    AMOUNT_ALERTS,
    BATCH_AMOUNT_ALERTS,
    BATCH_FREQUENCY_ALERTS,
    FREQUENCY_ALERTS,
    TIMESTAMP_TYPE,
    TRANSACTIONS,
    TableSpec,
)
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Warehouse

BOOTSTRAP_RESAMPLES = 20_000

CLASSIFICATION_REPORTS = TableSpec(
    "classification_reports",
    {
        "detector": "string",
        "entry": "string",
        "precision_score": "double",
        "recall_score": "double",
        "f1_score": "double",
        "support": "bigint",
    },
)
CONFUSION_MATRICES = TableSpec(
    "confusion_matrices",
    {
        "detector": "string",
        "true_label": "int",
        "predicted_label": "int",
        "txn_count": "bigint",
    },
)
F1_COMPARISON = TableSpec(
    "f1_comparison",
    {
        "rule_name": "string",
        "stream_f1": "double",
        "batch_f1": "double",
        "only_stream_right": "bigint",
        "only_batch_right": "bigint",
    },
)
TIME_SPAN = TableSpec(
    "time_span",
    {
        "total_txns": "bigint",
        "start_time": TIMESTAMP_TYPE,
        "end_time": TIMESTAMP_TYPE,
        "span_seconds": "double",
        "seconds_per_txn": "double",
    },
)
EVALUATION_TABLES = (
    CLASSIFICATION_REPORTS,
    CONFUSION_MATRICES,
    F1_COMPARISON,
    TIME_SPAN,
)


def load_stored_alerts(
    warehouse: Warehouse, batch_results: Warehouse
) -> DetectorAlerts:
    """Load the streaming alerts from the warehouse and the batch alerts from the output of a batch run."""
    return DetectorAlerts(
        stream_amount=warehouse.read(AMOUNT_ALERTS),
        stream_hf=warehouse.read(FREQUENCY_ALERTS),
        batch_amount=batch_results.read(BATCH_AMOUNT_ALERTS),
        batch_hf=batch_results.read(BATCH_FREQUENCY_ALERTS),
    )


def get_current_alerts(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DetectorAlerts:
    """Load the streaming alerts from the warehouse and compute the batch alerts from the current transactions."""
    transactions = warehouse.read(TRANSACTIONS)
    return DetectorAlerts(
        stream_amount=warehouse.read(AMOUNT_ALERTS),
        stream_hf=warehouse.read(FREQUENCY_ALERTS),
        batch_amount=amount_alerts(transactions, rules),
        batch_hf=frequency_alerts(transactions, rules),
    )


def build_confusion_matrices(outcomes: DataFrame) -> DataFrame:
    """Return the four cells of each detector's confusion matrix, including zero counts."""
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (true_label, predicted_label, txn_count)"
    return detector_counts(outcomes).selectExpr("detector", cells)


def classification_reports(outcomes: DataFrame) -> DataFrame:
    """Compute each detector's per-class precision, recall, F1 and support, their averages, and accuracy."""
    normal_scores = [precision("tn", "fn"), recall("tn", "fp"), f1("tn")]
    normal_support = expr("tn + fp")
    fraud_metrics = [precision(), recall(), f1()]
    fraud_support = expr("tp + fn")
    support = normal_support + fraud_support
    null_score = lit(None).cast("double")

    def build_entry(name: str, scores: list[Column], entry_support: Column) -> Column:
        fields = zip(
            [lit(name), *scores, entry_support],
            list(CLASSIFICATION_REPORTS.columns)[1:],
        )
        return struct(*(value.alias(column) for value, column in fields))

    entries = array(
        build_entry("0", normal_scores, normal_support),
        build_entry("1", fraud_metrics, fraud_support),
        build_entry(
            "accuracy",
            [null_score, null_score, safe_divide(expr("tp + tn"), support)],
            support,
        ),
        build_entry(
            "macro avg",
            [
                (normal + fraud) / 2
                for normal, fraud in zip(normal_scores, fraud_metrics)
            ],
            support,
        ),
        build_entry(
            "weighted avg",
            [
                safe_divide(normal * normal_support + fraud * fraud_support, support)
                for normal, fraud in zip(normal_scores, fraud_metrics)
            ],
            support,
        ),
    )
    return detector_counts(outcomes).select("detector", inline(entries))


def compare_stream_and_batch(outcomes: DataFrame) -> DataFrame:
    """Return the streaming and batch F1 per rule, and how often only one of the two detectors is correct."""
    return outcomes.select(
        when(col("rule") == "amount", "Amount Fraud")
        .otherwise("High Frequency Fraud")
        .alias("rule_name"),
        *(
            f1(f"{mode}.tp", f"{mode}.fp", f"{mode}.fn").alias(f"{mode}_f1")
            for mode in ("stream", "batch")
        ),
        "only_stream_right",
        "only_batch_right",
    )


def time_span(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and event-time range, or no rows if no transaction has a timestamp."""
    bounds = transactions.selectExpr(
        "count(*) total_txns", "min(txn_time) start_time", "max(txn_time) end_time"
    )
    span = seconds(col("end_time") - col("start_time"))
    return bounds.filter("start_time IS NOT NULL").withColumns(
        {"span_seconds": span, "seconds_per_txn": span / col("total_txns")}
    )


def bootstrap_f1(
    outcomes: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute each detector's F1 with a percentile bootstrap confidence interval.

    F1 depends only on the confusion counts, which follow a multinomial distribution under resampling.
    The counts are sampled directly, so the transactions are read once regardless of the number of resamples.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def add_interval(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.zeros((2, batch.num_rows))
            for i, cells in enumerate(batch["cells"].to_pylist()):
                sample_size = sum(cells)
                tp, fp, fn, _ = (
                    np.random.default_rng(seed)
                    .multinomial(
                        sample_size, np.divide(cells, sample_size or 1), num_resamples
                    )
                    .T
                )
                bounds[:, i] = np.quantile(
                    2 * tp / np.maximum(2 * tp + fp + fn, 1), quantiles
                )
            yield batch.append_column("f1_low", pa.array(bounds[0])).append_column(
                "f1_high", pa.array(bounds[1])
            )

    scored = detector_counts(outcomes).select(
        "detector",
        expr("tp + fp + fn + tn").alias("txn_count"),
        f1().alias("f1_score"),
        array("tp", "fp", "fn", "tn").alias("cells"),
    )
    schema = "detector string, txn_count bigint, f1_score double, cells array<bigint>, f1_low double, f1_high double"
    return scored.mapInArrow(add_interval, schema).drop("cells")


def run_evaluation(
    warehouse: Warehouse,
    alerts: DetectorAlerts,
    destination: Warehouse,
    rules: Rules = DEFAULT_RULES,
    transactions: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the four evaluation tables and return the underlying rule outcomes.

    Pass an existing snapshot of the stored ``transactions`` to avoid taking another.
    """
    if transactions is None:
        transactions = warehouse.read(TRANSACTIONS)
    outcomes = materialize(compute_rule_outcomes(transactions, alerts, rules))
    destination.overwrite_all(
        (CLASSIFICATION_REPORTS, classification_reports(outcomes)),
        (CONFUSION_MATRICES, build_confusion_matrices(outcomes)),
        (F1_COMPARISON, compare_stream_and_batch(outcomes)),
        (TIME_SPAN, time_span(transactions)),
    )
    return outcomes


def evaluation_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write all evaluation tables and return precision, recall and F1 for the four detectors."""
    data = Folder(spark, data_dir)
    work = Folder.for_work(spark, work_dir)
    run_evaluation(data, get_current_alerts(data, rules), work, rules)
    return work.read(CLASSIFICATION_REPORTS)


def label_transactions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each stored transaction with both rules' ground-truth labels and the four detectors' predictions."""
    data = Folder(spark, data_dir)
    return label(data.read(TRANSACTIONS), get_current_alerts(data, rules), rules)


def confusion_matrices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count transactions by true and predicted label for each of the four detectors."""
    return build_confusion_matrices(_load_rule_outcomes(Folder(spark, data_dir), rules))


def stream_vs_batch_f1(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the F1 of streaming and batch detection for each rule."""
    return compare_stream_and_batch(_load_rule_outcomes(Folder(spark, data_dir), rules))


def f1_confidence_intervals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a 95% confidence interval for each detector's F1, to separate real differences from noise."""
    return bootstrap_f1(_load_rule_outcomes(Folder(spark, data_dir), rules))


def event_span_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transaction count, the event-time range and the mean seconds per transaction."""
    return time_span(Folder(spark, data_dir).read(TRANSACTIONS))


def _load_rule_outcomes(data: Folder, rules: Rules) -> DataFrame:
    return compute_rule_outcomes(
        data.read(TRANSACTIONS), get_current_alerts(data, rules), rules
    )
