"""Calibration and feature attribution for the classifier's scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cardsieve.functions.times import moment
from cardsieve.operators.keyed import filter_not_null, union_by_name
from cardsieve.plans.evaluation.verdicts import join_review_probabilities
from cardsieve.plans.learning.classifier import (
    TRAINING_CUTOFF,
    fraud_classifier,
    train_and_score,
    build_transaction_model,
)
from cardsieve.plans.learning.features import add_user_history
from cardsieve.plans.learning.model import FraudModel
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import REVIEW_CHANCES, TRANSACTIONS, VERDICTS
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

CALIBRATION_BINS = 10
REASONS_PER_ALERT = 3

# Maps each analyst-facing reason to the name prefixes of its features.
FEATURE_GROUPS = {
    "size of the amount": ("log_amount", "is_not_positive"),
    "round amount": ("is_whole_hundreds",),
    "just below the threshold": ("is_just_below_threshold",),
    "time of day": ("clock_",),
    "length of history": ("log_history",),
    "amount against habit": ("habit_distance",),
    "pace of payments": ("pace", "follows_closely"),
    "location": ("location_risk",),
}


def compute_calibration_curve(
    scores: DataFrame, verdicts: DataFrame, review_probabilities: DataFrame
) -> DataFrame:
    """Return the mean score and the fraud rate among reviewed transactions for ten equal-width score bins.

    Suspicious transactions are reviewed more often, so the corrected rate weights each by ``1 / review_chance``.
    """
    score_bin = least(
        floor(col("fraud_score") * CALIBRATION_BINS), lit(CALIBRATION_BINS - 1)
    )
    with_verdicts = scores.withColumn("band", score_bin).join(
        join_review_probabilities(verdicts, review_probabilities),
        "transaction_id",
        "left",
    )
    weight = 1 / col("review_chance")
    return (
        union_by_name(
            [
                with_verdicts,
                scores.sparkSession.range(CALIBRATION_BINS, numPartitions=1).toDF(
                    "band"
                ),
            ]
        )
        .groupBy(col("band").cast("int").alias("score_band"))
        .agg(
            count("fraud_score").alias("txn_count"),
            avg("fraud_score").alias("mean_score"),
            count("is_fraud").alias("reviewed_count"),
            count_if("is_fraud").alias("fraud_count"),
            zeroifnull(F.sum(weight)).alias("reviewed_weight"),
            zeroifnull(F.sum(when(col("is_fraud"), weight))).alias("fraud_weight"),
        )
        .withColumn("observed_rate", try_divide("fraud_count", "reviewed_count"))
        .withColumn("corrected_rate", try_divide("fraud_weight", "reviewed_weight"))
        .withColumn("calibration_gap", col("mean_score") - col("corrected_rate"))
    )


def explain_scores(
    model: FraudModel, transactions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the feature groups that raise each flagged transaction's log-odds most, relative to the mean.

    The model is linear, so the contributions are exact and sum to the total difference. The top
    reason is always returned, and the others only if their contribution is positive.
    """
    log_odds = materialize(
        model.log_odds_by_input(transactions, FEATURE_GROUPS).select(
            "transaction_id", *FEATURE_GROUPS
        )
    )
    mean_log_odds = log_odds.agg(
        *(zeroifnull(avg(name)).alias(name) for name in FEATURE_GROUPS)
    ).first()
    contributions = [
        struct(
            (col(name) - mean_log_odds[name]).alias("contribution"),
            lit(name).alias("reason"),
        )
        for name in FEATURE_GROUPS
    ]
    top_reasons = F.slice(
        sort_array(array(*contributions), asc=False), 1, REASONS_PER_ALERT
    )
    return (
        log_odds.join(scores.filter("predicted"), "transaction_id")
        .select("transaction_id", "fraud_score", posexplode(top_reasons))
        .filter("pos = 0 OR col.contribution > 0")
        .selectExpr(
            "transaction_id",
            "fraud_score",
            "pos + 1 AS reason_rank",
            "col.reason",
            "col.contribution",
        )
    )


def fraud_score_calibration(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Compare the classifier's scores with the held-out fraud rate, corrected for review selection bias."""
    data = Folder(spark, data_dir)
    scores = fraud_classifier(spark, data_dir, work_dir, rules, cutoff)
    return compute_calibration_curve(
        scores, data.read(VERDICTS), data.read(REVIEW_CHANCES)
    )


def fraud_score_reasons(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the top contributing feature groups for each flagged transaction, as reason codes for model alerts."""
    data = Folder(spark, data_dir)
    work = Folder.for_work(spark, work_dir)
    transactions = data.read(TRANSACTIONS)
    scores = train_and_score(transactions, data.read(VERDICTS), cutoff, work, rules)
    scoring_input = add_user_history(filter_not_null(transactions, "txn_time")).filter(
        col("txn_time") >= moment(cutoff)
    )
    return explain_scores(build_transaction_model(work, rules), scoring_input, scores)
