"""Train a classifier on historical verdicts to rank later transactions by fraud risk."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from cardsieve.functions.scores import confusion_counts, fraud_scores
from cardsieve.functions.times import moment
from cardsieve.operators.detect import with_rule_flags
from cardsieve.operators.keyed import filter_not_null
from cardsieve.plans.learning.features import (
    velocity_features,
    payment_features,
    add_user_history,
)
from cardsieve.plans.learning.model import FraudModel
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTION_KEY, TRANSACTIONS, VERDICTS, TableSpec
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

TRAINING_CUTOFF = datetime(2026, 2, 23)
DECISION_THRESHOLD = 0.5

FRAUD_SCORES = TableSpec(
    "fraud_scores",
    {"transaction_id": "bigint", "fraud_score": "double", "predicted": "boolean"},
    TRANSACTION_KEY,
)
HELD_OUT_SCORES = TableSpec(
    "held_out_scores",
    {
        "detector": "string",
        **dict.fromkeys(("tp", "fp", "fn", "tn"), "bigint"),
        **dict.fromkeys(("precision_score", "recall_score", "f1_score"), "double"),
    },
)


def build_transaction_model(folder: Folder, rules: Rules = DEFAULT_RULES) -> FraudModel:
    """Return the classifier backed by ``folder``. It scores the output of ``add_user_history``."""
    return FraudModel(folder, payment_features(rules) | velocity_features())


def train_and_score(
    transactions: DataFrame,
    verdicts: DataFrame,
    cutoff: datetime,
    destination: Folder,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on transactions made and labeled before ``cutoff``, and score every transaction at or after it.

    Writes the model, the scores, and the held-out metrics for the model and the two rules
    to ``destination``.
    """
    is_before_cutoff = col("txn_time") < moment(cutoff)
    is_labeled = isnotnull("is_fraud")
    with_verdicts = add_user_history(filter_not_null(transactions, "txn_time")).join(
        verdicts, "transaction_id", "left"
    )
    dataset = materialize(with_verdicts.filter(~is_before_cutoff | is_labeled))
    model = build_transaction_model(destination, rules)
    model.fit(dataset.filter(is_before_cutoff & (col("reviewed_at") < moment(cutoff))))

    scored = model.score(dataset.filter(~is_before_cutoff)).withColumn(
        "predicted", col("fraud_score") >= DECISION_THRESHOLD
    )
    recent = transactions.filter(col("txn_time") >= moment(cutoff - rules.batch_window))
    held_out = with_rule_flags(scored.filter(is_labeled), recent, rules)
    destination.overwrite_all(
        (FRAUD_SCORES, scored), (HELD_OUT_SCORES, _compare_with_rules(held_out))
    )
    return destination.read(FRAUD_SCORES)


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return fraud scores for transactions at or after ``cutoff``, from a model trained only on earlier verdicts."""
    data = Folder(spark, data_dir)
    work = Folder.for_work(spark, work_dir)
    return train_and_score(
        data.read(TRANSACTIONS), data.read(VERDICTS), cutoff, work, rules
    )


def _compare_with_rules(held_out: DataFrame) -> DataFrame:
    flags = {
        "model": "predicted",
        "amount_rule": "is_large",
        "frequency_rule": "in_burst",
    }
    counts = held_out.agg(
        *(
            confusion_counts(col("is_fraud"), col(flag)).alias(name)
            for name, flag in flags.items()
        )
    )
    by_detector = counts.unpivot([], list(flags), "detector", "counts").select(
        "detector", "counts.*"
    )
    return by_detector.select("*", *fraud_scores())
