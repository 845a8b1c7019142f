"""Evaluate the rules against analyst verdicts, a ground truth that is not derived from the rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from cardsieve.functions.money import total
from cardsieve.functions.scores import confusion_counts, fraud_scores
from cardsieve.operators.detect import with_rule_flags
from cardsieve.operators.keyed import filter_not_null
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTIONS, VERDICTS
from cardsieve.sources.folder import Folder


def join_verdicts(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Inner join to the non-null verdicts on transaction_id, adding is_fraud and reviewed_at."""
    return df.join(filter_not_null(verdicts, "is_fraud"), "transaction_id")


def join_review_probabilities(
    verdicts: DataFrame, review_probabilities: DataFrame
) -> DataFrame:
    """Join non-null verdicts to their ``review_chance``, keeping only probabilities in (0, 1] for weighting."""
    return join_verdicts(
        review_probabilities.filter("review_chance > 0 AND review_chance <= 1"),
        verdicts,
    )


def score_rules(
    transactions: DataFrame, verdicts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute confusion counts, metrics and the missed fraud amount for each rule and their OR/AND combinations."""
    labeled = with_rule_flags(
        join_verdicts(transactions, verdicts), transactions, rules
    )
    is_fraud = col("is_fraud")
    is_large = col("is_large")
    in_burst = col("in_burst")
    flags = {
        "amount": is_large,
        "frequency": in_burst,
        "either": is_large | in_burst,
        "both": is_large & in_burst,
    }
    aggregates = [
        struct(
            confusion_counts(is_fraud, flag).alias("counts"),
            total(when(is_fraud & ~flag, col("amount"))).alias("missed_amount"),
        ).alias(name)
        for name, flag in flags.items()
    ]
    return (
        labeled.agg(*aggregates)
        .unpivot([], list(flags), "rule_name", "result")
        .select("rule_name", "result.counts.*", "result.missed_amount")
        .select("rule_name", "tp", "fp", "fn", "tn", *fraud_scores(), "missed_amount")
    )


def rules_vs_reviews(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the two rules and their combinations against analyst verdicts."""
    data = Folder(spark, data_dir)
    return score_rules(data.read(TRANSACTIONS), data.read(VERDICTS), rules)
