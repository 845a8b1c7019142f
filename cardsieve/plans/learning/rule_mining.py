"""Mine interpretable rules from past verdicts as candidates to complement the two fixed rules."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cardsieve.functions.times import moment
from cardsieve.operators.detect import with_rule_flags
from cardsieve.operators.keyed import lookup_join, filter_not_null
from cardsieve.plans.evaluation.verdicts import join_verdicts
from cardsieve.plans.learning.classifier import TRAINING_CUTOFF
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTIONS, VERDICTS
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

MIN_MATCHES = 20
MIN_PRECISION = 0.5
TINY_AMOUNT, SMALL_AMOUNT = 100, 10_000
HOURS_PER_DAY_PART = 6

RULE_ATTRIBUTES = ("amount_band", "day_part", "location_code", "in_burst")
_COUNT_COLUMNS = ("train_count", "train_frauds", "test_count", "test_frauds")


def mine_rules(
    transactions: DataFrame,
    verdicts: DataFrame,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Mine minimal rules from the verdicts before ``cutoff`` and evaluate them on later transactions.

    A rule has equality conditions on a subset of RULE_ATTRIBUTES and is null in the rest. It qualifies if it
    matches at least MIN_MATCHES training transactions with a precision of at least MIN_PRECISION, and is dropped
    if a proper subset of its conditions also qualifies. Transactions are pre-aggregated by all attributes, so
    only the aggregated rows are exploded into candidate rules.
    """
    labeled = join_verdicts(
        filter_not_null(transactions, "amount", "txn_time"), verdicts
    )
    amount_band = (
        when(col("amount") <= TINY_AMOUNT, "tiny")
        .when(col("amount") <= SMALL_AMOUNT, "small")
        .when(rules.is_valid(), "medium")
        .otherwise("large")
    )
    is_test = col("txn_time") >= moment(cutoff)
    is_fraud = col("is_fraud")
    is_training = ~is_test & (col("reviewed_at") < moment(cutoff))
    conditions = (is_training, is_training & is_fraud, is_test, is_test & is_fraud)
    attribute_counts = (
        with_rule_flags(labeled, transactions, rules)
        .withColumns(
            {
                "amount_band": amount_band,
                "day_part": expr(f"int(hour(txn_time) DIV {HOURS_PER_DAY_PART})"),
            }
        )
        .groupBy(*RULE_ATTRIBUTES)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, conditions, strict=True)
            )
        )
    )
    qualifying = materialize(
        attribute_counts.select(inline(_candidate_rules()), *_COUNT_COLUMNS)
        .groupBy(*RULE_ATTRIBUTES)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter(
            f"train_count >= {MIN_MATCHES} AND train_frauds >= {MIN_PRECISION} * train_count"
        )
    )
    full_rule = struct(*RULE_ATTRIBUTES)
    subrules = qualifying.select(
        full_rule.alias("whole"), inline(array_remove(_candidate_rules(), full_rule))
    )
    redundant = (
        lookup_join(
            subrules, qualifying.select(*RULE_ATTRIBUTES), RULE_ATTRIBUTES, "left_semi"
        )
        .select("whole.*")
        .distinct()
    )
    minimal_rules = lookup_join(qualifying, redundant, RULE_ATTRIBUTES, "left_anti")
    return minimal_rules.withColumn(
        "test_precision", try_divide("test_frauds", "test_count")
    )


def mined_fraud_rules(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the minimal fraud rules mined from past verdicts, evaluated on later transactions."""
    data = Folder(spark, data_dir)
    return mine_rules(data.read(TRANSACTIONS), data.read(VERDICTS), cutoff, rules)


def _candidate_rules() -> Column:
    """Return an array of all non-empty subsets of a row's non-null rule attributes."""

    def build_rule(bitmask: int) -> Column:
        fields = (
            when(lit(bool(bitmask >> bit & 1)), col(name)).alias(name)
            for bit, name in enumerate(RULE_ATTRIBUTES)
        )
        return struct(*fields)

    return array_except(
        array(*map(build_rule, range(1, 1 << len(RULE_ATTRIBUTES)))),
        array(build_rule(0)),
    )
