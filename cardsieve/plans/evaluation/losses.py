"""Estimate the total fraud loss from the sample of transactions that analysts reviewed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from cardsieve.functions.money import total
from cardsieve.functions.times import week_start
from cardsieve.operators.detect import with_rule_flags
from cardsieve.operators.keyed import filter_not_null, union_by_name
from cardsieve.plans.evaluation.verdicts import join_review_probabilities
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import REVIEW_CHANCES, TRANSACTIONS, VERDICTS
from cardsieve.sources.folder import Folder


def estimate_weekly_losses(
    transactions: DataFrame,
    verdicts: DataFrame,
    review_probabilities: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute weekly Horvitz-Thompson estimates of the fraud count, the loss, and the loss missed by both rules.

    Each reviewed fraud is weighted by ``1 / review_chance``. The standard error assumes independent sampling.
    Refunds and null amounts count as zero loss.
    """
    timestamped = filter_not_null(transactions, "txn_time")
    reviewed = with_rule_flags(
        timestamped.join(
            join_review_probabilities(verdicts, review_probabilities), "transaction_id"
        ),
        timestamped,
        rules,
    )
    probability = col("review_chance")
    loss = greatest("amount", lit(0))

    def sum_if_fraud(value: Column) -> Column:
        return zeroifnull(F.sum(when(col("is_fraud"), value)))

    return (
        union_by_name(
            [timestamped.selectExpr("txn_time", "true AS is_payment"), reviewed]
        )
        .groupBy(week_start("txn_time").alias("week_start"))
        .agg(
            count("is_payment").alias("txn_count"),
            count("is_fraud").alias("reviewed_count"),
            sum_if_fraud(1 / probability).alias("estimated_frauds"),
            total(when(col("is_fraud"), loss)).alias("confirmed_loss"),
            sum_if_fraud(loss / probability).alias("estimated_loss"),
            sqrt(sum_if_fraud((1 - probability) * (loss / probability) ** 2)).alias(
                "loss_std_error"
            ),
            sum_if_fraud(
                when(expr("NOT is_large AND NOT in_burst"), loss / probability)
            ).alias("estimated_missed_loss"),
        )
    )


def fraud_loss_estimate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the total weekly fraud loss, with its standard error and the portion missed by both rules."""
    data = Folder(spark, data_dir)
    return estimate_weekly_losses(
        data.read(TRANSACTIONS), data.read(VERDICTS), data.read(REVIEW_CHANCES), rules
    )
