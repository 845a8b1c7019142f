"""Analyst review workload: a daily priority queue, a stratified sample and the case backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    when,
    xxhash64,
)

from cardsieve.functions.money import total
from cardsieve.functions.times import to_day
from cardsieve.operators.detect import with_rule_flags
from cardsieve.operators.keyed import filter_not_null, top_n_per_key
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TOTAL_TYPE, TRANSACTIONS, VERDICTS
from cardsieve.sources.folder import Folder

QUEUE_LENGTH = 20
SAMPLE_SIZE = 200


def rank_open_cases(
    transactions_df: DataFrame,
    verdicts_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    queue_length: int = QUEUE_LENGTH,
) -> DataFrame:
    """Return each day's top ``queue_length`` users by total flagged amount awaiting a verdict."""
    non_null_df = filter_not_null(transactions_df, "user_id", "txn_time")
    cases_df = (
        with_rule_flags(non_null_df, non_null_df, rules)
        .filter("is_large OR in_burst")
        .join(filter_not_null(verdicts_df, "is_fraud"), "transaction_id", "left_anti")
        .groupBy(to_day("txn_time").alias("txn_date"), "user_id")
        .agg(count("*").alias("open_count"), total("amount").alias("open_amount"))
    )
    queue_df = top_n_per_key(
        cases_df,
        ["txn_date"],
        [desc("open_amount"), "user_id"],
        queue_length,
        "queue_rank",
    )
    return queue_df.select(
        "txn_date", "queue_rank", "user_id", "open_count", "open_amount"
    )


def compute_daily_backlog(
    transactions_df: DataFrame, verdicts_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count cases opened and closed on each day with activity, with the end-of-day open count and amount.

    A flagged transaction opens a case on its transaction date, and a verdict closes it. If the review date
    is null or precedes the payment, the case closes on the day it opens.
    """
    timestamped_df = filter_not_null(transactions_df, "txn_time")
    cases_df = (
        with_rule_flags(timestamped_df, timestamped_df, rules)
        .filter("is_large OR in_burst")
        .join(filter_not_null(verdicts_df, "is_fraud"), "transaction_id", "left")
    )
    opened_on = to_day("txn_time")
    closed_on = when(isnotnull("is_fraud"), greatest(opened_on, to_day("reviewed_at")))
    case_events_df = cases_df.select(
        "amount",
        stack(lit(2), opened_on, lit(1), closed_on, lit(-1)).alias("day", "sign"),
    )
    daily_df = (
        filter_not_null(case_events_df, "day")
        .groupBy("day")
        .agg(
            count_if(col("sign") > 0).alias("opened_count"),
            count_if(col("sign") < 0).alias("closed_count"),
            total(col("sign") * col("amount")).alias("net_amount"),
        )
    )
    # Only one row per date remains, so an unpartitioned window is cheap.
    cumulative_window = Window.orderBy("day")
    return daily_df.select(
        col("day").alias("case_date"),
        "opened_count",
        "closed_count",
        F.sum(expr("opened_count - closed_count"))
        .over(cumulative_window)
        .alias("open_count"),
        F.sum("net_amount")
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("open_amount"),
    )


def stratified_sample_by_outcome(
    transactions_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` transactions from each of the four outcomes of the two rules, with sampling weights.

    The rows with the lowest id hashes are selected, so the sample is uniform and independent of row order.
    """
    stratum = (
        when(col("is_large") & col("in_burst"), "both")
        .when(col("is_large"), "amount")
        .when(col("in_burst"), "frequency")
        .otherwise("neither")
    )
    strata_df = with_rule_flags(transactions_df, transactions_df, rules).select(
        "transaction_id", stratum.alias("stratum")
    )
    stratum_sizes_df = strata_df.groupBy("stratum").agg(
        count("transaction_id").alias("stratum_size")
    )
    hashed_df = strata_df.withColumn("lot", xxhash64("transaction_id", lit(seed)))
    sample_df = top_n_per_key(
        hashed_df, ["stratum"], ["lot", "transaction_id"], sample_size, "draw"
    ).join(broadcast(stratum_sizes_df), "stratum")
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return sample_df.select(
        "transaction_id", "stratum", "stratum_size", weight.alias("weight")
    )


def daily_review_queue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each day's top 20 users by total flagged amount awaiting a verdict."""
    data_folder = Folder(spark, data_dir)
    return rank_open_cases(
        data_folder.read(TRANSACTIONS), data_folder.read(VERDICTS), rules
    )


def case_backlog(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report cases opened, closed and still open per day, to show whether analysts keep up with alert volume."""
    data_folder = Folder(spark, data_dir)
    return compute_daily_backlog(
        data_folder.read(TRANSACTIONS), data_folder.read(VERDICTS), rules
    )


def review_sample(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a reproducible random sample stratified by rule outcome, with weights for estimating totals."""
    return stratified_sample_by_outcome(
        Folder(spark, data_dir).read(TRANSACTIONS), rules
    )
