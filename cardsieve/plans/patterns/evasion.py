"""Detect transactions structured to straddle fixed window boundaries or stay under the amount threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsieve.functions.money import total
from cardsieve.operators.detect import window_counts
from cardsieve.operators.keyed import lookup_join, filter_not_null
from cardsieve.operators.trailing import filter_burst_candidates, rolling_counts
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTIONS
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder


def detect_rolling_bursts(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions that end a burst in a rolling batch window, flagging those the fixed windows miss.

    Most transactions are not near a burst, so a coarse count filters them out before the rolling count and join.
    """
    user_txns = transactions.select("transaction_id", "user_id", "txn_time")
    candidates = materialize(
        filter_burst_candidates(user_txns, rules.batch_window, rules.count_threshold)
    )
    bursts = rolling_counts(candidates, rules.batch_window).filter(
        rules.is_frequent("rolling_count")
    )
    return lookup_join(candidates, bursts, ["user_id", "txn_time"], "inner").select(
        "transaction_id",
        "user_id",
        "txn_time",
        "rolling_count",
        (~rules.is_frequent("fixed_count")).alias("missed_by_fixed"),
    )


def detect_split_payments(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the live windows in which a user's valid, positive amounts sum to more than the amount threshold."""
    valid_txns = filter_not_null(transactions, "user_id").filter(
        (col("amount") > 0) & rules.is_valid()
    )
    agg_exprs = [
        total("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    ]
    return window_counts(valid_txns, rules.live_window, agg_exprs).filter(
        rules.is_large("total_amount")
    )


def rolling_frequency_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the frequency rule over a rolling five-minute window to catch bursts that span a window boundary."""
    return detect_rolling_bursts(Folder(spark, data_dir).read(TRANSACTIONS), rules)


def split_amount_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find users who evade the amount rule by splitting a large sum into several valid transactions."""
    return detect_split_payments(Folder(spark, data_dir).read(TRANSACTIONS), rules)
