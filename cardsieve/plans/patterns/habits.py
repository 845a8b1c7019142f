"""Detect transactions that deviate from the user's own history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, trim, upper

from cardsieve.functions.money import Moments, cents
from cardsieve.functions.times import epoch_micros, interval, count_whole_units
from cardsieve.operators.keyed import filter_not_null
from cardsieve.operators.ordered import Ordering, RunningAggregate
from cardsieve.schemas import TRANSACTIONS
from cardsieve.sources.folder import Folder

MIN_HISTORY = 5
OUTLIER_DEVIATIONS = 3
MAX_TRAVEL_GAP = timedelta(minutes=5)


def detect_amount_outliers(
    transactions: DataFrame,
    min_history: int = MIN_HISTORY,
    num_stddevs: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Return transactions more than ``num_stddevs`` standard deviations above the user's prior mean amount.

    Only positive amounts are considered, and the baseline uses strictly earlier transactions.
    """
    user_txns = filter_not_null(transactions, "user_id", "txn_time").withColumn(
        "at", epoch_micros(col("txn_time"))
    )
    positive_txns = user_txns.filter("amount > 0")
    with_history = Ordering.balanced(
        positive_txns, ["at"], per="user_id", tied_rows_id="transaction_id"
    ).accumulate(
        positive_txns,
        prior_count=RunningAggregate("sum", lit(1)),
        prior_cents=RunningAggregate("sum", cents()),
        prior_squares=RunningAggregate("sum", cents() * cents()),
    )
    prior_stats = Moments(col("prior_count"), col("prior_cents"), col("prior_squares"))
    outliers = with_history.filter(
        (prior_stats.count >= min_history)
        & prior_stats.is_exceeded_by(col("amount"), num_stddevs)
    )
    return outliers.select(
        "transaction_id",
        "user_id",
        "amount",
        "prior_count",
        prior_stats.mean.alias("prior_mean"),
        prior_stats.stddev.alias("prior_stddev"),
    )


def detect_rapid_location_changes(
    transactions: DataFrame, max_gap: timedelta = MAX_TRAVEL_GAP
) -> DataFrame:
    """Return transactions made within ``max_gap`` of the user's previous one but at a different location.

    Location codes are compared ignoring case and leading or trailing spaces.
    """
    visits = (
        filter_not_null(transactions, "user_id", "txn_time")
        .select(
            "transaction_id",
            "user_id",
            "txn_time",
            upper(trim("location_code")).alias("place"),
        )
        .filter("place <> ''")
    )
    by_time = Ordering.balanced(visits, ["txn_time", "transaction_id"], per="user_id")
    with_previous = by_time.accumulate(
        visits,
        previous=RunningAggregate("max", struct("txn_time", "transaction_id", "place")),
    )
    gap = col("txn_time") - col("previous.txn_time")
    return with_previous.filter(
        (col("place") != col("previous.place")) & (gap <= interval(max_gap))
    ).select(
        "transaction_id",
        "user_id",
        col("previous.transaction_id").alias("previous_transaction_id"),
        col("previous.place").alias("from_place"),
        col("place").alias("to_place"),
        count_whole_units(gap, timedelta(seconds=1)).alias("gap_seconds"),
    )


def personal_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are outliers for their user, based only on that user's earlier transactions."""
    return detect_amount_outliers(Folder(spark, data_dir).read(TRANSACTIONS))


def rapid_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive transactions by the same user at different locations within five minutes."""
    return detect_rapid_location_changes(Folder(spark, data_dir).read(TRANSACTIONS))
