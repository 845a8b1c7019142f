"""Build one risk profile per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, lit

from cardsieve.functions.money import total
from cardsieve.operators.detect import window_counts
from cardsieve.operators.keyed import filter_not_null, union_by_name
from cardsieve.operators.ordered import Ordering, RunningAggregate
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import (
    AMOUNT_ALERTS,
    FREQUENCY_ALERTS,
    TIMESTAMP_TYPE,
    TOTAL_TYPE,
    TRANSACTIONS,
    TableSpec,
)
from cardsieve.sources.folder import Folder

USER_PROFILES = TableSpec(
    "user_profiles",
    {
        "user_id": "bigint",
        "txn_count": "bigint",
        "total_amount": TOTAL_TYPE,
        "median_amount": "double",
        "large_count": "bigint",
        "flagged_windows": "bigint",
        "last_txn_time": TIMESTAMP_TYPE,
        "amount_alerts": "bigint",
        "frequency_alerts": "bigint",
    },
    ("user_id",),
)


def build_profiles(
    transactions_df: DataFrame,
    amount_alerts_df: DataFrame,
    frequency_alerts_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate spending, rule hits and stored alerts for every user in any of the three tables.

    The sources are unioned and aggregated together, which takes one shuffle where outer joins would take several.
    """
    payments_df = filter_not_null(transactions_df, "user_id")
    flagged_windows_df = window_counts(payments_df, rules.batch_window).filter(
        rules.is_frequent()
    )
    source_dfs = [
        payments_df.selectExpr("user_id", "amount", "txn_time", "true AS is_payment"),
        flagged_windows_df.selectExpr("user_id", "true AS is_flagged"),
        _select_median_amounts(payments_df),
        filter_not_null(amount_alerts_df, "user_id").select(
            "user_id", lit(True).alias("is_amount_alert")
        ),
        filter_not_null(frequency_alerts_df, "user_id")
        .select("user_id", "alert_time")
        .distinct(),
    ]
    return (
        union_by_name(source_dfs)
        .groupBy("user_id")
        .agg(
            count("is_payment").alias("txn_count"),
            total("amount").alias("total_amount"),
            avg("middle_amount").cast("double").alias("median_amount"),
            count_if(rules.is_large()).alias("large_count"),
            count("is_flagged").alias("flagged_windows"),
            F.max("txn_time").alias("last_txn_time"),
            count("is_amount_alert").alias("amount_alerts"),
            count("alert_time").alias("frequency_alerts"),
        )
    )


def user_risk_profiles(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write one profile per user from spending, batch rule hits and stored live alerts."""
    data_folder = Folder(spark, data_dir)
    profiles_df = build_profiles(
        data_folder.read(TRANSACTIONS),
        data_folder.read(AMOUNT_ALERTS),
        data_folder.read(FREQUENCY_ALERTS),
        rules,
    )
    return Folder.for_work(spark, work_dir).save(USER_PROFILES, profiles_df)


def _select_median_amounts(payments_df: DataFrame) -> DataFrame:
    """Select each user's one or two middle amounts. Spark's ``median`` would hold all of a user's amounts in memory."""
    amounts_df = filter_not_null(payments_df, "amount").select(
        "user_id", "amount", "transaction_id"
    )
    amount_ordering = Ordering.balanced(
        amounts_df, ["amount", "transaction_id"], per="user_id"
    )
    ranked_df = amount_ordering.accumulate(
        amounts_df,
        lower=RunningAggregate("sum", lit(1)),
        size=RunningAggregate("sum", lit(1), over="all"),
    )
    return ranked_df.filter("lower IN ((size - 1) DIV 2, size DIV 2)").selectExpr(
        "user_id", "amount AS middle_amount"
    )
