"""Find common points of compromise: locations where users transacted shortly before their first fraud."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, try_divide

from cardsieve.functions.times import interval, week_start
from cardsieve.operators.keyed import lookup_join, filter_not_null
from cardsieve.plans.evaluation.verdicts import join_verdicts
from cardsieve.schemas import TRANSACTIONS, VERDICTS
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

EXPOSURE_WINDOW = timedelta(hours=168)


def count_victims_by_location(
    transactions: DataFrame,
    verdicts: DataFrame,
    exposure_window: timedelta = EXPOSURE_WINDOW,
) -> DataFrame:
    """Compute the visitor count, victim count and lift per location and week.

    Only transactions before a user's first confirmed fraud count as visits. A victim is a visitor whose first
    fraud occurs within ``exposure_window`` after a visit. Lift is the ratio of observed victims to those expected
    from the week's victim rate across all locations, and is null for weeks without victims.
    """
    user_txns = filter_not_null(transactions, "user_id", "txn_time")
    first_frauds = (
        join_verdicts(user_txns, verdicts.filter("is_fraud"))
        .groupBy("user_id")
        .agg(F.min("txn_time").alias("onset"))
    )
    location_counts = materialize(
        lookup_join(
            filter_not_null(user_txns, "location_code"), first_frauds, ["user_id"]
        )
        .filter("onset IS NULL OR onset > txn_time")
        .groupBy("location_code", week_start("txn_time").alias("week_start"), "user_id")
        .agg(
            bool_or(col("onset") <= col("txn_time") + interval(exposure_window)).alias(
                "is_victim"
            )
        )
        .groupBy("location_code", "week_start")
        .agg(
            count("*").alias("visitor_count"),
            count_if("is_victim").alias("victim_count"),
        )
    )
    weekly_rates = location_counts.groupBy("week_start").agg(
        expr("sum(victim_count) / sum(visitor_count) AS victim_rate")
    )
    return (
        lookup_join(location_counts, weekly_rates, ["week_start"])
        .selectExpr(
            *location_counts.columns, "visitor_count * victim_rate AS expected_victims"
        )
        .withColumn("lift", try_divide("victim_count", "expected_victims"))
    )


def common_compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report victim counts and lift per location and week, to show where card details may have been stolen."""
    data = Folder(spark, data_dir)
    return count_victims_by_location(data.read(TRANSACTIONS), data.read(VERDICTS))
