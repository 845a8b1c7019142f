"""Flagged payments and confirmed fraud rates by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    when,
)

from cardsieve.functions.money import total
from cardsieve.functions.scores import wilson_lower_bound
from cardsieve.functions.times import to_day
from cardsieve.operators.detect import with_rule_flags
from cardsieve.operators.keyed import filter_not_null
from cardsieve.plans.evaluation.verdicts import join_verdicts
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import TRANSACTIONS, VERDICTS
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

# Hundreds of locations are tested at once, so the usual two standard errors would give several false positives.
STANDARD_ERRORS = 3


def roll_up_locations(
    transactions_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate flagged transactions, users and amounts by location and day, with both subtotals and a grand total.

    Unflagged transactions are pre-aggregated to one row per location and day before the cube's four grouping sets.
    """
    is_flagged = col("is_large") | col("in_burst")
    flagged_user_id = when(is_flagged, col("user_id")).alias("suspect")
    preaggregated_df = (
        with_rule_flags(transactions_df, transactions_df, rules)
        .groupBy("location_code", to_day("txn_time").alias("txn_date"), flagged_user_id)
        .agg(
            count("*").alias("txn_count"),
            count_if(is_flagged).alias("flagged_count"),
            F.sum(when(is_flagged, col("amount"))).alias("flagged_amount"),
        )
    )
    grain_labels = lit(["location_day", "location", "day", "total"])
    cube_df = preaggregated_df.cube("location_code", "txn_date").agg(
        get(grain_labels, grouping_id().cast("int")).alias("grain"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("flagged_count").alias("flagged_count"),
        count_distinct("suspect").alias("flagged_users"),
        total("flagged_amount").alias("flagged_amount"),
    )
    return cube_df.selectExpr(
        "grain", "* EXCEPT (grain)", "flagged_count / txn_count AS flagged_share"
    )


def compute_location_fraud_rates(
    transactions_df: DataFrame, verdicts_df: DataFrame, z_score: float = STANDARD_ERRORS
) -> DataFrame:
    """Compute each location's fraud rate among its verdicts, alongside the rate across all locations.

    ``is_risky`` is true only if the Wilson lower bound of the location's rate exceeds the overall rate,
    which guards against small-sample noise.
    """
    counts_df = materialize(
        join_verdicts(filter_not_null(transactions_df, "location_code"), verdicts_df)
        .groupBy("location_code")
        .agg(
            count("*").alias("verdict_count"),
            count_if("is_fraud").alias("fraud_count"),
            total(when(col("is_fraud"), col("amount"))).alias("fraud_amount"),
        )
    )
    fraud_count = col("fraud_count")
    verdict_count = col("verdict_count")
    rates_df = counts_df.withColumns(
        {
            "fraud_share": fraud_count / verdict_count,
            "fraud_share_low": wilson_lower_bound(fraud_count, verdict_count, z_score),
            "overall_share": counts_df.agg(
                F.sum(fraud_count) / F.sum(verdict_count)
            ).scalar(),
        }
    )
    return rates_df.withColumn(
        "is_risky", col("fraud_share_low") > col("overall_share")
    )


def location_alert_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count flagged transactions and users by location and day, with subtotals and a grand total."""
    return roll_up_locations(Folder(spark, data_dir).read(TRANSACTIONS), rules)


def risky_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confirmed fraud per location, flagging locations significantly above the overall fraud rate."""
    data_folder = Folder(spark, data_dir)
    return compute_location_fraud_rates(
        data_folder.read(TRANSACTIONS), data_folder.read(VERDICTS)
    )
