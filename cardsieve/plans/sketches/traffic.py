"""Estimate active users, amount percentiles and heavy hitters, each with a single scan into bounded-size sketches."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from cardsieve.functions.money import cents
from cardsieve.functions.times import to_day
from cardsieve.operators.keyed import filter_not_null
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import AMOUNT, TRANSACTIONS, TableSpec
from cardsieve.sources.folder import Folder

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14
TRAILING_DAYS = 7

# A KLL sketch of this size has a rank error of about 1 in 10,000.
PERCENTILE_SKETCH_SIZE = 16_384
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p999": 0.999}

HEAVY_HITTER_SHARE = 0.001

# Every task emits a partial sketch for a hot key. Pre-merge them in this many buckets so no task receives them all.
MERGE_BUCKETS = 256

DAILY_USER_SKETCHES = TableSpec(
    "daily_user_sketches",
    {
        "txn_date": "date",
        "txn_count": "bigint",
        "users": "binary",
        "alerted_users": "binary",
    },
    ("txn_date",),
)


def sketch_days(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build daily HyperLogLog sketches of all users and of users with a large transaction."""
    return (
        filter_not_null(transactions, "user_id", "txn_time")
        .withColumn("lane", _merge_bucket())
        .groupBy(to_day("txn_time").alias("txn_date"), "lane")
        .agg(
            count("*").alias("txn_count"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
            hll_sketch_agg(
                when(rules.is_large(), col("user_id")), HLL_LG_CONFIG_K
            ).alias("alerted_users"),
        )
        .groupBy("txn_date")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            *(hll_union_agg(name).alias(name) for name in ("users", "alerted_users")),
        )
    )


def estimate_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users and alerted_users for an inclusive date range, using only the sketches."""
    in_range = sketches.filter(col("txn_date").between(start_date, end_date))
    return in_range.agg(
        *(
            _estimate_distinct(col(name)).alias(name)
            for name in ("users", "alerted_users")
        )
    )


def estimate_daily_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and alerted users for each day with a sketch and for its trailing week."""
    week_end = explode(sequence("txn_date", date_add("txn_date", TRAILING_DAYS - 1)))
    exploded = sketches.withColumn("week_end", week_end)

    def last_day_value(name: str) -> Column:
        return when(col("txn_date") == col("week_end"), col(name))

    estimates = exploded.groupBy("week_end").agg(
        F.max(last_day_value("txn_count")).alias("txn_count"),
        _estimate_distinct(last_day_value("users")).alias("users_day"),
        _estimate_distinct(col("users")).alias("users_7d"),
        _estimate_distinct(last_day_value("alerted_users")).alias("alerted_users_day"),
        _estimate_distinct(col("alerted_users")).alias("alerted_users_7d"),
    )
    return filter_not_null(estimates, "txn_count").withColumnRenamed(
        "week_end", "txn_date"
    )


def location_percentiles(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact counts and approximate percentiles per location. Each percentile is an amount observed there."""
    summary = (
        filter_not_null(transactions, "amount")
        .withColumn("lane", _merge_bucket())
        .groupBy("location_code", "lane")
        .agg(
            count("*").alias("txn_count"),
            count_if(rules.is_large()).alias("above_threshold"),
            kll_sketch_agg_bigint(cents().cast("bigint"), PERCENTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("location_code")
        .agg(
            *(F.sum(name).alias(name) for name in ("txn_count", "above_threshold")),
            kll_merge_agg_bigint("sketch", PERCENTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(12,0)")
            / 100
        ).cast(AMOUNT)
        for name, rank in PERCENTILES.items()
    }
    return summary.withColumns(estimates).drop("sketch")


def find_heavy_hitters(
    transactions: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every user with at least ``min_share`` of the transactions, and none with less than half of that.

    A frequent-items sketch with m counters overestimates by at most 3.5 / m of the total and never
    underestimates.
    """
    num_counters = math.ceil(8 / min_share)
    partial_sketches = (
        filter_not_null(transactions, "user_id")
        .groupBy(_merge_bucket().alias("lane"))
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {num_counters})").alias("sketch"),
            count("*").alias("txn_count"),
        )
    )
    # Spark fails when combining zero sketches. A constant grouping key makes empty tasks skip the combine.
    merged = partial_sketches.groupBy(lit("everyone")).agg(
        expr("approx_top_k_combine(sketch)").alias("sketch"),
        F.sum("txn_count").alias("total_count"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (user_id, estimated_count)",
        "total_count",
    )
    return estimates.filter(col("estimated_count") / col("total_count") >= min_share)


def approx_distinct_users(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save daily sketches and use them to estimate active and alerted users per day and trailing week."""
    sketches = sketch_days(Folder(spark, data_dir).read(TRANSACTIONS), rules)
    return estimate_daily_users(
        Folder.for_work(spark, work_dir).save(DAILY_USER_SKETCHES, sketches)
    )


def approx_amount_percentiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each location's median and upper amount percentiles for comparison with the fixed threshold."""
    return location_percentiles(Folder(spark, data_dir).read(TRANSACTIONS), rules)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared accounts that generate a large share of traffic and therefore flood the frequency alerts."""
    return find_heavy_hitters(Folder(spark, data_dir).read(TRANSACTIONS))


def _merge_bucket() -> Column:
    return spark_partition_id() % MERGE_BUCKETS


def _estimate_distinct(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))
