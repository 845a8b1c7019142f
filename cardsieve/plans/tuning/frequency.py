"""Evaluate the frequency rule with alternative window lengths and count thresholds."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from cardsieve.functions.times import EPOCH, moment, count_whole_units
from cardsieve.operators.detect import window_counts
from cardsieve.schemas import TRANSACTIONS
from cardsieve.sources.folder import Folder

WINDOW_MINUTES = (1, 5, 15, 60)
COUNT_THRESHOLDS = (2, 3, 5, 10)

# Aggregating this many windows uses a few hundred megabytes per task.
WINDOWS_PER_TASK = 2_000_000

_MINUTE = timedelta(minutes=1)


def sweep_frequency_rule(
    transactions: DataFrame,
    window_lengths: Sequence[int] = WINDOW_MINUTES,
    thresholds: Sequence[int] = COUNT_THRESHOLDS,
) -> DataFrame:
    """Count flagged windows, transactions and users for each window length (in minutes) and count threshold."""
    minute_counts = window_counts(transactions, _MINUTE).withColumn(
        "minute", count_whole_units(col("window_start") - moment(EPOCH), _MINUTE)
    )

    def floor_to_window(length: int) -> Column:
        return col("minute") - pmod("minute", lit(length))

    # Spark would size partitions by shuffle bytes, ignoring that each row then explodes into one per window length.
    parallelism = transactions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(transactions.count() * len(window_lengths) / WINDOWS_PER_TASK),
        parallelism,
    )
    # Every window lies within one period (the LCM of the lengths), so one shuffle of the counts serves all lengths.
    partitioned = minute_counts.withColumn(
        "period", floor_to_window(math.lcm(*window_lengths))
    ).repartition(num_partitions, "user_id", "period")
    # A window's count cannot exceed its period's, so prune periods at or below the lowest threshold.
    with_totals = partitioned.withColumn(
        "period_count", F.sum("txn_count").over(Window.partitionBy("user_id", "period"))
    )
    candidates = with_totals.filter(col("period_count") > min(thresholds, default=0))
    window_structs = [
        struct(
            lit(length).alias("window_minutes"), floor_to_window(length).alias("start")
        )
        for length in window_lengths
    ]
    flagged = (
        candidates.select(
            "user_id", "period", "txn_count", inline(array(*window_structs))
        )
        .groupBy("user_id", "period", "window_minutes", "start")
        .agg(F.sum("txn_count").alias("txn_count"))
        .withColumn("count_threshold", explode(lit(list(thresholds))))
        .filter("txn_count > count_threshold")
    )
    param_cols = ["window_minutes", "count_threshold"]
    user_counts = flagged.groupBy(*param_cols, "user_id").agg(
        count("*").alias("windows"), F.sum("txn_count").alias("txns")
    )
    param_grid = (
        transactions.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(window_lengths))).alias("window_minutes"))
        .withColumn("count_threshold", explode(lit(list(thresholds))))
    )
    return (
        user_counts.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(
            zeroifnull(F.sum("windows")).alias("flagged_windows"),
            zeroifnull(F.sum("txns")).alias("flagged_txns"),
            count("windows").alias("flagged_users"),
        )
    )


def frequency_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency rule's alert volume over a grid of window lengths and count thresholds."""
    return sweep_frequency_rule(Folder(spark, data_dir).read(TRANSACTIONS))
