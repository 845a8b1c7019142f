"""Tests that the frequency rule parameter sweep keeps partitions small without missing flagged windows."""

import re

from cardsieve.plans.tuning.frequency import sweep_frequency_rule
from tests.support import payment, payments, get_physical_plan, collect_sorted_rows


def test_shuffle_partitions_scale_linearly_with_row_count(spark):
    def get_partition_count(row_count):
        time_expr = "TIMESTAMP_NTZ '2025-04-20' + id * INTERVAL 1 SECOND"
        transactions_df = spark.range(row_count).selectExpr(
            "id AS user_id", f"{time_expr} AS txn_time"
        )
        return int(
            re.search(
                r"hashpartitioning\(user_id#\w+, period#\w+, (\d+)\)",
                get_physical_plan(sweep_frequency_rule(transactions_df)),
            )[1]
        )

    base_row_count = 2_000_000 * spark.sparkContext.defaultParallelism

    assert get_partition_count(3 * base_row_count) == 3 * get_partition_count(
        base_row_count
    )


def test_flags_hour_window_just_above_lowest_threshold_when_no_minute_window_is_flagged(
    spark,
):
    user_times = [
        (None, "10:00:00"),
        (None, "10:30:00"),
        (None, "10:59:59"),
        (1, "10:00:00"),
        (1, "10:00:01"),
    ]
    transactions_df = payments(
        spark,
        [
            payment(txn_id, user, clock=time_of_day)
            for txn_id, (user, time_of_day) in enumerate(user_times)
        ],
    )

    assert collect_sorted_rows(
        sweep_frequency_rule(transactions_df, (1, 60), (3, 2))
    ) == [
        (1, 2, 0, 0, 0),
        (1, 3, 0, 0, 0),
        (60, 2, 1, 3, 1),
        (60, 3, 0, 0, 0),
    ]
