"""Tests that compare the skew-aware operators with brute-force implementations on random data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardsieve.functions.money import Moments, cents
from cardsieve.functions.times import EPOCH, epoch_micros
from cardsieve.operators import keyed
from cardsieve.operators.components import connected_components
from cardsieve.operators.cooldown import throttle_notifications
from cardsieve.operators.ordered import (
    SLICES_PER_CORE,
    Ordering,
    RunningAggregate,
    MergeableAggregate,
)
from cardsieve.operators.trailing import (
    flag_covered_by_alert,
    rolling_counts,
    compute_trailing_totals,
)
from cardsieve.plans.patterns.evasion import detect_rolling_bursts
from cardsieve.rules import Rules
from cardsieve.schemas import TIMESTAMP_TYPE
from tests.support import (
    at,
    frame,
    money,
    payment,
    payments,
    get_physical_plan,
    collect_sorted_rows,
)

WINDOW_DURATION = timedelta(minutes=5)


def generate_random_payments(seed, count=600, seconds=9000, step=20):
    """Generate payments skewed to one user (about half), with frequent timestamp ties, spanning the Unix epoch."""
    rng = random.Random(seed)
    start = at("23:00:00", day="1969-12-31")
    return [
        (
            txn_id,
            rng.choice([1] * 5 + [2, 3, 4, 5, 6]),
            money(rng.randrange(-50, 500)),
            start
            + timedelta(
                seconds=rng.randrange(0, seconds, step),
                microseconds=rng.choice([0, 0, 0, 1]),
            ),
            rng.choice(["A", "B", "C", "D", None]),
        )
        for txn_id in rng.sample(range(10**6), count)
    ]


@pytest.mark.parametrize("per", [None, "user_id"])
def test_running_totals_carry_across_slices(spark, per):
    rows = generate_random_payments(1)
    df = payments(spark, rows)
    totals_df = Ordering.balanced(df, ["txn_time", "transaction_id"], per).accumulate(
        df,
        spent=RunningAggregate("sum", col("amount")),
        highest=RunningAggregate("max", col("amount")),
        lowest_to_come=RunningAggregate("min", col("amount"), over="after"),
        size=RunningAggregate("sum", lit(1), over="all"),
    )

    groups = defaultdict(list)
    for txn_id, user, amount, _, _ in sorted(rows, key=lambda row: (row[3], row[0])):
        groups[user if per else None].append((txn_id, amount))
    expected = []
    for txn_ids, amounts in (zip(*group) for group in groups.values()):
        for index, txn_id in enumerate(txn_ids):
            before = amounts[:index]
            after = amounts[index + 1 :]
            expected.append(
                (
                    txn_id,
                    sum(before),
                    max(before, default=None),
                    min(after, default=None),
                    len(txn_ids),
                )
            )
    assert collect_sorted_rows(
        totals_df, "transaction_id", "spent", "highest", "lowest_to_come", "size"
    ) == sorted(expected)


@pytest.mark.parametrize("step", [20, 3000])
def test_running_totals_exclude_rows_with_tied_timestamps(spark, step):
    rows = generate_random_payments(9, step=step) + [
        (-i, i // 3, money(i), at("10:00:00"), "A") for i in range(30, 90)
    ]
    df = payments(spark, rows).withColumn("at", epoch_micros(col("txn_time")))
    totals_df = Ordering.balanced(
        df, ["at"], "user_id", tied_rows_id="transaction_id"
    ).accumulate(
        df,
        spent=RunningAggregate("sum", col("amount")),
        to_come=RunningAggregate("sum", lit(1), over="after"),
        size=RunningAggregate("sum", lit(1), over="all"),
    )

    expected = []
    for txn_id, user, _, time, _ in rows:
        user_rows = [row for row in rows if row[1] == user]
        expected.append(
            (
                txn_id,
                sum(row[2] for row in user_rows if row[3] < time),
                sum(row[3] > time for row in user_rows),
                len(user_rows),
            )
        )
    assert collect_sorted_rows(
        totals_df, "transaction_id", "spent", "to_come", "size"
    ) == sorted(expected)


@pytest.mark.parametrize(
    "order_by, tied_rows_id", [(["txn_time", "id"], None), (["at"], "id")]
)
def test_partitions_stay_balanced_with_skewed_user_and_timestamp(
    spark, order_by, tied_rows_id
):
    df = spark.range(60_000).selectExpr(
        "id",
        "if(id < 20000, 0, id) user_id",
        "TIMESTAMP_NTZ '2025-04-20 10:00:00.000123' txn_time",
        "5L at",
    )
    ordering = Ordering.balanced(df, order_by, "user_id", tied_rows_id)
    max_partition_size = (
        ordering.with_slices(df)
        .groupBy(*ordering.piece)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )

    assert max_partition_size < 2.5 * 60_000 / (
        SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def test_ordering_uses_single_window_without_skew(spark):
    df = spark.range(60_000).selectExpr("id", "id DIV 3 AS user_id")
    ordering = Ordering.balanced(df, ["id"], "user_id")
    numbered_df = ordering.accumulate(df, earlier=RunningAggregate("sum", lit(1)))

    assert ordering.piece == ["user_id"]
    assert numbered_df.filter("earlier = id % 3").count() == 60_000


def test_trailing_totals_match_range_join(spark):
    rows = generate_random_payments(2)
    window_ends = [
        (user, time) for _, user, _, time, _ in generate_random_payments(3, count=300)
    ] + [(99, at("10:00:00"))] * 2
    totals_df = compute_trailing_totals(
        payments(spark, rows).withColumnRenamed("txn_time", "time"),
        frame(spark, {"user_id": "bigint", "moment": TIMESTAMP_TYPE}, window_ends),
        WINDOW_DURATION,
        {
            "spent": MergeableAggregate("sum", col("amount")),
            "first": MergeableAggregate("min", col("time")),
        },
        distinct={"places": "location_code"},
    )

    expected = []
    for user, window_end in sorted(set(window_ends)):
        window_rows = [
            row
            for row in rows
            if row[1] == user and window_end - WINDOW_DURATION <= row[3] < window_end
        ]
        locations = {row[4] for row in window_rows} - {None}
        first_time = min((row[3] for row in window_rows), default=None)
        expected.append(
            (
                user,
                window_end,
                sum(row[2] for row in window_rows),
                first_time,
                len(locations),
            )
        )
    assert collect_sorted_rows(totals_df) == expected


def test_rolling_counts_span_bucket_boundaries(spark):
    rows = generate_random_payments(4)
    expected = {
        (
            user,
            time,
            sum(
                other[1] == user and time - WINDOW_DURATION < other[3] <= time
                for other in rows
            ),
        )
        for _, user, _, time, _ in rows
    }
    counts_df = rolling_counts(payments(spark, rows), WINDOW_DURATION)
    assert collect_sorted_rows(
        counts_df, "user_id", "txn_time", "rolling_count"
    ) == sorted(expected)


@pytest.mark.parametrize(
    "span, threshold",
    [
        (WINDOW_DURATION, 3),
        (WINDOW_DURATION, 1),
        (WINDOW_DURATION, 0),
        (timedelta(seconds=97), 1),
    ],
)
def test_detects_all_rolling_bursts_in_sparse_payments(spark, span, threshold):
    rows = generate_random_payments(8, seconds=60_000)
    expected = []
    for txn_id, user, _, time, _ in rows:
        user_times = [other[3] for other in rows if other[1] == user]
        rolling_count = sum(time - span < other <= time for other in user_times)
        tumbling_count = sum(
            (other - EPOCH) // span == (time - EPOCH) // span for other in user_times
        )
        if rolling_count > threshold:
            expected.append(
                (txn_id, user, time, rolling_count, tumbling_count <= threshold)
            )
    bursts_df = detect_rolling_bursts(
        payments(spark, rows), Rules(batch_window=span, count_threshold=threshold)
    )

    assert expected and collect_sorted_rows(bursts_df) == sorted(expected)


@pytest.mark.parametrize("day", ["2026-03-08", "1969-12-31"])
def test_rolling_bursts_span_hour_boundary_and_count_null_and_duplicate_ids(spark, day):
    rows = [
        *(payment(txn_id, 1, clock="02:55:00.000001", day=day) for txn_id in (1, 2, 3)),
        *(payment(txn_id, 2, clock="02:55:00", day=day) for txn_id in (4, 5, 6)),
        *(
            payment(txn_id, user, clock="03:00:00", day=day)
            for txn_id, user in ((7, 1), (8, 2))
        ),
        *(
            payment(txn_id, 3, clock="02:59:59", day=day)
            for txn_id in (None, None, 9, 9)
        ),
        *[payment(10, None, day=day), payment(11, 4, clock=None)] * 4,
    ]

    assert collect_sorted_rows(detect_rolling_bursts(payments(spark, rows))) == [
        *[(None, 3, at("02:59:59", day), 4, False)] * 2,
        (7, 1, at("03:00:00", day), 4, True),
        *[(9, 3, at("02:59:59", day), 4, False)] * 2,
    ]
    assert detect_rolling_bursts(payments(spark, [])).isEmpty()


def test_overlapping_alerts_do_not_duplicate_transactions(spark):
    rows = generate_random_payments(5)
    alerts = [
        (user, time) for _, user, _, time, _ in generate_random_payments(6, count=60)
    ]
    alerts_with_nulls = [(None, alerts[0][1]), (1, None)]
    alerts_df = frame(
        spark,
        {"user_id": "bigint", "alert_time": TIMESTAMP_TYPE},
        alerts * 2 + alerts_with_nulls,
    )
    flagged_df = flag_covered_by_alert(
        payments(spark, rows), alerts_df, WINDOW_DURATION, "covered"
    )

    expected = [
        (
            row[0],
            any(
                user == row[1] and end - WINDOW_DURATION <= row[3] < end
                for user, end in alerts
            ),
        )
        for row in rows
    ]
    assert collect_sorted_rows(flagged_df, "transaction_id", "covered") == sorted(
        expected
    )


@pytest.mark.parametrize(
    "quiet_time", [timedelta(minutes=1), WINDOW_DURATION, timedelta(days=2)]
)
def test_throttled_notifications_match_sequential_implementation(spark, quiet_time):
    # Add thousands of payments with distinct timestamps for one user within a single second.
    burst_rows = [
        (-i, 1, money(1), at("10:00:00") + timedelta(microseconds=i), "A")
        for i in range(1, 5000)
    ]
    rows = generate_random_payments(7) + burst_rows
    expected, latest_by_user = [], {}
    for txn_id, user, amount, time, _ in sorted(rows, key=lambda row: (row[3], row[0])):
        if user in latest_by_user and time < latest_by_user[user][2] + quiet_time:
            latest_by_user[user][3] += 1
            latest_by_user[user][4] += amount
        else:
            latest_by_user[user] = [txn_id, user, time, 0, amount]
            expected.append(latest_by_user[user])

    throttled_df = throttle_notifications(payments(spark, rows), quiet_time)
    assert collect_sorted_rows(throttled_df) == sorted(map(tuple, expected))
    assert "Generate" not in get_physical_plan(
        throttled_df
    ) and "collect_list" not in get_physical_plan(throttled_df)


@pytest.mark.parametrize("broadcast_rows", [0, keyed.BROADCAST_ROWS])
def test_connected_components_on_chain_star_and_random_edges(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(8)
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, leaf) for leaf in range(1000, 1500)
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)] + [
        (5, 6),
        (6, 5),
        (7, 7),
    ]

    members_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = members_by_node[left] | members_by_node[right]
        members_by_node.update(dict.fromkeys(merged, merged))

    actual = collect_sorted_rows(
        connected_components(
            frame(spark, {"node": "bigint", "neighbour": "bigint"}, edges)
        )
    )
    sizes = Counter(component for _, component in actual)
    assert [node for node, _ in actual] == sorted(members_by_node)
    assert all(
        component in members_by_node[node]
        and sizes[component] == len(members_by_node[node])
        for node, component in actual
    )


@pytest.mark.parametrize(
    "amounts",
    [[99999999.99] * 7, [99999999.99, 99999999.98] * 3, [0.01, 19.99, 5000, 12.5]],
)
@pytest.mark.parametrize("copies", [1, 10**12])
def test_moments_avoid_catastrophic_cancellation(spark, amounts, copies):
    values = list(map(money, amounts))
    weight = lit(copies).cast("decimal(13,0)")
    moments = Moments(
        F.count("*") * copies,
        F.sum(cents() * weight),
        F.sum(cents() * cents() * weight),
    )
    result = (
        frame(spark, {"amount": "decimal(10,2)"}, zip(values))
        .agg(moments.mean, moments.stddev)
        .first()
    )

    sample_size = len(values) * copies
    assert result[0] == pytest.approx(float(statistics.mean(values)), rel=1e-14)
    assert result[1] == pytest.approx(
        float(statistics.pvariance(values) * sample_size / (sample_size - 1)) ** 0.5,
        rel=1e-12,
        abs=0,
    )
