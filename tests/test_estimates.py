"""Tests that sketches, samples and confidence intervals stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import numpy as np
import pytest

from cardsieve import Folder
from cardsieve.plans.casework.queues import stratified_sample_by_outcome, review_sample
from cardsieve.plans.evaluation.detectors import f1_confidence_intervals
from cardsieve.plans.sketches import traffic
from cardsieve.schemas import TRANSACTIONS
from tests.support import assert_same_rows, expected, collect_sorted_rows


def test_approx_distinct_users_within_error_bounds(spark, data_dir):
    exact_rows = collect_sorted_rows(expected("exact_distinct_users", data_dir))
    estimates = collect_sorted_rows(traffic.approx_distinct_users(spark, data_dir))

    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]
    for (_, _, *estimated), (_, _, *exact) in zip(estimates, exact_rows):
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)
        assert [value == 0 for value in estimated] == [value == 0 for value in exact]


def test_daily_sketches_estimate_date_range_at_high_cardinality(spark):
    transactions_df = spark.range(600_000).selectExpr(
        "id DIV 2 AS user_id",
        "1 AS amount",
        "TIMESTAMP_NTZ '2025-04-01' + make_dt_interval(id DIV 100000) AS txn_time",
    )
    sketches_df = traffic.sketch_days(transactions_df)
    user_count, alerted_user_count = traffic.estimate_users_between(
        sketches_df, date(2025, 4, 2), date(2025, 4, 4)
    ).first()

    assert user_count == pytest.approx(150_000, rel=0.03) and alerted_user_count == 0


def test_approx_percentiles_within_rank_error(spark, data_dir):
    amounts_by_location = dict(
        collect_sorted_rows(expected("sorted_location_amounts", data_dir))
    )
    estimates = collect_sorted_rows(traffic.approx_amount_percentiles(spark, data_dir))

    assert len(estimates) == len(amounts_by_location)
    for location, count, large_count, *percentiles in estimates:
        amounts = amounts_by_location[location]
        assert (count, large_count) == (
            len(amounts),
            sum(amount > 90000 for amount in amounts),
        )
        assert percentiles == sorted(percentiles)
        for quantile, value in zip(traffic.PERCENTILES.values(), percentiles):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def assert_heavy_users(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {user for user, count in exact_counts.items() if 1000 * count >= total} <= {
        user for user, _, _ in heavy_hitters
    }
    for user, estimate, total_count in heavy_hitters:
        assert total_count == total
        assert (
            exact_counts[user] >= 0.0005 * total
            and abs(estimate - exact_counts[user]) <= 0.0005 * total
        )


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    exact_counts = dict(collect_sorted_rows(expected("exact_user_counts", data_dir)))
    assert_heavy_users(
        collect_sorted_rows(traffic.approx_heavy_users(spark, data_dir)), exact_counts
    )


def test_heavy_hitters_with_far_more_users_than_counters(spark):
    user_id_expr = "CASE WHEN id % 1000 = 1 THEN -1 WHEN id % 2500 = 2 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END AS user_id"
    transactions_df = spark.range(500_000, numPartitions=40).selectExpr(user_id_expr)
    exact_counts = Counter(transactions_df.toArrow()["user_id"].to_pylist())

    assert_heavy_users(
        collect_sorted_rows(traffic.find_heavy_hitters(transactions_df)), exact_counts
    )


def test_stratified_sample_has_expected_size_weights_and_uniformity(spark, data_dir):
    stratum_names = {
        (True, True): "both",
        (True, False): "amount",
        (False, True): "frequency",
        (False, False): "neither",
    }
    flag_rows = collect_sorted_rows(
        expected("flagged_transactions", data_dir),
        "transaction_id",
        "is_large",
        "in_burst",
    )
    sample = collect_sorted_rows(review_sample(spark, data_dir))

    for outcome, name in stratum_names.items():
        stratum_ids = [
            txn_id for txn_id, *flags in flag_rows if tuple(flags) == outcome
        ]
        sampled_rows = [row for row in sample if row[1] == name]
        assert (
            len({txn_id for txn_id, *_ in sampled_rows} & set(stratum_ids))
            == len(sampled_rows)
            == min(200, len(stratum_ids))
        )
        for rank, (txn_id, _, stratum_size, weight) in enumerate(sampled_rows, 1):
            assert (stratum_size, weight) == (
                len(stratum_ids),
                len(stratum_ids) / len(sampled_rows),
            )
            assert (
                abs(
                    rank / len(sampled_rows)
                    - bisect_right(stratum_ids, txn_id) / len(stratum_ids)
                )
                < 0.19
            )


def test_stratified_sample_is_independent_of_row_order(spark, awkward_data):
    transactions_df = Folder(spark, awkward_data).read(TRANSACTIONS)
    assert_same_rows(
        stratified_sample_by_outcome(transactions_df),
        stratified_sample_by_outcome(transactions_df.repartition(5, "amount")),
    )


def test_f1_intervals_match_row_level_bootstrap(spark, awkward_data):
    intervals = collect_sorted_rows(f1_confidence_intervals(spark, awkward_data))
    rng = np.random.default_rng(1)

    def compute_f1(outcomes):
        tp, fp, fn, _ = np.bincount(outcomes, minlength=4)
        return 2 * tp / max(2 * tp + fp + fn, 1)

    for actual, (detector, *counts) in zip(
        intervals,
        collect_sorted_rows(expected("detector_counts", awkward_data)),
        strict=True,
    ):
        outcomes = np.repeat(range(4), counts)
        low, high = np.quantile(
            [compute_f1(rng.choice(outcomes, len(outcomes))) for _ in range(4000)],
            [0.025, 0.975],
        )
        assert actual[:3] == (
            detector,
            len(outcomes),
            pytest.approx(compute_f1(outcomes)),
        )
        assert actual[3:] == pytest.approx((low, high), abs=0.1 * (high - low))
    assert intervals == collect_sorted_rows(
        f1_confidence_intervals(spark, awkward_data)
    )


def test_f1_intervals_are_zero_for_empty_input(spark, empty_data):
    assert [
        row[1:]
        for row in collect_sorted_rows(f1_confidence_intervals(spark, empty_data))
    ] == [(0, 0.0, 0.0, 0.0)] * 4
