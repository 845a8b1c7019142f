"""Scalability tests for query plans: column pruning, shuffle reuse, skew handling and safe retries."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from cardsieve import Folder
from cardsieve.operators.detect import amount_alerts, frequency_alerts
from cardsieve.operators.keyed import (
    lookup_join,
    lookup_join_small_batch,
    bloom_prefilter,
    top_n_per_key,
)
from cardsieve.operators.trailing import filter_burst_candidates
from cardsieve.plans.evaluation.detectors import label_transactions
from cardsieve.plans.patterns import evasion
from cardsieve.plans.sketches.traffic import location_percentiles, sketch_days
from cardsieve.schemas import PAYMENT_COLUMNS, TRANSACTION_EVENTS, TRANSACTIONS
from cardsieve.streaming.scoring import LiveScorer
from tests.support import payment, payments, get_physical_plan, collect_sorted_rows


@pytest.fixture
def cramped(spark):
    """Return a session that simulates large tables with auto-broadcast disabled and kilobyte-sized partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    return session


def create_skewed_df(session):
    """Create a DataFrame in which a third of the rows belong to one user."""
    return session.range(120_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 6) AS user_id"
    )


def test_amount_rule_pushes_down_filter_without_shuffle(spark, sample_data):
    plan = get_physical_plan(
        amount_alerts(Folder(spark, sample_data).read(TRANSACTIONS))
    )

    assert "GreaterThan(amount,90000.00)" in plan
    assert "Exchange" not in plan


def test_frequency_rule_prunes_columns_and_shuffles_only_partial_counts(
    spark, sample_data
):
    plan = get_physical_plan(
        frequency_alerts(Folder(spark, sample_data).read(TRANSACTIONS))
    )

    assert "ReadSchema: struct<user_id:bigint,txn_time:timestamp_ntz>" in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )


def test_labelling_reuses_window_counts_for_ground_truth_and_prediction(
    cramped, sample_data
):
    labelled_df = label_transactions(cramped, sample_data)
    labelled_df.toArrow()

    assert get_physical_plan(labelled_df).count("partial_count") == 1


def test_labelling_shuffles_transactions_twice_and_never_by_user_alone(
    cramped, sample_data, capsys
):
    label_transactions(cramped, sample_data).explain("formatted")
    shuffles = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", capsys.readouterr().out
    )
    id_partitioning, window_partitioning = (
        keys for columns, keys in shuffles if "is_fraud_amount" in columns
    )

    assert "transaction_id" in id_partitioning and "window_start" in window_partitioning


def test_lookup_join_splits_skewed_key_when_lookup_is_grouped_by_join_key(cramped):
    df = create_skewed_df(cramped)
    joined_df = lookup_join(df, df.groupBy("user_id").count(), ["user_id"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = (
        joined_df.toArrow()
        .group_by("task")
        .aggregate([("id", "count")])["id_count"]
        .to_pylist()
    )

    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 12_000


def test_non_burst_payments_are_filtered_before_rolling_counts(spark, monkeypatch):
    captured_dfs = []
    original_rolling_counts = evasion.rolling_counts
    monkeypatch.setattr(
        evasion,
        "rolling_counts",
        lambda df, span: captured_dfs.append(df) or original_rolling_counts(df, span),
    )
    burst_rows = [payment(txn_id) for txn_id in range(4)]
    non_burst_rows = [
        payment(4, clock="15:00:00"),
        *(payment(txn_id, user=txn_id) for txn_id in range(5, 50)),
    ]

    assert (
        evasion.detect_rolling_bursts(
            payments(spark, burst_rows + non_burst_rows)
        ).count()
        == 4
    )
    assert collect_sorted_rows(captured_dfs[0], "transaction_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_burst_candidate_filter_splits_skewed_user_and_hour(cramped):
    df = create_skewed_df(cramped).withColumn(
        "txn_time", expr("timestamp_ntz '2025-04-20 10:00:00'")
    )
    candidates_df = filter_burst_candidates(df, timedelta(minutes=5), 3).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = (
        candidates_df.toArrow()
        .group_by("task")
        .aggregate([("id", "count")])["id_count"]
        .to_pylist()
    )

    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 12_000


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_key(create_skewed_df(spark), ["user_id"], ["id"], 4, "position")
    )

    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_topic_read_does_not_shuffle(spark, sample_data):
    assert "Exchange" not in get_physical_plan(
        Folder(spark, sample_data).topic(TRANSACTION_EVENTS).read()
    )


@pytest.mark.parametrize("sketch", [location_percentiles, sketch_days])
def test_sketches_use_two_stage_salted_aggregation(spark, sample_data, sketch):
    plan = get_physical_plan(sketch(Folder(spark, sample_data).read(TRANSACTIONS)))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)

    assert ["lane" in keys for keys in shuffles] == [False, True]


def test_small_batch_lookup_does_not_shuffle_history(cramped):
    history_df = cramped.range(100_000).selectExpr("id AS user_id", "id AS payments")
    joined_df = lookup_join_small_batch(
        cramped.range(3).toDF("user_id"), history_df, ["user_id"]
    )

    assert collect_sorted_rows(joined_df) == [(0, 0), (1, 1), (2, 2)]
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n(.*Project.*\n)?.*Range \(0, 100000",
        get_physical_plan(joined_df),
    )


def test_bloom_prefilter_keeps_each_match_once_with_few_false_positives(cramped):
    df = cramped.range(-50_000, 50_000)
    keys_df = cramped.range(-50_000, 50_000, 10).selectExpr("int(id) AS id")
    retained_keys = [
        key
        for (key,) in collect_sorted_rows(
            bloom_prefilter(df, keys_df.union(keys_df), "id")
        )
    ]

    assert [key for key in retained_keys if key % 10 == 0] == list(
        range(-50_000, 50_000, 10)
    )
    assert len(retained_keys) < 10_100


def test_live_scorer_training_scans_history_for_two_aggregations_and_one_join(
    cramped, tmp_path
):
    rows_read = cramped.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    history_df = cramped.range(1000, numPartitions=2).selectExpr(
        "id transaction_id",
        "id % 7 user_id",
        "id amount",
        "NULL txn_time",
        "'NORTH' location_code",
    )
    history_df = TRANSACTIONS.conform(history_df).select(*PAYMENT_COLUMNS)
    labels_df = cramped.range(0, 1000, 10).selectExpr(
        "id transaction_id", "id > 800 is_fraud"
    )
    LiveScorer(Folder(cramped, tmp_path)).train_once(
        history_df.mapInArrow(count_rows, history_df.schema), labels_df
    )

    assert rows_read.value == 3 * 1000
