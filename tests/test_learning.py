"""Tests for the ML jobs: accuracy on held-out labels, no data leakage, and scoring of edge-case rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from cardsieve import Folder
from cardsieve.plans.learning import classifier, explanation, segments
from cardsieve.plans.learning.anomalies import (
    score_anomalies,
    transaction_anomaly_scores,
)
from cardsieve.plans.learning.features import add_user_history
from cardsieve.schemas import REVIEW_CHANCES, TRANSACTIONS, VERDICTS
from cardsieve.streaming.scoring import stream_model_scoring
from tests.support import (
    connect_duckdb,
    expected,
    frame,
    payment,
    payments,
    roc_auc,
    collect_sorted_rows,
)


def table(data_dir, query):
    return connect_duckdb(data_dir).sql(query).df()


def join_review_labels(scores_pdf, data_dir):
    return scores_pdf.merge(
        table(
            data_dir,
            "SELECT transaction_id, is_fraud FROM review_labels WHERE is_fraud NOTNULL",
        )
    )


# The small dataset has only about 100 frauds after the training cutoff, and an eighth of them look like normal transactions.
@pytest.mark.parametrize("scale, least_auc", [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_classifier_outperforms_amount_baseline_and_both_rules_on_held_out_labels(
    spark, data_root, work, scale, least_auc
):
    source = Folder(spark, data_root / scale)
    scores_df = classifier.train_and_score(
        source.read(TRANSACTIONS),
        source.read(VERDICTS),
        classifier.TRAINING_CUTOFF,
        work,
    )
    held_out_pdf = join_review_labels(scores_df.toPandas(), source.root).merge(
        table(source.root, "FROM all_transactions")
    )

    auc = roc_auc(held_out_pdf.is_fraud, held_out_pdf.fraud_score)
    assert auc > least_auc and auc > roc_auc(held_out_pdf.is_fraud, held_out_pdf.amount)
    metrics = {
        row.detector: row for row in work.read(classifier.HELD_OUT_SCORES).collect()
    }
    assert metrics["model"].tp == (held_out_pdf.is_fraud & held_out_pdf.predicted).sum()
    assert metrics["model"].f1_score > max(
        metrics["amount_rule"].f1_score, metrics["frequency_rule"].f1_score
    )


def test_scores_have_no_leakage_from_future_labels_future_transactions_or_ids(
    spark, awkward_data, tmp_path
):
    source, baseline_folder, altered_folder = (
        Folder(spark, path)
        for path in (awkward_data, tmp_path / "first", tmp_path / "second")
    )
    transactions_df = source.read(TRANSACTIONS)
    labels_df = source.read(VERDICTS)
    baseline_df = classifier.train_and_score(
        transactions_df, labels_df, classifier.TRAINING_CUTOFF, baseline_folder
    )
    baseline_scores = dict(collect_sorted_rows(baseline_df.drop("predicted")))

    negated_ids = {"transaction_id": -col("transaction_id")}
    is_training_label = expr("reviewed_at < TIMESTAMP_NTZ '2026-02-23'") & ~col(
        "transaction_id"
    ).isin(list(baseline_scores))
    altered_scores = classifier.train_and_score(
        transactions_df.where(
            "txn_time < TIMESTAMP_NTZ '2026-03-01 10:20:00'"
        ).withColumns(negated_ids),
        labels_df.withColumns(
            {
                "is_fraud": when(is_training_label, col("is_fraud")).otherwise(True),
                **negated_ids,
            }
        ),
        classifier.TRAINING_CUTOFF,
        altered_folder,
    )
    altered_scores = {
        -txn_id: score for txn_id, score, _ in collect_sorted_rows(altered_scores)
    }
    assert len(altered_scores) > 100 and altered_scores == pytest.approx(
        {txn_id: baseline_scores[txn_id] for txn_id in altered_scores}, abs=1e-6
    )

    rescored_df = classifier.build_transaction_model(baseline_folder).score(
        add_user_history(transactions_df)
    )
    assert (
        baseline_scores.items()
        <= dict(
            collect_sorted_rows(rescored_df, "transaction_id", "fraud_score")
        ).items()
    )


@pytest.mark.parametrize("tables", ["awkward_data", "empty_data"])
def test_classifier_scores_every_transaction_after_cutoff(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = collect_sorted_rows(classifier.fraud_classifier(spark, data_dir))
    post_cutoff_pdf = table(
        data_dir, "FROM all_transactions WHERE txn_time >= '2026-02-23'"
    )

    assert [txn_id for txn_id, _, _ in scores] == sorted(post_cutoff_pdf.transaction_id)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )


def test_streaming_scores_are_complete_consistent_and_accurate(
    spark, data_dir, sample_data
):
    scores_pdf = stream_model_scoring(spark, data_dir).toPandas()
    scorable_pdf = expected("scorable_messages", data_dir).to_pandas()

    assert sorted(scores_pdf.msg_offset) == sorted(scorable_pdf.msg_offset)
    assert scores_pdf.fraud_score.between(0, 1).all()
    assert (
        scores_pdf.merge(scorable_pdf).groupby("payload").fraud_score.nunique() == 1
    ).all()
    if data_dir == sample_data:
        stored_pdf = table(data_dir, "SELECT transaction_id FROM all_transactions")
        unseen_pdf = join_review_labels(
            scores_pdf[~scores_pdf.transaction_id.isin(stored_pdf.transaction_id)],
            data_dir,
        )
        assert roc_auc(unseen_pdf.is_fraud, unseen_pdf.fraud_score) > 0.9


def test_calibration_weights_labels_by_inverse_review_probability(spark):
    scores_df = frame(
        spark,
        {"transaction_id": "bigint", "fraud_score": "double"},
        enumerate([0.9, 1.0, 0.95, 0.05]),
    )
    labels_df = frame(
        spark,
        VERDICTS.columns,
        [(0, True, None), (1, False, None), (2, True, None), (3, None, None)],
    )
    review_probabilities_df = frame(
        spark, REVIEW_CHANCES.columns, enumerate([1.0, 0.25, 0.0, 0.5])
    )
    bands = collect_sorted_rows(
        explanation.compute_calibration_curve(
            scores_df, labels_df, review_probabilities_df
        )
    )

    assert bands[0] == (0, 1, 0.05, 0, 0, 0, 0, None, None, None)
    assert bands[1:9] == [
        (band, 0, None, 0, 0, 0, 0, None, None, None) for band in range(1, 9)
    ]
    assert bands[9:] == [pytest.approx((9, 3, 0.95, 2, 1, 5, 1, 0.5, 0.2, 0.75))]


def test_score_bands_rank_held_out_labels(spark, sample_data):
    bands_pdf = explanation.fraud_score_calibration(spark, sample_data).toPandas()
    counts = np.concatenate(
        [bands_pdf.fraud_count, bands_pdf.reviewed_count - bands_pdf.fraud_count]
    )

    assert (
        roc_auc(
            np.repeat([True] * 10 + [False] * 10, counts),
            np.repeat([*bands_pdf.score_band] * 2, counts),
        )
        > 0.7
    )


def test_every_flagged_transaction_has_reasons_ranked_by_contribution(
    spark, sample_data, work
):
    reasons_pdf = (
        explanation.fraud_score_reasons(spark, sample_data, work.root)
        .toPandas()
        .sort_values("reason_rank")
    )
    scores_pdf = work.read(classifier.FRAUD_SCORES).toPandas()

    assert sorted(reasons_pdf.query("reason_rank == 1").transaction_id) == sorted(
        scores_pdf.query("predicted").transaction_id
    )
    assert reasons_pdf.groupby(
        "transaction_id"
    ).contribution.is_monotonic_decreasing.all()

    history_df = add_user_history(Folder(spark, sample_data).read(TRANSACTIONS))
    contributions_pdf = (
        classifier.build_transaction_model(work)
        .log_odds_by_input(history_df, explanation.FEATURE_GROUPS)
        .toPandas()
        .merge(scores_pdf)
    )
    residuals = np.log(
        contributions_pdf.fraud_score / (1 - contributions_pdf.fraud_score)
    ) - contributions_pdf[list(explanation.FEATURE_GROUPS)].sum(axis=1)
    assert np.ptp(residuals) < 1e-6


def test_user_segments_have_expected_features_and_low_within_cluster_variance(
    spark, data_dir
):
    users_pdf = segments.user_segments(spark, data_dir).orderBy("user_id").toPandas()
    expected_pdf = expected("user_features", data_dir).to_pandas()

    np.testing.assert_allclose(
        users_pdf.drop(columns="segment").to_numpy(float),
        expected_pdf.to_numpy(float),
        atol=1e-12,
    )
    assert users_pdf.segment.between(0, 7).all()
    if len(users_pdf) >= 100:
        features = users_pdf[list(segments.FEATURES)]
        standardized = (features - features.mean()) / features.std()
        centroid_deviations = standardized - standardized.groupby(
            users_pdf.segment
        ).transform("mean")
        assert (centroid_deviations**2).sum().sum() <= 0.3 * (
            standardized**2
        ).sum().sum()


def test_new_users_are_assigned_to_saved_segments(spark, work):
    existing_users_df = segments.user_features(
        payments(
            spark,
            [payment(index, index, 10 if index < 5 else 95000) for index in range(10)],
        )
    )
    segments.fit_segments(existing_users_df, work)
    new_users_df = segments.user_features(
        payments(spark, [payment(20, 20, 11), payment(21, 21, 99000)])
    )

    segment_by_user = dict(
        collect_sorted_rows(
            segments.assign_segments(existing_users_df.union(new_users_df), work),
            "user_id",
            "segment",
        )
    )
    assert (
        segment_by_user[0]
        == segment_by_user[4]
        == segment_by_user[20]
        != segment_by_user[21]
        == segment_by_user[9]
    )


def test_anomaly_scores_detect_fraud_missed_by_both_rules(spark, data_dir, sample_data):
    scores_pdf = (
        transaction_anomaly_scores(spark, data_dir).orderBy("transaction_id").toPandas()
    )
    flag_rows = collect_sorted_rows(
        expected("flagged_transactions", data_dir),
        "transaction_id",
        "is_large",
        "in_burst",
    )
    expected_flags = [
        (txn_id, is_large or in_burst) for txn_id, is_large, in_burst in flag_rows
    ]

    assert (
        list(zip(scores_pdf.transaction_id, scores_pdf.flagged_by_rule))
        == expected_flags
    )
    assert (
        np.isfinite(scores_pdf.anomaly_score) & (scores_pdf.anomaly_score >= 0)
    ).all()
    if data_dir == sample_data:
        labeled_pdf = join_review_labels(scores_pdf, data_dir)
        unflagged_pdf = labeled_pdf[~labeled_pdf.flagged_by_rule]
        assert roc_auc(labeled_pdf.is_fraud, labeled_pdf.anomaly_score) > 0.85
        assert roc_auc(unflagged_pdf.is_fraud, unflagged_pdf.anomaly_score) > 0.85


def test_anomaly_reports_top_contributing_feature(spark):
    normal_rows = [payment(index, index, 50, "14:00:00") for index in range(100)]
    outlier_rows = [
        payment(100, 100, 50, "03:00:00"),
        payment(101, 101, 0.5, "14:00:00"),
        payment(102, 102, 50, "14:00:00", "FAR"),
    ]
    scores_df = score_anomalies(payments(spark, normal_rows + outlier_rows)).where(
        "anomaly_score > 0"
    )

    assert collect_sorted_rows(scores_df, "transaction_id", "main_facet") == [
        (100, "hour"),
        (101, "amount"),
        (102, "location"),
    ]
