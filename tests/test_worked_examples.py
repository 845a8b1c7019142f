"""Test jobs on small datasets with expected results calculated by hand, independently of their SQL definitions."""

import math
from datetime import date

import pytest
from pytest import approx

from cardsieve.catalog import jobs
from tests.support import (
    at,
    make_event,
    make_message_rows,
    payment,
    collect_sorted_rows,
    write_tables,
)

SUNDAY, MONDAY, TUESDAY = (date(2025, 4, day) for day in (20, 21, 22))
LARGE_AMOUNT = 95000

# User 2's four messages arrive on time. User 1's fourth arrives after the watermark has passed their window.
LATE_BURST_MESSAGES = make_message_rows(
    [
        *[make_event(1, user=2)] * 4,
        *[make_event(2, user=1)] * 3,
        make_event(3, user=9, clock="10:30:00"),
        make_event(4, user=1),
    ]
)
# NORTH has five legitimate payments of 10 and five fraudulent payments of 500; SOUTH has too few review labels.
REVIEW_INPUT_TABLES = {
    "all_transactions": [
        payment(txn_id, amount=500 if txn_id > 4 else 10) for txn_id in range(10)
    ]
    + [
        payment(10, amount=500, location="SOUTH"),
        payment(11, amount=10, location="SOUTH"),
    ],
    "review_labels": [(txn_id, 4 < txn_id < 11, None) for txn_id in range(12)],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: collect_sorted_rows(
        jobs()[job_name](spark, write_tables(tmp_path, **tables))
    )


def alert(*args, **kwargs):
    return *payment(*args, **kwargs), "why"


def test_evaluation_job(run):
    report = run(
        "evaluation_job",
        all_transactions=[
            *(payment(txn_id, user=1) for txn_id in range(4)),
            payment(4, user=1, amount=LARGE_AMOUNT, clock="10:15:00"),
            payment(5, user=2, amount=90000),
            payment(6, user=None, amount=LARGE_AMOUNT),
            payment(7, user=2, amount=None, clock=None),
        ],
        frauds=[alert(4), alert(5), alert(99)],
        frauds_hf=[(1, 4, at("10:15:00"), "why")] * 2,
    )
    scores = {(detector, entry): metrics for detector, entry, *metrics in report}

    assert len(scores) == 20
    assert scores["batch_amount", "1"] == [1, 1, 1, 2]
    assert scores["stream_amount", "0"] == approx([5 / 6, 5 / 6, 5 / 6, 6])
    assert scores["stream_amount", "1"] == [0.5, 0.5, 0.5, 2]
    assert scores["stream_amount", "accuracy"] == [None, None, 0.75, 8]
    assert scores["batch_hf", "0"] == approx([1, 0.5, 2 / 3, 2])
    assert scores["batch_hf", "1"] == approx([0.8, 1, 8 / 9, 4])
    assert scores["batch_hf", "macro avg"] == approx([0.9, 0.75, 7 / 9, 6])
    assert scores["batch_hf", "weighted avg"] == approx([13 / 15, 5 / 6, 22 / 27, 6])
    assert scores["stream_hf", "0"] == approx([0.2, 0.5, 2 / 7, 2])
    assert scores["stream_hf", "1"] == [0, 0, 0, 4]


def test_amount_alert_reconciliation(run):
    transactions = [
        payment(txn_id, amount=amount)
        for txn_id, amount in enumerate(
            [LARGE_AMOUNT, LARGE_AMOUNT, 90000, None, LARGE_AMOUNT, LARGE_AMOUNT]
        )
    ]
    alerts = [
        alert(txn_id, amount=amount)
        for txn_id, amount in {
            1: LARGE_AMOUNT,
            2: LARGE_AMOUNT,
            3: 1,
            4: None,
            5: 1,
            6: 1,
        }.items()
    ]

    assert run(
        "amount_alert_reconciliation", all_transactions=transactions, frauds=alerts
    ) == [
        (0, "missed", LARGE_AMOUNT, None),
        (2, "stale", 90000, LARGE_AMOUNT),
        (3, "stale", None, 1),
        (4, "amount_differs", LARGE_AMOUNT, None),
        (5, "amount_differs", LARGE_AMOUNT, 1),
        (6, "orphan", None, 1),
    ]


def test_frequency_alert_reconciliation(run):
    window_end = at("10:15:00")
    unaligned_end = at("10:16:00")
    transactions = [payment(txn_id, user=txn_id // 4) for txn_id in range(15)]
    alerts = [
        (0, 4, unaligned_end),
        (1, 4, window_end),
        (1, 2, window_end),
        (2, None, window_end),
        (3, 4, window_end),
        (None, 4, window_end),
        (4, 4, None),
    ]

    assert run(
        "frequency_alert_reconciliation",
        all_transactions=transactions,
        frauds_hf=[(*row, "") for row in alerts],
    ) == [
        (0, window_end, 4, 0, None, "missed"),
        (0, unaligned_end, 0, 1, 4, "unsupported"),
        (1, window_end, 4, 2, 4, "matched"),
        (2, window_end, 4, 1, None, "count_differs"),
        (3, window_end, 3, 1, 4, "unsupported"),
    ]


def test_valid_store_reconciliation(run):
    transactions = [
        payment(0),
        payment(1, amount=LARGE_AMOUNT),
        payment(2, amount=None),
        payment(3, location="north"),
    ]

    assert run(
        "valid_store_reconciliation",
        all_transactions=transactions,
        valid_transactions=[*map(payment, range(5))],
    ) == [
        (1, "now_large", LARGE_AMOUNT, 10),
        (2, "amount_differs", None, 10),
        (3, "details_differ", 10, 10),
        (4, "orphan", None, 10),
    ]


def test_routing_audit(run):
    transactions = [
        *map(payment, range(3)),
        payment(3, amount=90000),
        payment(4, amount=None),
        payment(5, 1, LARGE_AMOUNT, None),
    ]
    valid_transactions = [payment(0), payment(2), payment(99)]
    alerts = [alert(1), alert(2)]

    assert run(
        "routing_audit",
        all_transactions=transactions,
        valid_transactions=valid_transactions,
        frauds=alerts,
    ) == [
        (None, "alert", 1, 0, 0, 0, 1, LARGE_AMOUNT),
        (SUNDAY, "none", 1, 0, 0, 0, 1, 0),
        (SUNDAY, "valid", 4, 1, 1, 1, 1, 90000),
    ]


def test_transaction_version_history(run):
    # The non-numeric amount is a synthetic test value and is rejected.
    corrections = make_message_rows(
        [make_event(1, amount=amount) for amount in (10, 20, 20.001, "twenty", 10)]
    )
    transactions = [payment(1), payment(2)]
    history = run(
        "transaction_version_history",
        all_transactions=transactions,
        transaction_events=corrections,
    )

    assert [
        (txn_id, version, amount, from_offset, to_offset)
        for txn_id, version, _, amount, _, _, from_offset, to_offset in history
    ] == [
        (1, 1, 10, None, 2),
        (1, 2, 20, 2, 5),
        (1, 3, 10, 5, None),
    ]


def test_amount_threshold_curve(run):
    transactions = [
        payment(txn_id, amount=amount)
        for txn_id, amount in enumerate([10, 20, 20, 30, None, 40])
    ]
    labels = [
        (txn_id, is_fraud, None)
        for txn_id, is_fraud in enumerate([False, False, True, True, True, None])
    ]

    assert run(
        "amount_threshold_curve", all_transactions=transactions, review_labels=labels
    ) == [
        (10, 2, 1, 0, 1, approx(2 / 3), 1, 0.5, 0.8),
        (20, 1, 0, 1, 2, 1, 0.5, 0, approx(2 / 3)),
        (30, 0, 0, 2, 2, 0, 0, 0, 0),
    ]


def test_frequency_rule_sweep(run):
    event_times = [
        "10:00:00",
        "10:00:30",
        "10:00:59",
        "10:01:00",
        "10:05:00",
        "10:15:00",
        None,
    ]
    transactions = [
        payment(txn_id, None, clock=event_time)
        for txn_id, event_time in enumerate(event_times)
    ]
    sweep = run("frequency_rule_sweep", all_transactions=transactions)

    assert len(sweep) == 16
    assert [row for row in sweep if any(row[2:])] == [
        (1, 2, 1, 3, 1),
        *((5, threshold, 1, 4, 1) for threshold in (2, 3)),
        *((15, threshold, 1, 5, 1) for threshold in (2, 3)),
        *((60, threshold, 1, 6, 1) for threshold in (2, 3, 5)),
    ]


def test_watermark_delay_sweep(run):
    assert run("watermark_delay_sweep", transaction_events=LATE_BURST_MESSAGES) == [
        *((delay, 9, 1, 2, 1) for delay in (0, 5, 15)),
        *((delay, 9, 0, 2, 0) for delay in (60, 360, 1440)),
    ]


def test_lost_frequency_alerts(run):
    assert run("lost_frequency_alerts", transaction_events=LATE_BURST_MESSAGES) == [
        (1, at("10:15:00"), 4, 3)
    ]


def test_frequency_alert_latency(run):
    events = [
        (offset, at(f"12:00:0{offset}.{offset}"), payload)
        for offset, _, payload in LATE_BURST_MESSAGES
    ]

    assert run("frequency_alert_latency", transaction_events=events) == [
        (2, at("10:15:00"), at("12:00:04.4"), at("12:00:08.8"), approx(4.4))
    ]


def test_arrival_delay_by_hour(run):
    events = make_message_rows(
        make_event(1, clock=event_time)
        for event_time in ("11:44:59", "11:45:00", "12:00:00", "12:00:30", None)
    )

    assert run("arrival_delay_by_hour", transaction_events=events) == [
        (at("12:00:00"), 4, 1, 1, -30, 901)
    ]


def test_amount_drift_by_week(run):
    amounts_by_day = {
        SUNDAY: [0, 10, 10, 20],
        MONDAY: [10, LARGE_AMOUNT],
        date(2025, 5, 5): [-1],
    }
    dated_amounts = [
        (day, amount) for day, amounts in amounts_by_day.items() for amount in amounts
    ]
    transactions = [
        payment(txn_id, amount=amount, day=day)
        for txn_id, (day, amount) in enumerate(dated_amounts)
    ]

    assert run("amount_drift_by_week", all_transactions=transactions) == [
        (date(2025, 4, 14), 4, 0, None),
        (MONDAY, 2, 0.5, 0.5),
        (date(2025, 5, 5), 1, 0, None),
    ]


def test_clipped_location_thresholds(run):
    transactions = [
        payment(txn_id, amount=amount)
        for txn_id, amount in enumerate([10] * 30 + [100, 10000, 0])
    ]
    transactions += [payment(100 + i, location="SOUTH") for i in range(29)]

    assert run("clipped_location_thresholds", all_transactions=transactions) == [
        ("NORTH", 32, 30, 10, 2)
    ]


def test_learned_location_thresholds(run):
    assert run("learned_location_thresholds", **REVIEW_INPUT_TABLES) == [
        ("NORTH", 10, 5, 10, 1, 0),
        ("SOUTH", 2, 1, 90000, 0, 0),
    ]


def test_stream_location_threshold_alerts(run):
    events = [
        make_event(1, amount=10),
        make_event(2, amount=11),
        make_event(3, amount=500, location="SOUTH"),
    ]
    events.append(make_event(4, amount=LARGE_AMOUNT, location=None))

    assert run(
        "stream_location_threshold_alerts",
        transaction_events=make_message_rows(events),
        **REVIEW_INPUT_TABLES,
    ) == [
        (2, 2, 1, 11, "NORTH", 10, False),
        (4, 4, 1, LARGE_AMOUNT, None, 90000, True),
    ]


def test_risky_locations(run):
    transactions = [
        payment(txn_id, location="NORTH" if txn_id < 9 else "SOUTH")
        for txn_id in range(37)
    ]
    labels = [(txn_id, txn_id < 9, None) for txn_id in range(36)]

    assert run(
        "risky_locations", all_transactions=transactions, review_labels=labels
    ) == [
        ("NORTH", 9, 9, 90, 1, 0.5, 0.25, True),
        ("SOUTH", 27, 0, 0, 0, 0, 0.25, False),
    ]


def test_risk_propagation(run):
    transactions = [
        payment(1, 1, LARGE_AMOUNT),
        payment(2, 2, LARGE_AMOUNT),
        payment(3, 2, LARGE_AMOUNT),
        payment(4, 3, LARGE_AMOUNT, "10:05:00"),
    ]
    transactions.append(payment(5, user=1, clock=None))

    assert run(
        "risk_propagation",
        all_transactions=transactions,
        review_labels=[(5, True, None)],
    ) == [
        (1, True, 0.75),
        (2, False, 0.25),
    ]


def test_case_backlog(run):
    transactions = [
        *(payment(txn_id, txn_id, LARGE_AMOUNT) for txn_id in range(3)),
        payment(3, 3),
    ]
    labels = [
        (0, False, None),
        (1, True, at("09:00:00", TUESDAY)),
        (2, None, at("09:00:00", MONDAY)),
    ]

    assert run("case_backlog", all_transactions=transactions, review_labels=labels) == [
        (SUNDAY, 3, 1, 2, 2 * LARGE_AMOUNT),
        (TUESDAY, 0, 1, 1, LARGE_AMOUNT),
    ]


def test_common_compromise_points(run):
    visits = [
        payment(1, 1),
        payment(2, 1),
        payment(3, 2),
        *(payment(txn_id, txn_id, location="SOUTH") for txn_id in (4, 5)),
    ]
    frauds = [
        payment(6, 1, day="2025-04-27"),
        payment(7, 2, clock="10:00:01", day="2025-04-27"),
    ]
    labels = [(6, True, None), (7, True, None)]

    assert run(
        "common_compromise_points",
        all_transactions=visits + frauds,
        review_labels=labels,
    ) == [
        ("NORTH", date(2025, 4, 14), 2, 1, 0.5, 2),
        ("SOUTH", date(2025, 4, 14), 2, 0, 0.5, 0),
    ]


def test_fraud_loss_estimate(run):
    transactions = [
        payment(txn_id, txn_id, amount)
        for txn_id, amount in enumerate([100, LARGE_AMOUNT, -5, 10, 10, 10])
    ]
    labels = [
        (txn_id, is_fraud, None)
        for txn_id, is_fraud in enumerate([True, True, True, False, True])
    ]
    review_probabilities = list(enumerate([0.5, 1.0, 0.25, 0.5, 0.0]))

    assert run(
        "fraud_loss_estimate",
        all_transactions=transactions,
        review_labels=labels,
        review_chances=review_probabilities,
    ) == [
        (
            date(2025, 4, 14),
            6,
            4,
            7,
            LARGE_AMOUNT + 100,
            LARGE_AMOUNT + 200,
            approx(200 * math.sqrt(0.5)),
            200,
        )
    ]


def test_mined_fraud_rules(run):
    transactions = [
        payment(txn_id, txn_id, location="NORTH" if txn_id < 20 else None)
        for txn_id in range(41)
    ]
    transactions.append(payment(99, day="2026-03-01"))
    labels = [
        (txn_id, txn_id < 10 or txn_id == 99, at("12:00:00"))
        for txn_id in [*range(41), 99]
    ]

    assert run(
        "mined_fraud_rules", all_transactions=transactions, review_labels=labels
    ) == [(None, None, "NORTH", None, 20, 10, 1, 1, 1)]


def test_publish_alert_feed(run):
    transactions = [
        payment(1, None, None, None),
        payment(2, 2, LARGE_AMOUNT),
        *(payment(txn_id, None) for txn_id in range(10, 14)),
    ]
    frequency_alerts = [
        (None, 9, at("10:15:00"), ""),
        (5, 0, at("10:16:00"), ""),
        (5, 0, None, ""),
    ]
    feed = run(
        "publish_alert_feed",
        all_transactions=transactions,
        frauds=[alert(1), alert(3)],
        frauds_hf=frequency_alerts,
    )

    assert [(*row[:5], *row[6:]) for row in feed] == [
        ("amount", 1, None, None, None, True, False),
        ("amount", 2, 2, at("10:00:00"), LARGE_AMOUNT, False, True),
        ("amount", 3, 1, at("10:00:00"), 10, True, False),
        ("frequency", None, None, at("10:15:00"), None, True, True),
        ("frequency", None, 5, at("10:16:00"), None, True, False),
    ]


def test_stream_alert_outcomes(run):
    noon = at("12:00:00")
    deadline = at("12:00:00", MONDAY)
    after_deadline = at("12:00:01", MONDAY)
    events = make_message_rows(
        make_event(txn_id, amount=LARGE_AMOUNT) for txn_id in range(1, 5)
    )
    events.append((5, after_deadline, make_event(5, amount=LARGE_AMOUNT).encode()))
    labels = [
        (1, True, noon),
        (2, False, deadline),
        (3, True, after_deadline),
        (4, True, at("11:59:59")),
    ]
    outcomes = run(
        "stream_alert_outcomes", transaction_events=events, review_labels=labels
    )

    assert [
        (offset, outcome, reviewed_at) for offset, *_, outcome, reviewed_at in outcomes
    ] == [
        (1, "confirmed", noon),
        (2, "dismissed", deadline),
        (3, "overdue", None),
        (4, "overdue", None),
    ]
