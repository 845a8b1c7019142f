"""Tests for the streaming detector: routing, watermarks, restarts and query supervision."""

import json
import threading
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from cardsieve import Folder, Rules
from cardsieve.schemas import TRANSACTION_EVENTS
from cardsieve.streaming import detector, frequency
from cardsieve.streaming.frequency import split_by_offset_range, stream_frequency_live
from cardsieve.streaming.monitors import dead_letters
from cardsieve.streaming.runner import STREAM_SETTINGS, StreamRunner, append_writer
from tests.support import (
    assert_same_rows,
    make_event,
    expected,
    make_message_rows,
    messages,
    collect_sorted_rows,
    write_tables,
)


def run_live_detector(source, work, **detector_kwargs):
    return detector.run_detector(
        source,
        detector.output_topics(work),
        StreamRunner.within(work),
        **detector_kwargs
    )


def published(work, topic):
    return [
        payload.decode()
        for _, payload in collect_sorted_rows(
            work.topic(topic).read(), "msg_offset", "payload"
        )
    ]


def frequency_alerts(work):
    alerts = map(json.loads, published(work, detector.FREQUENCY_ALERT_TOPIC))
    return [
        (alert.get("user_id"), alert["txn_count"], alert["timestamp"][-8:])
        for alert in alerts
    ]


def test_published_messages_match_exact_json_format(inbox, work):
    # The malformed payload is synthetic test data.
    inbox.deliver(
        make_event(1, 7, 90000),
        make_event(2, 7, 90000.01),
        make_event(None, 7, "NaN", location=None),
        make_event(4, 7, None),
        "made-up garbage",
        make_event(5, None, None, "10:30:00"),
    )
    run_live_detector(inbox, work)

    assert published(work, detector.VALID_TOPIC) == [
        '{"transaction_id":1,"user_id":7,"amount":90000.0,"timestamp":"2025-04-20 10:00:00","location":"NORTH"}'
    ]
    assert published(work, detector.AMOUNT_ALERT_TOPIC) == [
        '{"user_id":7,"transaction_id":2,"amount":90000.01,"location":"NORTH","reason":"Unusual Amount Detected"}',
        '{"user_id":7,"amount":"NaN","reason":"Unusual Amount Detected"}',
    ]
    assert published(work, detector.FREQUENCY_ALERT_TOPIC) == [
        '{"user_id":7,"txn_count":4,"timestamp":"2025-04-20 10:15:00","reason":"High Transaction Frequency"}'
    ]


def test_window_state_survives_restarts_and_emits_once(inbox, work):
    inbox.deliver(
        *[make_event(1, 7, clock="10:14:59")] * 3,
        *[make_event(2, 8, clock="10:14:59")] * 3
    )
    inbox.deliver(
        make_event(3, 8, clock="10:15:00"), make_event(4, 9, clock="10:29:59")
    )
    assert (
        run_live_detector(inbox, work)[detector.FREQUENCY_ALERT_TOPIC].state_rows == 4
    )
    assert frequency_alerts(work) == []

    inbox.deliver(
        make_event(5, 7, clock="10:00:00"), make_event(6, 9, clock="10:30:00")
    )
    progress = run_live_detector(inbox, work)[detector.FREQUENCY_ALERT_TOPIC]
    assert (progress.input_rows, progress.state_rows) == (2, 3)
    assert frequency_alerts(work) == [(7, 4, "10:15:00")]

    inbox.deliver(
        *[make_event(7, 7, clock="10:05:00")] * 5, make_event(8, 9, clock="11:00:00")
    )
    run_live_detector(inbox, work)
    assert frequency_alerts(work) == [(7, 4, "10:15:00")]
    assert len(published(work, detector.VALID_TOPIC)) == 16


def test_rules_and_alert_timestamps_are_configurable(inbox, work):
    inbox.deliver(
        make_event(1, amount=60),
        make_event(2, amount=40),
        make_event(3, 2, None, "10:01:00"),
    )
    rules = Rules(
        amount_threshold=50,
        count_threshold=1,
        live_window=timedelta(minutes=1),
        allowed_lateness=timedelta(0),
    )
    run_live_detector(inbox, work, rules=rules, alert_times=True)

    (alert,) = map(json.loads, published(work, detector.AMOUNT_ALERT_TOPIC))
    assert (alert["transaction_id"], alert["timestamp"]) == (1, "2025-04-20 10:00:00")
    assert frequency_alerts(work) == [(1, 2, "10:01:00")]


@pytest.mark.parametrize("max_time_ahead", [None, timedelta(hours=1)])
def test_future_dated_event_suppresses_frequency_alerts_unless_max_time_ahead_is_set(
    inbox, work, max_time_ahead
):
    rules = Rules(max_time_ahead=max_time_ahead)
    inbox.deliver(make_event(1, 9, clock="23:00:00"))
    run_live_detector(inbox, work, rules=rules)
    inbox.deliver(*[make_event(2, 7)] * 4, make_event(3, 8, clock="13:00:00"))
    run_live_detector(inbox, work, rules=rules)

    assert frequency_alerts(work) == ([(7, 4, "10:15:00")] if max_time_ahead else [])
    assert collect_sorted_rows(dead_letters(inbox.read(), rules), "transaction_id") == (
        [(1,)] if max_time_ahead else []
    )
    assert len(published(work, detector.VALID_TOPIC)) == 6


@pytest.mark.parametrize(
    "job, alerts",
    [
        (detector.stream_detection_job, 1),
        (frequency.stream_frequency_restart, 1),
        (frequency.stream_frequency_live, 1),
        (frequency.stream_deduplicated_frequency_alerts, 1),
        (frequency.stream_sliding_frequency_alerts, 3),
        (frequency.stream_burst_sessions, 1),
    ],
)
def test_bursts_before_unix_epoch_raise_alerts(spark, tmp_path, job, alerts):
    timestamps = (
        ["0001-01-01 00:20:00"] * 4
        + ["1969-12-31 23:50:00"] * 4
        + ["1970-01-01 01:00:00"]
    )
    payloads = [
        json.dumps({"transaction_id": txn_id, "user_id": 7, "timestamp": timestamp})
        for txn_id, timestamp in enumerate(timestamps)
    ]

    assert (
        job(
            spark,
            write_tables(tmp_path, transaction_events=make_message_rows(payloads)),
        ).count()
        == 2 * alerts
    )


def test_failed_query_stops_other_queries(spark, inbox, work):
    inbox.deliver(make_event(1))
    failing_df = inbox.stream().select(
        raise_error("sink is gone").cast("int").alias("never")
    )
    writers = {
        "healthy": append_writer(inbox.stream(), work.path("healthy")),
        "failing": append_writer(failing_df, work.path("failing")),
    }

    with pytest.raises(StreamingQueryException, match="sink is gone"):
        StreamRunner(spark, work.path("checkpoints"), every=timedelta(seconds=1)).run(
            writers
        )
    assert spark.streams.active == []
    assert all(spark.conf.get(name, None) is None for name in STREAM_SETTINGS)


def test_processing_time_queries_are_named_and_stop_together(spark, inbox, work):
    query_names = []

    def stop_first_query():
        deadline = time.monotonic() + 60
        while len(spark.streams.active) < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
        query_names.extend(query.name.split("@")[0] for query in spark.streams.active)
        spark.streams.active[0].stop()

    stop_thread = threading.Thread(target=stop_first_query)
    stop_thread.start()
    runner = StreamRunner(spark, work.path("checkpoints"), every=timedelta(seconds=1))
    detector.run_detector(inbox, detector.output_topics(work), runner)
    stop_thread.join()

    assert sorted(query_names) == sorted(detector.OUTPUT_TOPICS)
    assert spark.streams.active == []


def test_progress_report_reflects_run_metrics(spark, data_dir):
    report = detector.stream_progress_report(spark, data_dir).toArrow()

    assert_same_rows(
        report.drop_columns(["batch_count", "rows_per_second"]),
        expected("detector_traffic", data_dir),
    )
    for message_count, batch_count, rows_per_second in collect_sorted_rows(
        report, "input_messages", "batch_count", "rows_per_second"
    ):
        assert batch_count >= 1 and (rows_per_second > 0) == (message_count > 0)


def test_batch_and_streaming_are_timed_on_same_workload(spark, awkward_data):
    batch_row, stream_row = (
        detector.stream_vs_batch_timing(spark, awkward_data).orderBy("mode").collect()
    )

    assert (batch_row.amount_alerts, batch_row.valid_count) == (
        stream_row.amount_alerts,
        stream_row.valid_count,
    )
    assert batch_row.frequency_alerts >= stream_row.frequency_alerts > 0
    for row in (batch_row, stream_row):
        assert 0 < row.txn_count < row.message_count
        assert row.seconds_per_txn * row.txn_count == pytest.approx(row.total_seconds)


@pytest.mark.parametrize(
    "count, deliveries", [(0, 1), (1, 1), (3, 3), (5, 5), (6, 5), (100, 5)]
)
def test_split_by_offset_range_includes_each_message_once_in_order(
    spark, count, deliveries
):
    batches = [
        collect_sorted_rows(batch_df, "msg_offset")
        for batch_df in split_by_offset_range(messages(spark, ["{}"] * count), 5)
    ]

    assert [offset for batch in batches for (offset,) in batch] == list(
        range(1, count + 1)
    )
    assert len(batches) == deliveries and (all(batches) or not count)


def test_multiple_micro_batches_drop_only_late_messages(spark, data_dir):
    alerts = collect_sorted_rows(
        stream_frequency_live(spark, data_dir), "user_id", "window_end", "txn_count"
    )
    windows = collect_sorted_rows(expected("live_count_bounds", data_dir))
    bounds = {
        (user, window_end): (on_time, total)
        for user, window_end, on_time, total in windows
    }
    counts = {(user, window_end): count for user, window_end, count in alerts}

    assert len(counts) == len(alerts)
    assert all(
        max(bounds[window][0], 4) <= count <= bounds[window][1]
        for window, count in counts.items()
    )
    assert {window for window, (on_time, _) in bounds.items() if on_time > 3} <= set(
        counts
    )


def test_streaming_output_matches_batch_for_closed_windows(spark, awkward_data, work):
    source = Folder(spark, awkward_data).topic(TRANSACTION_EVENTS)
    run_live_detector(source, work)

    for topic_name, routed_df in detector.route_messages(source.read()).items():
        batch_payloads = [
            payload.decode()
            for _, payload in collect_sorted_rows(routed_df, "msg_offset", "payload")
        ]
        if topic_name == detector.FREQUENCY_ALERT_TOPIC:
            batch_payloads = [
                alert
                for alert in batch_payloads
                if json.loads(alert)["timestamp"] <= "2026-03-08 03:00:00"
            ]
        assert published(work, topic_name) == batch_payloads
