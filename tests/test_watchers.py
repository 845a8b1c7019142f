"""Tests that the auxiliary streaming jobs give consistent results across micro-batches, restarts and replays."""

from pathlib import Path

import pytest

from cardsieve import Folder
from cardsieve.streaming import monitors
from cardsieve.streaming.card_testing import CARD_TESTING_ALERTS
from cardsieve.streaming.early_alerts import EARLY_ALERTS
from cardsieve.streaming.enrichment import ENRICHED_ALERTS
from cardsieve.streaming.runner import StreamRunner
from cardsieve.streaming.scoring import LIVE_SCORES
from cardsieve.streaming.watchers import Watchers
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    expected,
    make_message_rows,
    collect_sorted_rows,
)


def watch(inbox, work, name, stores=None):
    return StreamRunner.within(work).run(Watchers(inbox, work, stores).writers(name))[
        name
    ]


def read_appended_rows(work, name):
    return work.spark.read.parquet(work.path(name))


def delete_last_checkpoint_commit(work, name):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(work.path("checkpoints"), name, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name, table, job",
    [
        ("dead_letters", None, "stream_dead_letters"),
        ("enriched_amount_alerts", ENRICHED_ALERTS, "stream_enriched_amount_alerts"),
        ("location_threshold_alerts", None, "stream_location_threshold_alerts"),
        ("early_frequency_alerts", EARLY_ALERTS, "stream_early_frequency_alerts"),
        ("card_testing_alerts", CARD_TESTING_ALERTS, "stream_probe_then_large"),
        ("user_activity", monitors.USER_ACTIVITY, "stream_user_activity"),
        ("location_hours", monitors.LOCATION_HOURS, "stream_location_monitor"),
    ],
)
def test_output_is_unaffected_by_batch_boundaries_and_replay(
    spark, awkward_data, inbox, work, name, table, job
):
    stores = Folder(spark, awkward_data)
    events = sorted(awkward.tables()["transaction_events"])
    inbox.deliver_rows(events[:400])
    watch(inbox, work, name, stores)
    delete_last_checkpoint_commit(work, name)
    inbox.deliver_rows(events[400:])
    watch(inbox, work, name, stores)

    result_df = (
        work.read(table) if table else read_appended_rows(work, name).drop("payload")
    )
    assert_same_rows(result_df, expected(job, awkward_data))


def test_early_alert_is_emitted_in_same_batch_as_fourth_message(inbox, work):
    batches = [
        [
            make_event(1),
            make_event(2),
            make_event(3),
            make_event(4, 2, clock="23:00:00"),
        ],
        [make_event(5), make_event(6)],
        [make_event(7)] * 4,
    ]
    alerts_after_each_batch = []
    for batch in batches:
        inbox.deliver(*batch)
        watch(inbox, work, "early_frequency_alerts")
        alerts_after_each_batch.append(
            collect_sorted_rows(work.read(EARLY_ALERTS), "transaction_id")
        )

    assert alerts_after_each_batch == [[], [(5,)], [(5,)]]


def test_early_alert_counts_lagging_partition_and_ignores_replayed_messages(
    inbox, work
):
    leading_rows = make_message_rows([make_event(1), make_event(2)], first_offset=900)
    lagging_rows = make_message_rows([make_event(3), make_event(4)])
    for batch in (leading_rows, leading_rows + lagging_rows):
        inbox.deliver_rows(batch)
        watch(inbox, work, "early_frequency_alerts")

    assert collect_sorted_rows(work.read(EARLY_ALERTS), "transaction_id") == [(4,)]


def test_deduplication_state_survives_restart_and_expires_with_window(inbox, work):
    inbox.deliver(
        *(make_event(txn_id, user) for user in (1, 2) for txn_id in (1, 2, 3))
    )
    watch(inbox, work, "distinct_frequency_alerts")
    inbox.deliver(
        make_event(3, 1), make_event(4, 2), make_event(5, 3, clock="10:30:00")
    )
    progress = watch(inbox, work, "distinct_frequency_alerts")

    assert collect_sorted_rows(
        read_appended_rows(work, "distinct_frequency_alerts"), "user_id", "txn_count"
    ) == [(2, 4)]
    assert progress.state_rows == 1


def test_late_message_merges_two_session_windows(inbox, work):
    inbox.deliver(
        make_event(1, clock="10:00:00"),
        make_event(2, clock="10:10:00"),
        make_event(3, amount=95000, clock="10:10:00"),
    )
    watch(inbox, work, "burst_sessions")
    inbox.deliver(make_event(4, clock="10:05:00"), make_event(5, 2, clock="10:30:00"))
    progress = watch(inbox, work, "burst_sessions")

    assert collect_sorted_rows(read_appended_rows(work, "burst_sessions")) == [
        (1, at("10:00:00"), at("10:15:00"), 4, 1)
    ]
    assert progress.state_rows == 1


def test_live_scoring_reuses_saved_model_after_restart(
    spark, awkward_data, empty_data, inbox, work
):
    for stores_path in (awkward_data, empty_data):
        inbox.deliver(
            make_event(1, 7, 95000), make_event(2, None, -1e300, location="NOWHERE")
        )
        watch(inbox, work, "live_scores", Folder(spark, stores_path))

    scores = [
        score
        for _, score in collect_sorted_rows(
            work.read(LIVE_SCORES), "msg_offset", "fraud_score"
        )
    ]
    assert scores[:2] == scores[2:] and scores[0] != scores[1]
