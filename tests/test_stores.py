"""Tests for the stores and the end-to-end job under restarts, replays and failures."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from cardsieve import Folder, schemas
from cardsieve.plans.evaluation.detectors import EVALUATION_TABLES
from cardsieve.sources.folder import ParquetTable
from cardsieve.streaming import stores
from cardsieve.streaming.end_to_end import run_end_to_end
from cardsieve.streaming.runner import StreamRunner
from tests.support import (
    assert_same_rows,
    make_event,
    expected,
    messages,
    payment,
    collect_sorted_rows,
)

STORE_TEST_CASES = {
    "store_all_transactions": (stores.TRANSACTION_STORE, schemas.TRANSACTION_EVENTS),
    "store_valid_transactions": (stores.VALID_STORE, schemas.VALID_MESSAGES),
    "store_amount_alerts": (stores.AMOUNT_ALERT_STORE, schemas.AMOUNT_ALERT_MESSAGES),
    "store_frequency_alerts": (
        stores.FREQUENCY_ALERT_STORE,
        schemas.FREQUENCY_ALERT_MESSAGES,
    ),
}


def test_skipped_messages_are_logged_with_raw_payload(inbox, work):
    # The two malformed payloads are synthetic.
    payloads = [
        make_event(1, amount="made-up"),
        make_event(1, amount=20),
        make_event(1, amount=30),
        b"\xff",
    ]
    inbox.deliver(*payloads)
    stores.VALID_STORE.fill(inbox, work, StreamRunner.within(work))

    assert collect_sorted_rows(work.read(schemas.VALID_TRANSACTIONS)) == [
        payment(1, amount=20)
    ]
    assert collect_sorted_rows(
        work.read(stores.VALID_STORE.skipped),
        "msg_offset",
        "outcome",
        "bad_fields",
        "payload",
    ) == [
        (1, "rejected", "amount", payloads[0].encode()),
        (3, "duplicate", None, payloads[2].encode()),
        (4, "rejected", "payload", b"\xff"),
    ]


def test_payloads_of_accepted_messages_are_not_cached(spark, work, monkeypatch):
    cached_dfs, original_cached = [], stores.cached
    monkeypatch.setattr(
        stores, "cached", lambda df: cached_dfs.append(df) or original_cached(df)
    )
    # The malformed payload is synthetic.
    stores.VALID_STORE.apply(
        messages(spark, [make_event(1), make_event(1), "broken"]), work
    )

    assert collect_sorted_rows(cached_dfs[0], "payload") == [
        (None,),
        (None,),
        (b"broken",),
    ]


def test_backlog_is_stored_in_bounded_batches(inbox, work, monkeypatch):
    monkeypatch.setattr(stores, "BATCH_BYTES", 1)
    for amount in (10, 20):
        inbox.deliver(make_event(1, amount=amount))
    progress = StreamRunner.within(work).run(
        {"store": stores.TRANSACTION_STORE.writer(inbox, work)}
    )

    assert progress["store"].batch_count == 2
    assert collect_sorted_rows(work.read(schemas.TRANSACTIONS)) == [
        payment(1, amount=20)
    ]


def test_end_to_end_job_recovers_from_mid_batch_failure(
    spark, awkward_data, work, monkeypatch
):
    source = Folder(spark, awkward_data).topic(schemas.TRANSACTION_EVENTS)
    original_append = ParquetTable.append

    def append_then_crash(table, df):
        original_append(table, df)
        raise OSError("stopped before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(ParquetTable, "append", append_then_crash)
        run_end_to_end(source, work)

    for _ in range(2):
        assert_same_rows(
            run_end_to_end(source, work), expected("end_to_end_job", awkward_data)
        )
    assert [work.read(spec).count() for spec in EVALUATION_TABLES] == [20, 16, 2, 1]


def test_end_to_end_job_snapshots_transactions_once_per_run(inbox, work, monkeypatch):
    snapshot_specs = []
    original_snapshot = ParquetTable.snapshot
    monkeypatch.setattr(
        ParquetTable,
        "snapshot",
        lambda table: snapshot_specs.append(table.spec) or original_snapshot(table),
    )
    # The malformed payload is synthetic.
    inbox.deliver(
        make_event(1),
        make_event(1, amount=95000),
        make_event(2, user=None),
        make_event(None),
        "broken",
        None,
    )
    assert ("batch_amount", 1, 1, 0, 0, 1) in collect_sorted_rows(
        run_end_to_end(inbox, work)
    )

    work.table(schemas.TRANSACTIONS).compact()
    inbox.deliver(
        make_event(2, user=None, amount=95000), make_event(3, amount=None, clock=None)
    )
    assert collect_sorted_rows(run_end_to_end(inbox, work)) == [
        ("batch_amount", 2, 2, 0, 0, 1),
        ("batch_hf", 0, 0, 0, 0, 1),
        ("stream_amount", 2, 2, 0, 0, 1),
        ("stream_hf", 0, 0, 0, 0, 1),
    ]
    assert snapshot_specs.count(schemas.TRANSACTIONS) == 2
