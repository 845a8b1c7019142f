"""Tests for batch jobs that write tables: reruns, resuming after failure and incremental updates."""

from datetime import date, timedelta
from unittest.mock import Mock

import pytest

from cardsieve import Folder, Rules, schemas
from cardsieve.operators import keyed
from cardsieve.operators.detect import (
    alerts_by_location,
    amount_alerts,
    frequency_alerts,
)
from cardsieve.plans.audit.maintenance import compact_alert_store, repair_alert_store
from cardsieve.plans.audit.retention import (
    DEFAULT_RETENTION_CUTOFF,
    RetentionPolicy,
    store_retention_job,
)
from cardsieve.plans.detection import daily, incremental
from cardsieve.plans.detection.batch import run_batch_detection
from cardsieve.plans.detection.incremental import (
    IncrementalDetector,
    incremental_batch_detection,
)
from cardsieve.sources.folder import ParquetTable
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    frame,
    make_message_rows,
    money,
    payment,
    payments,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

DAYS = [date(2025, 4, 20), date(2025, 4, 21), date(2025, 4, 22)]


def make_burst(first_id, day, amount=95000):
    return [payment(first_id + index, amount=amount, day=day) for index in range(4)]


def test_batch_detection_handles_boundary_values_and_is_idempotent(spark, work):
    boundary_times = ["10:00:00", "10:01:00", "10:04:59", "10:05:00"]
    txn_rows = [
        *(
            payment(txn_id, 1, amount, "10:04:59")
            for txn_id, amount in enumerate([90000, 90000.01, None, -5])
        ),
        *(
            payment(10 + index, 2, None, time_of_day)
            for index, time_of_day in enumerate(boundary_times)
        ),
        *(payment(20 + index, None, None) for index in range(4)),
        *(payment(30 + index, 3, None, None) for index in range(4)),
    ]
    work.table(schemas.TRANSACTIONS).overwrite(payments(spark, txn_rows))

    for _ in range(2):
        run_batch_detection(work, work)
        assert collect_sorted_rows(
            work.read(schemas.BATCH_FREQUENCY_ALERTS), "user_id"
        ) == [(None,), (1,)]
        assert collect_sorted_rows(
            work.read(schemas.BATCH_AMOUNT_ALERTS), "transaction_id"
        ) == [(1,)]
        assert collect_sorted_rows(
            work.read(schemas.BATCH_VALID_TRANSACTIONS), "transaction_id"
        ) == [(0,), (3,)]


def test_backfill_redo_overwrites_only_selected_days_even_if_empty(spark, work):
    backfill = daily.DailyBackfill(work)
    backfill.run(
        payments(
            spark,
            make_burst(0, DAYS[0]) + make_burst(10, DAYS[1]) + make_burst(20, DAYS[2]),
        )
    )
    corrected_df = payments(
        spark, make_burst(0, DAYS[0], amount=1) + [payment(10, amount=1, day=DAYS[1])]
    )

    assert backfill.run(corrected_df) == []
    assert backfill.run(corrected_df, first_day=DAYS[1], redo=True) == DAYS[1:]
    assert collect_sorted_rows(backfill.summary()) == [
        (DAYS[0], 4, 4, 0, 1, 0),
        (DAYS[1], 1, 0, 1, 0, 0),
    ]
    assert (
        collect_sorted_rows(backfill.read(daily.DAILY_AMOUNT_ALERTS), "txn_date")
        == [(DAYS[0],)] * 4
    )
    assert collect_sorted_rows(
        backfill.read(daily.DAILY_FREQUENCY_ALERTS),
        "window_start",
        "window_end",
        "txn_count",
    ) == [(at("10:00:00"), at("10:05:00"), 4)]


@pytest.mark.parametrize("redo", [False, True])
def test_interrupted_backfill_resumes_with_unfinished_days(
    spark, work, monkeypatch, redo
):
    transactions_df = payments(
        spark, [payment(99, clock=None), *(payment(day.day, day=day) for day in DAYS)]
    )
    backfill = daily.DailyBackfill(work)
    original_upsert = ParquetTable.upsert
    should_succeed = iter([True, False])

    def fail_on_second_upsert(table, df):
        if not next(should_succeed):
            raise OSError("stopped")
        original_upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "upsert", fail_on_second_upsert)
        backfill.run(transactions_df, redo=redo, days_per_step=2)

    assert collect_sorted_rows(
        backfill.read(daily.DAILY_VALID_TRANSACTIONS), "txn_date"
    ) == [(None,), (DAYS[0],)]
    assert backfill.run(transactions_df, redo=redo) == DAYS[1:]
    assert_same_rows(
        backfill.read(daily.DAILY_VALID_TRANSACTIONS).drop("txn_date"), transactions_df
    )


def test_rerunning_corrected_day_updates_catalog_tables(spark, work, catalog, tmp_path):
    def run_daily_detection(amount, **date_range):
        txn_rows = [
            payment(1, amount=amount, day=DAYS[0]),
            payment(2, amount=95000, day=DAYS[1]),
            payment(3, clock=None),
        ]
        data_dir = write_tables(tmp_path / str(amount), all_transactions=txn_rows)
        summary_df = daily.batch_detection_by_day(
            spark, data_dir, work.root, catalog=catalog, **date_range
        )
        return collect_sorted_rows(summary_df, "txn_date", "amount_alerts")

    assert run_daily_detection(95000) == [(None, 0), (DAYS[0], 1), (DAYS[1], 1)]
    assert run_daily_detection(5, first_day=DAYS[0], last_day=DAYS[0]) == [
        (None, 0),
        (DAYS[0], 0),
        (DAYS[1], 1),
    ]
    assert collect_sorted_rows(
        spark.table(f"{catalog}.daily_amount_alerts"), "transaction_id", "txn_date"
    ) == [(2, DAYS[1])]
    assert collect_sorted_rows(
        spark.table(f"{catalog}.daily_valid_transactions"), "txn_date"
    ) == [(None,), (DAYS[0],)]


def test_backfill_rejects_windows_that_span_midnight(work):
    with pytest.raises(ValueError, match="divides a day"):
        daily.DailyBackfill(work, Rules(batch_window=timedelta(minutes=7)))


def test_incremental_updates_match_full_recompute(spark, work):
    rows_by_id = {row[0]: row for row in awkward.tables()["all_transactions"][:1000]}
    detector = IncrementalDetector(work)
    detector.start_from(payments(spark, rows_by_id.values()))

    for seed, attempts in ((2, 1), (3, 2)):
        changed_rows = awkward.tables(seed)["all_transactions"][600:1200]
        for _ in range(attempts):
            detector.apply(
                payments(spark, rows_by_id.values()), payments(spark, changed_rows)
            )
        rows_by_id |= {row[0]: row for row in changed_rows}

    final_df = payments(spark, rows_by_id.values())
    assert_same_rows(
        detector.amount_alerts(),
        amount_alerts(final_df).select("transaction_id", "user_id", "amount"),
    )
    assert_same_rows(
        detector.frequency_alerts(), frequency_alerts(final_df).drop("reason")
    )


def test_incremental_run_counts_only_affected_days_and_skips_initial_load(
    spark, work, tmp_path, monkeypatch
):
    txn_rows = make_burst(0, DAYS[0])[:3] + make_burst(10, DAYS[2])
    data_dir = write_tables(
        tmp_path / "data",
        all_transactions=txn_rows,
        transaction_events=make_message_rows([make_event(5)]),
    )
    incremental_batch_detection(spark, data_dir, work.root)

    monkeypatch.delattr(IncrementalDetector, "start_from")
    monkeypatch.setattr(
        incremental, "window_counts", Mock(wraps=incremental.window_counts)
    )

    assert collect_sorted_rows(
        incremental_batch_detection(spark, data_dir, work.root),
        "old_count",
        "new_count",
    ) == [(3, 4)]
    counted_df, _ = incremental.window_counts.call_args.args
    assert collect_sorted_rows(counted_df) == txn_rows[
        :3
    ] and "GreaterThanOrEqual(txn_time" in get_physical_plan(counted_df)


def test_alert_store_repair_is_idempotent(spark, awkward_data):
    source = Folder(spark, awkward_data)
    working_copy = source.working_copy(schemas.AMOUNT_ALERTS)
    transactions_df = source.read(schemas.TRANSACTIONS)

    assert set(
        collect_sorted_rows(repair_alert_store(working_copy, transactions_df), "repair")
    ) == {("inserted",), ("time_filled",)}
    repaired_df = working_copy.read(schemas.AMOUNT_ALERTS)
    assert repair_alert_store(working_copy, transactions_df).isEmpty()
    assert_same_rows(working_copy.read(schemas.AMOUNT_ALERTS), repaired_df)


def test_compaction_overwrites_store_and_leaves_no_duplicates(spark, awkward_data):
    working_copy = Folder(spark, awkward_data).working_copy(schemas.FREQUENCY_ALERTS)

    assert_same_rows(
        compact_alert_store(working_copy).drop("copies"),
        working_copy.read(schemas.FREQUENCY_ALERTS),
    )
    assert set(collect_sorted_rows(compact_alert_store(working_copy), "copies")) == {
        (1,)
    }


def test_interrupted_retention_resumes_without_losing_or_duplicating_rows(
    spark, work, tmp_path, monkeypatch
):
    txn_rows = [payment(1), payment(2), payment(3, clock=None)]
    tables = {
        "all_transactions": txn_rows,
        "frauds_hf": [(1, 4, at("10:15:00"), "why")] * 2,
    }
    data_dir = write_tables(
        tmp_path / "data", **tables, review_labels=[(2, None, None)]
    )
    for spec in schemas.STORE_TABLES:
        Folder(spark, data_dir).working_copy(spec, work.root)

    def fail_overwrite(table, df):
        raise OSError("stopped after archiving")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ParquetTable, "overwrite", fail_overwrite)
        store_retention_job(spark, data_dir, work.root)

    for _ in range(2):
        assert collect_sorted_rows(store_retention_job(spark, data_dir, work.root)) == [
            ("all_transactions", None, 1, 0, 1, 0, 0),
            ("all_transactions", DAYS[0], 2, 1, 1, 1, 10),
            ("frauds_hf", DAYS[0], 2, 2, 0, 0, 0),
        ]


@pytest.fixture
def aged_data(tmp_path):
    """Write store tables whose timestamps match the transactions table, conflict with it, or are null."""
    cutoff_date = DEFAULT_RETENTION_CUTOFF.date()
    valid_rows = [
        payment(1, day=cutoff_date),
        payment(2),
        payment(3),
        payment(4),
        payment(5),
        payment(6),
    ]
    return write_tables(
        tmp_path / "data",
        all_transactions=[
            payment(1),
            payment(2),
            payment(3, clock=None),
            payment(4, clock="00:00:00", day=cutoff_date),
        ],
        valid_transactions=valid_rows,
        frauds=[
            (*payment(txn_id, amount=None, clock=None), "why") for txn_id in (1, 2, 7)
        ],
        frauds_hf=[(None, 4, None, "why"), (1, 4, at("10:15:00"), "why")] * 2,
        review_labels=[
            (1, False, None),
            (2, None, None),
            (2, None, None),
            (6, None, None),
            (None, None, None),
        ],
    )


@pytest.mark.parametrize("broadcast_rows", [0, keyed.BROADCAST_ROWS])
def test_retention_prefers_source_transaction_time_over_stored_time(
    spark, work, aged_data, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", broadcast_rows)
    Folder(spark, aged_data).working_copy(schemas.TRANSACTIONS, work.root)
    work.table(schemas.TRANSACTIONS).upsert(payments(spark, [payment(4), payment(8)]))

    assert collect_sorted_rows(store_retention_job(spark, aged_data, work.root)) == [
        ("all_transactions", None, 1, 0, 1, 0, 0),
        ("all_transactions", DAYS[0], 3, 2, 1, 1, 20),
        ("all_transactions", DEFAULT_RETENTION_CUTOFF.date(), 1, 0, 1, 0, 0),
        ("frauds", None, 1, 0, 1, 0, 0),
        ("frauds", DAYS[0], 2, 1, 1, 1, 0),
        ("frauds_hf", None, 2, 0, 2, 0, 0),
        ("frauds_hf", DAYS[0], 2, 2, 0, 0, 0),
        ("valid_transactions", DAYS[0], 5, 3, 2, 2, 30),
        ("valid_transactions", DEFAULT_RETENTION_CUTOFF.date(), 1, 0, 1, 0, 0),
    ]
    assert collect_sorted_rows(work.read(schemas.VALID_TRANSACTIONS)) == [
        payment(2),
        payment(4),
        payment(6),
    ]


def test_retention_does_not_rescan_transactions_and_labels_per_step(
    spark, work, aged_data
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source = Folder(spark, aged_data)
    for spec in schemas.STORE_TABLES:
        source.working_copy(spec, work.root)
    input_dfs = [
        df.mapInArrow(count_rows, df.schema)
        for df in map(source.read, (schemas.TRANSACTIONS, schemas.VERDICTS))
    ]
    retention = RetentionPolicy(
        work, work.path("archive"), *input_dfs, DEFAULT_RETENTION_CUTOFF
    )
    initial_rows_read = rows_read.value
    for spec in schemas.STORE_TABLES:
        retention.move(spec)

    assert (
        sum(
            count
            for (count,) in collect_sorted_rows(retention.summary(), "archived_rows")
        )
        == 7
    )
    assert rows_read.value == initial_rows_read


def test_retention_looks_up_each_store_in_separate_tasks(spark, work, aged_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    source = Folder(session, aged_data)
    retention = RetentionPolicy(
        source,
        work.root,
        source.read(schemas.TRANSACTIONS),
        source.read(schemas.VERDICTS),
        DEFAULT_RETENTION_CUTOFF,
    )
    written_files = retention.special_cases[
        schemas.VALID_TRANSACTIONS.name
    ].inputFiles()

    assert (
        max(
            len(set(collect_sorted_rows(session.read.parquet(path), "store_name")))
            for path in written_files
        )
        == 1
    )


def test_retention_join_never_matches_null_ids_and_matches_all_duplicates(
    spark, work, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        all_transactions=[payment(1), payment(1, day=DAYS[1]), payment(2)],
        valid_transactions=[payment(2, clock=None), payment(2, clock=None)],
        frauds=[(*payment(None), "why")],
    )

    assert collect_sorted_rows(store_retention_job(spark, data_dir, work.root)) == [
        ("all_transactions", DAYS[0], 3, 3, 0, 0, 30),
        ("all_transactions", DAYS[1], 2, 2, 0, 0, 20),
        ("frauds", DAYS[0], 2, 1, 1, 0, 10),
        ("valid_transactions", DAYS[0], 2, 2, 0, 0, 20),
    ]


def test_location_thresholds_fall_back_to_default(spark):
    thresholds_df = frame(
        spark,
        {"location_code": "string", "threshold": schemas.AMOUNT},
        [("NORTH", money(50))],
    )
    txn_rows = [
        payment(1, amount=51),
        payment(2, amount=50),
        payment(3, amount=51, location="EAST"),
        payment(4, amount=90001, location=None),
    ]

    assert collect_sorted_rows(
        alerts_by_location(payments(spark, txn_rows), thresholds_df), "transaction_id"
    ) == [(1,), (4,)]
