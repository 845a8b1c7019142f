"""Tests for the contract shared by Parquet and database tables."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from cardsieve import Folder
from cardsieve.schemas import (
    FREQUENCY_ALERTS,
    MAX_KAFKA_PARTITIONS,
    PAYMENT_COLUMNS,
    TRANSACTIONS,
    VALID_TRANSACTIONS,
)
from cardsieve.sources import files
from cardsieve.sources.topics import from_kafka_records, to_kafka_records
from tests.support import (
    at,
    frame,
    messages,
    payment,
    payments,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(params=["work", "database"])
def table(request):
    return request.getfixturevalue(request.param).table(TRANSACTIONS)


def create_transaction_versions_df(spark, *rows):
    """Create a transactions DataFrame from (transaction_id, amount, msg_offset) tuples."""
    return frame(
        spark,
        TRANSACTIONS.stored_columns,
        [(*payment(txn_id, amount=amount), offset) for txn_id, amount, offset in rows],
    )


def amounts(table):
    return collect_sorted_rows(table.read(), "transaction_id", "amount")


def test_pending_files_from_killed_append_are_never_committed(spark, work):
    table = work.table(TRANSACTIONS)
    table.create_if_missing()
    create_transaction_versions_df(spark, (1, 10, 1)).write.parquet(
        f"{table.location()}/_temporary/0/task_20250420_0001_m_000000"
    )
    table.append(create_transaction_versions_df(spark, (1, 10, 1)))

    assert amounts(table) == [(1, 10)]


def test_compaction_preserves_rows_versions_and_superseded_files(spark, work):
    table = work.table(TRANSACTIONS)
    table.append(create_transaction_versions_df(spark, (1, 10, 1)))
    table.upsert(create_transaction_versions_df(spark, (1, 11, 5), (2, 20, 6)))
    table.compact()
    table.upsert(create_transaction_versions_df(spark, (1, 12, 2)))

    assert amounts(table) == [(1, 11), (2, 20)]
    assert [Path(path).name for path in table.superseded()] == ["00000001"]
    assert all(files.exists(spark, path) for path in table.superseded())


@pytest.mark.parametrize("change", ["append", "upsert"])
def test_accumulated_changes_are_merged_on_read_without_rewriting_base_rows(
    spark, work, change
):
    table = work.table(TRANSACTIONS)
    table.overwrite(create_transaction_versions_df(spark, (0, 5, 50)))
    for txn_id in range(1, 6):
        getattr(table, change)(
            create_transaction_versions_df(spark, (txn_id, 10, txn_id))
        )
    table.upsert(
        create_transaction_versions_df(spark, (0, 6, 49), (1, 11, 0), (2, 12, 60))
    )

    assert amounts(table) == [(0, 5), (1, 10), (2, 12), (3, 10), (4, 10), (5, 10)]
    assert [path.name for path in Path(table.path).iterdir()] == ["00000001"]


def test_snapshot_scans_do_not_recompute_upsert_merge(spark, work):
    table = work.table(TRANSACTIONS)
    table.overwrite(
        create_transaction_versions_df(spark, (0, 5, 50), (1, 10, 1), (2, 20, 2))
    )
    table.upsert(
        create_transaction_versions_df(
            spark, (0, 6, 49), (1, 11, 51), (1, 12, 52), (3, 30, 53)
        )
    )
    snapshot_df = table.snapshot()

    assert collect_sorted_rows(snapshot_df, "transaction_id", "amount") == [
        (0, 5),
        (1, 12),
        (2, 20),
        (3, 30),
    ]
    assert "Aggregate" not in get_physical_plan(snapshot_df)
    assert any(
        f"{table.path}/00000001/rows/" in path for path in snapshot_df.inputFiles()
    )


def test_snapshot_of_upsert_only_table_is_single_scan_of_latest_rows(spark, work):
    table = work.table(TRANSACTIONS)
    table.upsert(create_transaction_versions_df(spark))
    assert table.snapshot().isEmpty()

    table.upsert(
        create_transaction_versions_df(
            spark,
            (1, 10, 5),
            (1, 11, 6),
            (2, 20, None),
            (3, 30, 7),
            (None, 40, 1),
            (None, 41, 2),
        )
    )
    table.upsert(
        create_transaction_versions_df(
            spark, (1, 12, 4), (2, 21, None), (3, None, 7), (3, None, 7)
        )
    )
    snapshot_df = table.snapshot()

    assert collect_sorted_rows(snapshot_df, "transaction_id", "amount") == [
        (None, 41),
        (1, 11),
        (2, 21),
        (3, None),
    ]
    assert snapshot_df.dtypes == table.read().dtypes
    assert get_physical_plan(snapshot_df).count("FileScan") == 1


def test_upsert_path_lookups_do_not_grow_with_superseded_writes(
    spark, work, monkeypatch
):
    table = work.table(TRANSACTIONS)
    fetched_paths = []
    original_last_first = files.last_first

    def spy_last_first(*args):
        for path in original_last_first(*args):
            fetched_paths.append(path)
            yield path

    monkeypatch.setattr(files, "last_first", spy_last_first)
    path_counts = []
    for num_superseded in (100, 5000):
        for version in range(num_superseded):
            Path(table.path, f"{version:08d}").mkdir(parents=True, exist_ok=True)
        table.overwrite(create_transaction_versions_df(spark, (1, 10, 1)))
        fetched_paths.clear()
        table.upsert(create_transaction_versions_df(spark, (1, 11, 2)))
        path_counts.append(len(fetched_paths))

    assert path_counts == [1, 1] and amounts(table) == [(1, 11)]


@pytest.mark.parametrize("spec", [FREQUENCY_ALERTS, FREQUENCY_ALERTS.retired])
def test_consecutive_kafka_offsets_share_file_and_reads_are_pruned_by_range(
    spark, work, spec
):
    def create_alerts_df(start, end):
        offsets_df = spark.range(start, end).selectExpr(
            f"id * {MAX_KAFKA_PARTITIONS} AS msg_offset"
        )
        return offsets_df.selectExpr(
            "*", *(f"NULL AS {name}" for name in FREQUENCY_ALERTS.columns)
        )

    table = work.table(spec)
    table.append(create_alerts_df(0, 2000))

    assert len(table.read().inputFiles()) == 1
    assert collect_sorted_rows(
        table.near(create_alerts_df(1990, 2010)), "msg_offset"
    ) == collect_sorted_rows(create_alerts_df(1990, 2000), "msg_offset")


@pytest.mark.parametrize("spec", [TRANSACTIONS, VALID_TRANSACTIONS])
def test_catalog_table_exposes_current_rows_after_overwrite(spark, work, catalog, spec):
    table = Folder(spark, work.root, catalog).table(spec)
    for rows in ([payment(1), payment(2**40 + 2**20)], [payment(3)], []):
        table.overwrite(payments(spark, rows))
        assert (
            collect_sorted_rows(spark.table(f"{catalog}.{spec.name}"), *PAYMENT_COLUMNS)
            == rows
        )


def test_plain_parquet_is_read_only(spark, work):
    table = work.table(TRANSACTIONS)
    payments(spark, [payment(1)]).write.parquet(table.path)

    assert collect_sorted_rows(work.read(TRANSACTIONS)) == [payment(1)]
    with pytest.raises(ValueError, match="read-only"):
        table.overwrite(payments(spark, []))
    with pytest.raises(FileNotFoundError):
        work.read(FREQUENCY_ALERTS)


def test_scratch_folders_use_checkpoint_dir_and_reject_existing_paths(spark, tmp_path):
    scratch = Folder.scratch(spark, "trial")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    assert scratch.root.startswith(checkpoint_dir)
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_kafka_records_get_unique_offsets_in_partition_order(spark):
    records_df = spark.sql(
        "SELECT *, TIMESTAMP '2025-04-20 10:00:00Z' AS timestamp "
        "FROM VALUES (0, 7L, X'01'), (1, 7L, X'02'), (0, 8L, X'03') AS records(partition, offset, value)"
    )
    rows = collect_sorted_rows(from_kafka_records(records_df))

    assert len({offset for offset, _, _ in rows}) == 3
    assert [row[1:] for row in rows] == [
        (at("10:00:00"), payload) for payload in (b"\1", b"\2", b"\3")
    ]
    assert collect_sorted_rows(
        to_kafka_records(messages(spark, ["{}"]).withColumn("key", lit(5)))
    ) == [("5", b"{}")]
