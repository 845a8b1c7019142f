"""Tests for the CLI commands, run in the order an operator would use them."""

import shlex

import pytest

from cardsieve import schemas
from cardsieve.cli import Commands, build_parser, main
from cardsieve.plans.detection.daily import DailyBackfill
from tests.support import make_event, payment, collect_sorted_rows, write_tables


@pytest.fixture
def cardsieve(spark):
    return lambda command: main(shlex.split(command), spark)


def test_pipeline_runs_end_to_end(cardsieve, inbox, work, capsys):
    inbox.deliver(
        *(make_event(txn_id, amount=600) for txn_id in range(4)),
        make_event(9, 2, 5, "11:00:00"),
    )
    checkpoint_args = f"--checkpoints {work.root}/checkpoints"

    cardsieve(
        f"detect-live --source {inbox.path} --output {work.root} {checkpoint_args} --amount-threshold 500 "
        f"--topic fraud-alerts={work.root}/large"
    )
    for table_name, source_path in {
        "all_transactions": inbox.path,
        "frauds": work.path("large"),
        "frauds_hf": work.topic("fraud-alert-hf").path,
    }.items():
        cardsieve(
            f"store {table_name} --source {source_path} --tables {work.root} {checkpoint_args}"
        )
    cardsieve(f"compact all_transactions --tables {work.root}")
    cardsieve(f"mend-alerts --tables {work.root}")
    cardsieve(
        f"detect-batch --tables {work.root} --output {work.root} --amount-threshold 500"
    )
    cardsieve(
        f"evaluate --tables {work.root} --batch-results {work.root} --output {work.root} --amount-threshold 500"
    )

    assert "|Amount Fraud        |1.0      |1.0     |" in capsys.readouterr().out
    assert collect_sorted_rows(
        work.read(schemas.AMOUNT_ALERTS), *schemas.PAYMENT_COLUMNS
    ) == [payment(txn_id, amount=600) for txn_id in range(4)]


def test_builtin_jobs_are_listed_and_run_by_name(
    cardsieve, spark, awkward_data, tmp_path, capsys
):
    cardsieve("jobs")
    cardsieve(
        f"run confusion_matrices --data {awkward_data} --output {tmp_path}/result"
    )

    assert "confusion_matrices" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/result").count() == 16


def test_job_accepts_rule_and_job_options_and_rejects_others(
    cardsieve, spark, work, tmp_path
):
    txn_rows = [
        payment(1, amount=600),
        payment(2, amount=400),
        payment(3, day="2025-04-21"),
    ]
    data_dir = write_tables(tmp_path / "data", all_transactions=txn_rows)
    job_args = f"--work-dir {work.root} --last-day 2025-04-20 --amount-threshold 500"
    cardsieve(f"run batch_detection_by_day --data {data_dir} {job_args}")

    assert collect_sorted_rows(
        DailyBackfill(work).summary(), "txn_count", "amount_alerts"
    ) == [(2, 1)]
    with pytest.raises(ValueError, match="takes no --last-day, --work-dir"):
        cardsieve(f"run event_span_stats --data {data_dir} {job_args}")


def test_kafka_url_is_parsed_into_connector_options(spark):
    command = "store frauds --source kafka://a:1,b:2/alerts --tables t --checkpoints c"
    command += " --topic-option startingOffsets=earliest"
    topic = Commands(spark, build_parser().parse_args(command.split())).source()

    assert topic.name == "alerts"
    assert topic.options == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "startingOffsets": "earliest",
    }
