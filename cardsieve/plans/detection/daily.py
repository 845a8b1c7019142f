"""Batch detection as a resumable backfill into date-partitioned tables."""

import uuid
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit, zeroifnull

from cardsieve.functions.times import to_day, interval, moment
from cardsieve.operators.detect import (
    amount_alerts,
    frequency_alerts,
    filter_valid_payments,
)
from cardsieve.operators.keyed import union_by_name
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import PAYMENT_COLUMNS, TIMESTAMP_TYPE, TRANSACTIONS, TableSpec
from cardsieve.session import run_concurrently
from cardsieve.sources import files, metastore
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import create_literal_df, create_empty_df

DAYS_PER_CHUNK = 31
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DAILY_AMOUNT_ALERTS = TableSpec(
    "daily_amount_alerts", {**PAYMENT_COLUMNS, "reason": "string"}
)
DAILY_VALID_TRANSACTIONS = TableSpec("daily_valid_transactions", PAYMENT_COLUMNS)
DAILY_FREQUENCY_ALERTS = TableSpec(
    "daily_frequency_alerts",
    {
        "user_id": "bigint",
        "window_start": TIMESTAMP_TYPE,
        "window_end": TIMESTAMP_TYPE,
        "txn_count": "bigint",
        "reason": "string",
    },
)
_COUNT_COLUMNS = (
    "txn_count",
    "amount_alerts",
    "valid_count",
    "frequency_alerts",
    "null_amounts",
)
FINISHED_DAYS = TableSpec(
    "daily_finished_days",
    {"txn_date": "date", **dict.fromkeys(_COUNT_COLUMNS, "bigint"), "run": "string"},
    ("txn_date",),
)
OPEN_ATTEMPT = TableSpec("daily_open_attempt", {"days": "string", "attempt": "string"})

Day = date | None


class DailyBackfill:
    """Backfill three outputs partitioned as ``<table>/txn_date=<day>/run=<id>``, tracking completed days in a ledger.

    The ledger maps each day to the run that holds its rows. A day is therefore replaced atomically across all
    three outputs, even if it no longer has any alerts, and an interrupted run's output is never visible.
    Transactions with a null timestamp belong to day ``None``. Files from earlier runs are never deleted, so other
    tools should read the tables in the destination's ``catalog``, whose partitions point at the current runs.
    """

    def __init__(self, destination: Folder, rules: Rules = DEFAULT_RULES):
        if timedelta(days=1) % rules.batch_window:
            raise ValueError(
                "days can be processed separately only if the window length divides a day"
            )
        self.spark = destination.spark
        self.destination = destination
        self.rules = rules
        state_folder = Folder(self.spark, destination.root)
        self.ledger = state_folder.table(FINISHED_DAYS)
        self.attempts = state_folder.table(OPEN_ATTEMPT)

    def run(
        self,
        transactions_df: DataFrame,
        first_day: Day = None,
        last_day: Day = None,
        redo: bool = False,
        days_per_step: int = DAYS_PER_CHUNK,
    ) -> list[Day]:
        """Process the incomplete days in a range, or all of its days if ``redo`` is set, and return the days processed.

        Both bounds are inclusive. Day ``None`` is included only when neither bound is set, which is the default.
        An interrupted ``redo`` is resumed by the next ``redo`` of the same range.
        """
        runs_by_day = self._runs()
        completed_days = {
            day for day in runs_by_day if _is_in_range(day, first_day, last_day)
        }
        dates_df = transactions_df.filter(
            _date_range_filter(first_day, last_day)
        ).select(to_day("txn_time"))
        source_days = {day for (day,) in dates_df.distinct().collect()}

        attempt_id = self._resume_or_begin(f"{first_day} to {last_day}")
        skipped_days = {
            day
            for day in completed_days
            if runs_by_day[day].startswith(attempt_id) or not redo
        }
        pending_days = sorted(
            (source_days | completed_days) - skipped_days,
            key=lambda day: day or date.min,
        )
        for days in batched(pending_days, days_per_step):
            self._process(transactions_df, days, run=attempt_id + uuid.uuid4().hex[:16])
        self.attempts.overwrite(create_empty_df(self.spark, OPEN_ATTEMPT.columns))
        return pending_days

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current rows of one of the three outputs, including ``txn_date``."""
        current_partitions = [
            run if day is None else f"{run} {day}" for day, run in self._runs().items()
        ]
        return (
            self._every_run(spec)
            .filter(concat_ws(" ", "run", "txn_date").isin(current_partitions))
            .drop("run")
        )

    def summary(self) -> DataFrame:
        """Return the input and output row counts for each completed day that has transactions."""
        return self.ledger.read().filter("txn_count > 0").drop("run")

    def _resume_or_begin(self, range_key: str) -> str:
        """Return the id of the interrupted attempt for this range, or start a new one. The id prefixes its run ids."""
        open_attempts = (
            dict(self.attempts.read().collect()) if self.attempts.exists() else {}
        )
        attempt_id = open_attempts.get(range_key, uuid.uuid4().hex[:16])
        self.attempts.overwrite(
            create_literal_df(
                self.spark, OPEN_ATTEMPT.columns, [(range_key, attempt_id)]
            )
        )
        return attempt_id

    def _process(
        self, transactions_df: DataFrame, days: Sequence[Day], run: str
    ) -> None:
        chunk_df = transactions_df.filter(_days_filter(days)).withColumn(
            "txn_date", to_day("txn_time")
        )
        window_end = col("window_start") + interval(self.rules.batch_window)
        frequency_alerts_df = frequency_alerts(chunk_df, self.rules).withColumns(
            {"window_end": window_end, "txn_date": to_day("window_start")}
        )
        # Alerts are sparse; without rebalancing, every task would write a small file for every day.
        amount_alerts_df, frequency_alerts_df = (
            df.hint("rebalance", "txn_date")
            for df in (amount_alerts(chunk_df, self.rules), frequency_alerts_df)
        )
        count_dfs = run_concurrently(
            self.spark,
            partial(
                self._write, DAILY_AMOUNT_ALERTS, amount_alerts_df, run, "amount_alerts"
            ),
            partial(
                self._write,
                DAILY_VALID_TRANSACTIONS,
                filter_valid_payments(chunk_df, self.rules),
                run,
                "valid_count",
            ),
            partial(
                self._write,
                DAILY_FREQUENCY_ALERTS,
                frequency_alerts_df,
                run,
                "frequency_alerts",
            ),
        )
        count_dfs.append(
            chunk_df.selectExpr(
                "txn_date", "1 AS txn_count", "int(amount IS NULL) AS null_amounts"
            )
        )
        date_spine = explode(lit(list(days)).cast("array<date>")).alias("txn_date")
        count_dfs.append(self.spark.range(1, numPartitions=1).select(date_spine))

        daily_counts_df = (
            union_by_name(count_dfs)
            .groupBy("txn_date")
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
        )
        if self.destination.catalog:
            self._publish(days, run)
        self.ledger.upsert(daily_counts_df.withColumn("run", lit(run)))

    def _publish(self, days: Sequence[Day], run: str) -> None:
        """Point each day's catalog partitions at this run's directories, which are empty if it wrote no rows there."""
        for spec in (
            DAILY_AMOUNT_ALERTS,
            DAILY_VALID_TRANSACTIONS,
            DAILY_FREQUENCY_ALERTS,
        ):
            table_name = f"{self.destination.catalog}.{spec.name}"
            table_path = self.destination.path(spec.name)
            metastore.create_table_if_not_exists(
                self.spark, table_name, spec.schema, table_path, "txn_date date"
            )
            for day in days:
                location = files.join(
                    table_path, f"txn_date={day or _NULL_PARTITION}", f"run={run}"
                )
                files.make_folder(self.spark, location)
                partition_value = f"'{day}'" if day else "NULL"
                metastore.set_partition_location(
                    self.spark, table_name, f"txn_date = {partition_value}", location
                )

    def _write(
        self, spec: TableSpec, df: DataFrame, run: str, count_column: str
    ) -> DataFrame:
        """Write one output, then read it back and return ``txn_date`` and a 1 in ``count_column`` per written row."""
        output_df = df.select(*spec.columns, "txn_date", lit(run).alias("run"))
        files.with_isolated_append(output_df.write).partitionBy(
            "txn_date", "run"
        ).parquet(self.destination.path(spec.name))
        return (
            self._every_run(spec)
            .filter(col("run") == run)
            .select("txn_date", lit(1).alias(count_column))
        )

    def _every_run(self, spec: TableSpec) -> DataFrame:
        schema = f"{spec.schema}, txn_date date, run string"
        return self.spark.read.schema(schema).parquet(self.destination.path(spec.name))

    def _runs(self) -> dict[Day, str]:
        """Collect the current run id of each completed day, one entry per date."""
        self.ledger.create_if_missing()
        return dict(self.ledger.read().select("txn_date", "run").collect())


def batch_detection_by_day(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    first_day: Day = None,
    last_day: Day = None,
    catalog: str | None = None,
) -> DataFrame:
    """Backfill batch detection for a date range (all days by default) and report the rows written per day.

    Every day in the range is replaced, even if already completed. The exception is a retry of an interrupted call
    for the same range, which skips the days that call completed.
    """
    backfill = DailyBackfill(Folder.for_work(spark, work_dir, catalog), rules)
    backfill.run(
        Folder(spark, data_dir).read(TRANSACTIONS), first_day, last_day, redo=True
    )
    return backfill.summary()


def _is_in_range(day: Day, first_day: Day, last_day: Day) -> bool:
    if day is None:
        return first_day is None and last_day is None
    return (first_day or day) <= day <= (last_day or day)


def _date_range_filter(first_day: Day, last_day: Day) -> Column:
    """Build a predicate on ``txn_time`` itself, which, unlike one on the derived date, is pushed down to the scan."""
    condition = lit(True)
    if first_day:
        condition &= col("txn_time") >= moment(first_day)
    if last_day:
        condition &= col("txn_time") < moment(last_day) + interval(timedelta(days=1))
    return condition


def _days_filter(days: Sequence[Day]) -> Column:
    condition = col("txn_time").isNull() if None in days else lit(False)
    if non_null_days := [day for day in days if day]:
        condition |= _date_range_filter(
            min(non_null_days), max(non_null_days)
        ) & to_day("txn_time").isin(non_null_days)
    return condition
