"""Incrementally update the batch alerts from new and corrected transactions, without a full recompute."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from cardsieve.functions.scores import holds
from cardsieve.functions.times import interval
from cardsieve.operators.detect import (
    USER_WINDOW_KEY,
    amount_alerts,
    frequency_alerts,
    window_counts,
)
from cardsieve.operators.keyed import latest_per_key, lookup_join, union_by_name
from cardsieve.operators.validate import TRANSACTION_RECORD, select_accepted, validate
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import (
    AMOUNT,
    TRANSACTION_KEY,
    OFFSET,
    TIMESTAMP_TYPE,
    TRANSACTION_EVENTS,
    TRANSACTIONS,
    BlockPartitioning,
    TableSpec,
)
from cardsieve.session import materialize, run_concurrently
from cardsieve.sources.folder import Folder

_AMOUNT_ALERTS = TableSpec(
    "incremental_amount_alerts",
    {
        "transaction_id": "bigint",
        "user_id": "bigint",
        "amount": AMOUNT,
        "is_active": "boolean",
    },
    TRANSACTION_KEY,
)
_FREQUENCY_ALERTS = TableSpec(
    "incremental_frequency_alerts",
    {
        "user_id": "bigint",
        "window_start": TIMESTAMP_TYPE,
        "txn_count": "bigint",
        "is_active": "boolean",
    },
    USER_WINDOW_KEY,
)


class IncrementalDetector:
    """Maintains two alert tables by upserting changes. Withdrawn alerts are soft-deleted via ``is_active``."""

    def __init__(self, destination: Folder, rules: Rules = DEFAULT_RULES):
        self.destination = destination
        self.rules = rules

    def has_started(self) -> bool:
        return all(
            self.destination.table(spec).exists()
            for spec in (_AMOUNT_ALERTS, _FREQUENCY_ALERTS)
        )

    def start_from(self, transactions: DataFrame) -> None:
        """Initialize the alert tables with a full load."""
        self.destination.overwrite_all(
            (
                _AMOUNT_ALERTS,
                amount_alerts(transactions, self.rules).withColumn(
                    "is_active", lit(True)
                ),
            ),
            (
                _FREQUENCY_ALERTS,
                frequency_alerts(transactions, self.rules).withColumn(
                    "is_active", lit(True)
                ),
            ),
        )

    def apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Update the tables and return the alerts that were added, withdrawn or changed.

        ``snapshot`` holds the transactions the tables currently reflect, and ``changes`` one new version per id.
        Only the windows affected by a change are recounted. The call is idempotent.
        """
        columns = ["transaction_id", "user_id", "amount", "txn_time"]
        additions = materialize(changes.select(*columns, lit(1).alias("sign")))
        replaced = snapshot.join(additions, "transaction_id", "left_semi")
        retractions = materialize(replaced.select(*columns, lit(-1).alias("sign")))
        deltas = additions.unionByName(retractions)

        amount_changes, frequency_changes = run_concurrently(
            snapshot.sparkSession,
            partial(self._update_amounts, deltas),
            partial(self._update_windows, snapshot, deltas),
        )
        change_type = (
            when(~col("was_active"), "added")
            .when(~col("is_active"), "withdrawn")
            .otherwise("changed")
        )
        return union_by_name([amount_changes, frequency_changes]).select(
            "rule_name",
            "transaction_id",
            *USER_WINDOW_KEY,
            change_type.alias("change_type"),
            "old_amount",
            "new_amount",
            "old_count",
            "new_count",
        )

    def amount_alerts(self) -> DataFrame:
        return (
            self.destination.read(_AMOUNT_ALERTS).filter("is_active").drop("is_active")
        )

    def frequency_alerts(self) -> DataFrame:
        return (
            self.destination.read(_FREQUENCY_ALERTS)
            .filter("is_active")
            .drop("is_active")
        )

    def _update_amounts(self, deltas: DataFrame) -> DataFrame:
        amounts = deltas.groupBy("transaction_id").agg(
            expr("max(amount) FILTER (WHERE sign < 0)").alias("old_amount"),
            expr("max(amount) FILTER (WHERE sign > 0)").alias("new_amount"),
            expr("max(user_id) FILTER (WHERE sign > 0)").alias("user_id"),
        )
        alerts = _mark_active_alerts(
            amounts,
            self.rules.is_large("old_amount"),
            self.rules.is_large("new_amount"),
        )
        self.destination.table(_AMOUNT_ALERTS).upsert(
            alerts.withColumnRenamed("new_amount", "amount")
        )
        # An alert whose only change is its user_id is upserted above, but not reported.
        changed_alerts = alerts.filter("old_amount IS DISTINCT FROM new_amount")
        return changed_alerts.drop("user_id").withColumn("rule_name", lit("amount"))

    def _update_windows(self, snapshot: DataFrame, deltas: DataFrame) -> DataFrame:
        window_duration = self.rules.batch_window
        net_deltas = window_counts(
            deltas, window_duration, [F.sum("sign").alias("shift")]
        ).drop("txn_count")
        count_deltas = materialize(net_deltas.filter("shift <> 0"))
        # Spark pushes the semi join below the aggregation when there are few deltas, and joins after it otherwise.
        affected = snapshot.filter(_window_days_filter(count_deltas, window_duration))
        existing_counts = lookup_join(
            window_counts(affected, window_duration),
            count_deltas,
            USER_WINDOW_KEY,
            "left_semi",
        )
        old_count = zeroifnull(F.sum("txn_count"))
        counts = (
            union_by_name([existing_counts, count_deltas])
            .groupBy(*USER_WINDOW_KEY)
            .agg(
                old_count.alias("old_count"),
                (old_count + F.sum("shift")).alias("new_count"),
            )
        )
        alerts = _mark_active_alerts(
            counts,
            self.rules.is_frequent("old_count"),
            self.rules.is_frequent("new_count"),
        )
        self.destination.table(_FREQUENCY_ALERTS).upsert(
            alerts.withColumnRenamed("new_count", "txn_count")
        )
        return alerts.withColumn("rule_name", lit("frequency"))


def incremental_batch_detection(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the batch alerts that are added, withdrawn or changed by ingesting the input topic.

    Only the first run in a ``work_dir`` applies the rules to the full transactions table.
    """
    data = Folder(spark, data_dir)
    snapshot = data.read(TRANSACTIONS)
    records = select_accepted(
        validate(data.topic(TRANSACTION_EVENTS).read(), TRANSACTION_RECORD),
        TRANSACTION_RECORD,
    )
    detector = IncrementalDetector(Folder.for_work(spark, work_dir), rules)
    if not detector.has_started():
        detector.start_from(snapshot)
    return detector.apply(snapshot, latest_per_key(records, TRANSACTION_KEY, OFFSET))


def _window_days_filter(windows: DataFrame, window_duration: timedelta) -> Column:
    """Build a pushdown predicate on txn_time that covers the given windows, with one range per day."""
    bounds = F.min("window_start").cast("string"), (
        F.max("window_start") + interval(window_duration)
    ).cast("string")
    daily_bounds = (
        windows.groupBy(BlockPartitioning("window_start", is_time=True).number)
        .agg(*bounds)
        .collect()
    )
    ranges = [
        f"txn_time >= {TIMESTAMP_TYPE} '{start}' AND txn_time < {TIMESTAMP_TYPE} '{end}'"
        for _, start, end in sorted(daily_bounds)
    ]
    return expr(" OR ".join(ranges) or "false")


def _mark_active_alerts(
    df: DataFrame, was_active: Column, is_active: Column
) -> DataFrame:
    flagged = df.withColumns(
        {"was_active": holds(was_active), "is_active": holds(is_active)}
    )
    return materialize(flagged.filter("was_active OR is_active"))
