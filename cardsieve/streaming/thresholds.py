"""Streaming amount alerts based on learned per-location thresholds."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.decode import decode
from cardsieve.operators.detect import alerts_by_location
from cardsieve.plans.tuning.amounts import LOCATION_THRESHOLDS, fit_location_thresholds
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import OFFSET, TRANSACTION_EVENTS, TRANSACTIONS, VERDICTS
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Warehouse
from cardsieve.streaming.runner import append_backlog

_FIELDS = ("transaction_id", "user_id", "amount", "location_code")


def location_threshold_alerts(
    messages: DataFrame,
    stores: Warehouse,
    work: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return messages above their location's threshold, flagging those that also exceed the fixed threshold.

    Thresholds are persisted in ``work`` and reused after a restart. If none exist yet, they are
    first fitted on the transactions and verdicts in ``stores``.
    """
    thresholds = work.table(LOCATION_THRESHOLDS)
    if not thresholds.exists():
        thresholds.overwrite(
            fit_location_thresholds(
                stores.read(TRANSACTIONS), stores.read(VERDICTS), rules
            )
        )
    alerts = alerts_by_location(
        decode(messages, *_FIELDS), thresholds.snapshot(), rules
    )
    return alerts.select(
        OFFSET, *_FIELDS, "threshold", rules.is_large().alias("above_fixed_threshold")
    )


def stream_location_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream amount alerts using each location's learned threshold instead of the fixed one."""
    data = Folder(spark, data_dir)
    work = Folder.for_work(spark, work_dir)
    alerts = location_threshold_alerts(
        data.topic(TRANSACTION_EVENTS).stream(), data, work, rules
    )
    return append_backlog(alerts, "location_threshold_alerts", work)
