"""Reconstruct the transaction version history that upserts overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from cardsieve.operators.keyed import union_by_name
from cardsieve.operators.ordered import Ordering, RunningAggregate
from cardsieve.operators.validate import TRANSACTION_RECORD, select_accepted, validate
from cardsieve.schemas import (
    TRANSACTION_KEY,
    OFFSET,
    PAYMENT_COLUMNS,
    TRANSACTION_EVENTS,
    TRANSACTIONS,
    TableSpec,
)
from cardsieve.session import materialize
from cardsieve.sources.folder import Folder

VERSION_HISTORY = TableSpec(
    "transaction_versions",
    {
        "transaction_id": "bigint",
        "version_number": "int",
        **PAYMENT_COLUMNS,
        "from_offset": "bigint",
        "to_offset": "bigint",
    },
    ("transaction_id", "version_number"),
)


def build_version_history(transactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per version of each transaction that appears in the valid ``messages``.

    The stored row is the first version and has a null from_offset. Consecutive duplicates do not create a
    version, but reverting to earlier values does. Heavily redelivered ids are split across tasks to avoid skew.
    """
    records = materialize(
        select_accepted(validate(messages, TRANSACTION_RECORD), TRANSACTION_RECORD)
    )
    existing = transactions.join(
        records.select(*TRANSACTION_KEY).distinct(), list(TRANSACTION_KEY), "left_semi"
    )
    all_records = union_by_name([records, existing])
    by_offset = Ordering.balanced(records, [OFFSET], per="transaction_id")

    values = struct("user_id", "amount", "txn_time", "location_code")
    with_previous = by_offset.accumulate(
        all_records,
        previous=RunningAggregate("max", struct(OFFSET, values.alias("values"))),
    )
    versions = with_previous.filter(~col("previous.values").eqNullSafe(values)).drop(
        "previous"
    )

    numbered = by_offset.accumulate(
        versions,
        earlier=RunningAggregate("sum", lit(1)),
        to_offset=RunningAggregate("min", col(OFFSET), over="after"),
    )
    return VERSION_HISTORY.conform(
        numbered.withColumns(
            {"version_number": col("earlier") + 1, "from_offset": col(OFFSET)}
        )
    )


def transaction_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the version history of each transaction that appears in the input topic."""
    data = Folder(spark, data_dir)
    versions = build_version_history(
        data.read(TRANSACTIONS), data.topic(TRANSACTION_EVENTS).read()
    )
    return Folder.for_work(spark, work_dir).save(VERSION_HISTORY, versions)
