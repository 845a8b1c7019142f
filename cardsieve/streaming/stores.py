"""Ingest messages from their topics into the four stores.

Every stored row records the offset of its source message. Writes depend on those offsets rather than on
the batch ID, so they are idempotent across restarts, different batch boundaries and replays after a lost
checkpoint. In a first-write-wins store rows are immutable, so messages with the same key must not arrive
out of offset order across batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from cardsieve import schemas
from cardsieve.operators import validate
from cardsieve.operators.keyed import broadcast_if_small, lookup_join, union_by_name
from cardsieve.schemas import OFFSET, TIMESTAMP_TYPE, TableSpec
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Table, Warehouse
from cardsieve.sources.topics import Topic
from cardsieve.streaming.runner import StreamRunner, cached, run_backlog_into_table

# A backlog is processed in micro-batches of this size, with a checkpoint after each.
BATCH_BYTES = 32 << 30

_SKIPPED_COLUMNS = {
    OFFSET: "bigint",
    "arrived_at": TIMESTAMP_TYPE,
    "payload": "binary",
    "outcome": "string",
    "bad_fields": "string",
}
_OUTCOME = f"""CASE
    WHEN bad_fields IS NOT NULL THEN 'rejected'
    WHEN is_stored AND holder = {OFFSET} THEN 'replayed'
    WHEN is_stored OR holder <> {OFFSET} THEN 'duplicate'
    ELSE 'stored'
END"""


@dataclass(frozen=True)
class Store:
    """A target table, its record schema and its conflict policy (first-write-wins or last-write-wins)."""

    table: TableSpec
    record: tuple[validate.Field, ...]
    last_wins: bool = False

    @property
    def skipped(self) -> TableSpec:
        """The log table for messages that were not stored; their ``outcome`` is 'rejected' or 'duplicate'."""
        return TableSpec(f"{self.table.name}_skipped", _SKIPPED_COLUMNS, (OFFSET,))

    def writer(self, source: Topic, warehouse: Warehouse) -> DataStreamWriter:
        """Return a writer that ingests the topic into the store, creating its tables if they are missing.

        A first-write-wins store keyed by ID reads a backlog in a single batch, because the files may be out of order.
        If they are known to be ordered, the topic's options can override this.
        """
        warehouse.create_missing(self.table, self.skipped)
        is_order_independent = self.last_wins or self.table.key == (OFFSET,)
        messages = source.stream(BATCH_BYTES if is_order_independent else None)
        return messages.writeStream.foreachBatch(
            lambda batch, _: self._store(batch, warehouse)
        )

    def fill(self, source: Topic, warehouse: Warehouse, runner: StreamRunner) -> None:
        runner.run({self.table.name: self.writer(source, warehouse)})

    def apply(self, messages: DataFrame, warehouse: Warehouse) -> None:
        """Store one batch of messages and log those that are skipped."""
        warehouse.create_missing(self.table, self.skipped)
        self._store(messages, warehouse)

    def _store(self, messages: DataFrame, warehouse: Warehouse) -> None:
        """Validate and write a batch. The table and log writes are each idempotent, so any failure is safe to retry.

        Only the parsed columns and the payloads of rejected messages are cached.
        """
        table = warehouse.table(self.table)
        skipped = warehouse.table(self.skipped)
        rejected_payload = expr("CASE WHEN bad_fields IS NOT NULL THEN payload END")
        with cached(
            validate.validate(messages, self.record).withColumn(
                "payload", rejected_payload
            )
        ) as validated:
            if self.last_wins:
                _upsert_last_wins(validated, table, skipped)
            else:
                _insert_first_wins(
                    messages,
                    validated,
                    table,
                    skipped,
                    warehouse.table(self.table.retired),
                )


TRANSACTION_STORE = Store(
    schemas.TRANSACTIONS, validate.TRANSACTION_RECORD, last_wins=True
)
VALID_STORE = Store(schemas.VALID_TRANSACTIONS, validate.VALID_RECORD)
AMOUNT_ALERT_STORE = Store(schemas.AMOUNT_ALERTS, validate.AMOUNT_ALERT_RECORD)
FREQUENCY_ALERT_STORE = Store(schemas.FREQUENCY_ALERTS, validate.FREQUENCY_ALERT_RECORD)
STORES = {
    store.table.name: store
    for store in (
        TRANSACTION_STORE,
        VALID_STORE,
        AMOUNT_ALERT_STORE,
        FREQUENCY_ALERT_STORE,
    )
}


def store_all_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the input topic into a copy of the transaction store, keeping the latest message per ID."""
    return _apply_to_copy(
        TRANSACTION_STORE, Folder(spark, data_dir), schemas.TRANSACTION_EVENTS, work_dir
    )


def store_valid_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert valid transactions into a copy of their store, keeping the first message per ID."""
    return _apply_to_copy(
        VALID_STORE, Folder(spark, data_dir), schemas.VALID_MESSAGES, work_dir
    )


def store_amount_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert amount alerts into a copy of their store, filling defaults and keeping the first per transaction."""
    return _apply_to_copy(
        AMOUNT_ALERT_STORE,
        Folder(spark, data_dir),
        schemas.AMOUNT_ALERT_MESSAGES,
        work_dir,
    )


def store_frequency_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append frequency alerts to a copy of their store, filling defaults and writing each message exactly once."""
    return _apply_to_copy(
        FREQUENCY_ALERT_STORE,
        Folder(spark, data_dir),
        schemas.FREQUENCY_ALERT_MESSAGES,
        work_dir,
    )


def _apply_to_copy(
    store: Store, data: Folder, topic: str, work_dir: str | None
) -> DataFrame:
    work = data.working_copy(store.table, work_dir)
    return run_backlog_into_table(
        store.writer(data.topic(topic), work), store.table, work
    )


def _upsert_last_wins(validated: DataFrame, table: Table, skipped: Table) -> None:
    """Upsert valid records, then log rejected ones.

    The first write populates the cache. Concurrent writes would each parse the batch on different executors.
    """
    table.upsert(validated.filter("bad_fields IS NULL"))
    skipped.upsert(
        validated.filter("bad_fields IS NOT NULL").withColumn(
            "outcome", lit("rejected")
        )
    )


def _insert_first_wins(
    messages: DataFrame,
    validated: DataFrame,
    table: Table,
    skipped: Table,
    retired: Table,
) -> None:
    key_tables = [table, retired] if retired.exists() else [table]
    with cached(_find_conflicting_keys(validated, key_tables)) as conflicts:
        joined = lookup_join(
            validated, broadcast_if_small(conflicts, conflicts.count()), table.spec.key
        )
        classified = joined.withColumn("outcome", expr(_OUTCOME))
        duplicates = (
            classified.filter("outcome = 'duplicate'")
            .select(OFFSET, "outcome")
            .join(messages, OFFSET)
        )
        # Appending invalidates every cache derived from the table, so write the log first.
        skipped.upsert(
            union_by_name([classified.filter("outcome = 'rejected'"), duplicates])
        )
        table.append(classified.filter("outcome = 'stored'"))


def _find_conflicting_keys(
    validated: DataFrame, key_tables: Sequence[Table]
) -> DataFrame:
    """Return the batch's keys that are already stored, retired or duplicated, each with its winning offset.

    Only keys are shuffled, and table scans are pruned to the partitions that the batch's keys fall into.
    """
    (key,) = key_tables[0].spec.key
    records = validated.filter("bad_fields IS NULL")
    incoming = records.groupBy(key).agg(
        F.min(OFFSET).alias("first_offset"), count("*").alias("copies")
    )
    existing = union_by_name(
        table.near(records).selectExpr(key, f"{OFFSET} AS stored_offset")
        for table in key_tables
    )
    return (
        union_by_name(
            [
                existing.withColumn("is_stored", lit(True)).join(incoming, key),
                incoming.filter("copies > 1"),
            ]
        )
        .groupBy(key)
        .agg(
            bool_or("is_stored").alias("is_stored"),
            expr("if(bool_or(is_stored), max(stored_offset), max(first_offset))").alias(
                "holder"
            ),
        )
    )
