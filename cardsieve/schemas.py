"""Schemas of the topics and of the tables shared across jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

AMOUNT = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
TIMESTAMP_TYPE = "timestamp_ntz"
MAX_LOCATION_LENGTH = 10

OFFSET = "msg_offset"
MESSAGE_SCHEMA = f"{OFFSET} bigint, arrived_at {TIMESTAMP_TYPE}, payload binary"
# The low bits of msg_offset encode the Kafka partition, so consecutive offsets in one partition are this far apart.
MAX_KAFKA_PARTITIONS = 1 << 16

# Names under which the four topics are stored in a data directory.
TRANSACTION_EVENTS = "transaction_events"
VALID_MESSAGES = "valid_messages"
AMOUNT_ALERT_MESSAGES = "amount_alert_messages"
FREQUENCY_ALERT_MESSAGES = "frequency_alert_messages"

_RANGE_BITS = 16
IDS_PER_RANGE = 1 << _RANGE_BITS
BLOCK_COUNT = 1024


@dataclass(frozen=True)
class BlockPartitioning:
    """Partitioning scheme for a growing table, so that a micro-batch reads only the partitions it touches.

    The values of ``column`` are bucketed into ranges: one day for timestamps, otherwise IDS_PER_RANGE ids.
    Ranges are assigned round-robin to BLOCK_COUNT blocks, which caps the partition count for scattered values.

    If consecutive ids are about ``spacing`` apart, that many adjacent ranges are assigned together; otherwise each
    row of a batch would land in its own partition. ``spacing`` is rounded down to a power of two.
    """

    column: str
    is_time: bool = False
    spacing: int = 1

    @property
    def first(self) -> Column:
        """The inclusive lower bound of a row's range."""
        return expr(
            f"CAST(date({self.column}) AS {TIMESTAMP_TYPE})"
            if self.is_time
            else f"{self.column} & -{IDS_PER_RANGE}"
        )

    @property
    def last(self) -> Column:
        """The inclusive upper bound of a row's range."""
        return self.first + expr(
            "INTERVAL 86399.999999 SECONDS" if self.is_time else f"{IDS_PER_RANGE - 1}"
        )

    @property
    def number(self) -> Column:
        shift_bits = _RANGE_BITS + self.spacing.bit_length() - 1
        bucket_expr = (
            f"unix_date(date({self.column}))"
            if self.is_time
            else f"{self.column} >> {shift_bits}"
        )
        return expr(f"int(pmod({bucket_expr}, {BLOCK_COUNT}))")


OFFSET_PARTITIONING = BlockPartitioning(OFFSET, spacing=MAX_KAFKA_PARTITIONS)


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and merge rule of a table.

    Among upserted rows with the same ``key``, the one with the highest ``version`` is current, and
    ties go to the last write. A table loaded from a topic is versioned by ``msg_offset``. If that is
    not one of its ``columns``, it is stored as an extra column, null for rows that did not come
    from the topic. If a table has ``blocks``, all versions of a key must map to the same block.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    version: str | None = None
    blocks: BlockPartitioning | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        return (
            {**self.columns, OFFSET: "bigint"}
            if self.version == OFFSET
            else self.columns
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.stored_columns.items()
        )

    @property
    def retired(self) -> "TableSpec":
        """The tombstone table spec: keys and offsets of rows removed from a store, which a replay must not reinsert."""
        columns = {name: self.stored_columns[name] for name in self.key}
        return TableSpec(
            f"{self.name}_retired",
            columns,
            self.key,
            OFFSET,
            self.blocks or BlockPartitioning(*self.key),
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly the stored columns from ``df``, in their declared order and cast to their declared types."""
        if self.version == OFFSET and OFFSET not in df.columns:
            df = df.withColumn(OFFSET, lit(None))
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) {name}"
                for name, data_type in self.stored_columns.items()
            )
        )


PAYMENT_COLUMNS = {
    "transaction_id": "bigint",
    "user_id": "bigint",
    "amount": AMOUNT,
    "txn_time": TIMESTAMP_TYPE,
    "location_code": "string",
}
TRANSACTION_KEY = ("transaction_id",)

# The four store tables. Frequency alerts can have identical values, so they are keyed by offset.
TRANSACTIONS = TableSpec("all_transactions", PAYMENT_COLUMNS, TRANSACTION_KEY, OFFSET)
VALID_TRANSACTIONS = TableSpec(
    "valid_transactions",
    PAYMENT_COLUMNS,
    TRANSACTION_KEY,
    OFFSET,
    BlockPartitioning(*TRANSACTION_KEY),
)
AMOUNT_ALERTS = TableSpec(
    "frauds",
    {**PAYMENT_COLUMNS, "reason": "string"},
    TRANSACTION_KEY,
    OFFSET,
    BlockPartitioning(*TRANSACTION_KEY),
)
FREQUENCY_ALERTS = TableSpec(
    "frauds_hf",
    {
        "user_id": "bigint",
        "txn_count": "bigint",
        "alert_time": TIMESTAMP_TYPE,
        "reason": "string",
    },
    (OFFSET,),
    OFFSET,
    OFFSET_PARTITIONING,
)
STORE_TABLES = (TRANSACTIONS, VALID_TRANSACTIONS, AMOUNT_ALERTS, FREQUENCY_ALERTS)

# The three outputs of the batch detector.
BATCH_FREQUENCY_ALERTS = TableSpec(
    "batch_fraud_highfreq", {"user_id": "bigint", "reason": "string"}
)
BATCH_AMOUNT_ALERTS = TableSpec(
    "batch_fraud_amount",
    {
        "user_id": "bigint",
        "transaction_id": "bigint",
        "amount": AMOUNT,
        "reason": "string",
    },
    TRANSACTION_KEY,
)
BATCH_VALID_TRANSACTIONS = TableSpec(
    "batch_valid_transactions",
    {**PAYMENT_COLUMNS, "event_time": TIMESTAMP_TYPE},
    TRANSACTION_KEY,
)

# Analyst review labels; is_fraud is null while a case is undecided.
VERDICTS = TableSpec(
    "review_labels",
    {"transaction_id": "bigint", "is_fraud": "boolean", "reviewed_at": TIMESTAMP_TYPE},
    TRANSACTION_KEY,
)
# The probability with which each reviewed payment was sampled for review.
REVIEW_CHANCES = TableSpec(
    "review_chances",
    {"transaction_id": "bigint", "review_chance": "double"},
    TRANSACTION_KEY,
)
