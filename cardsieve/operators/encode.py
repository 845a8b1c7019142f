"""Serialize rows as JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json

from cardsieve.operators.decode import WIRE_FIELDS
from cardsieve.schemas import OFFSET

# The fields of the two alert messages, in serialization order.
AMOUNT_ALERT_FIELDS = ("user_id", "transaction_id", "amount", "location_code", "reason")
FREQUENCY_ALERT_FIELDS = ("user_id", "txn_count", "timestamp_text", "reason")


def to_message_json(columns: Sequence[str], keep_nulls: bool = False) -> Column:
    """Serialize ``columns`` as a JSON object using their wire field names. Null fields are omitted by default."""
    fields = struct(*(col(name).alias(WIRE_FIELDS[name]) for name in columns))
    return to_json(fields, {"ignoreNullFields": str(not keep_nulls)})


def encode(
    df: DataFrame,
    columns: Sequence[str],
    keep_nulls: bool = False,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build messages for a topic, keeping ``passthrough_cols``. All versions of a transaction share a message key."""
    key_col = "transaction_id" if "transaction_id" in columns else OFFSET
    payload = to_message_json(columns, keep_nulls).cast("binary")
    return df.select(
        OFFSET, col(key_col).alias("key"), payload.alias("payload"), *passthrough_cols
    )
