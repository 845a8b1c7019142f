"""Parse raw payloads into the typed columns used by the streaming rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsieve.functions.times import parse_time
from cardsieve.operators.payloads import select_with_pushdown_barrier, with_parsed_body

# Maps each column name to its JSON key in the message payload.
WIRE_FIELDS = {
    "transaction_id": "transaction_id",
    "user_id": "user_id",
    "amount": "amount",
    "timestamp_text": "timestamp",
    "location_code": "location",
    "txn_count": "txn_count",
    "reason": "reason",
}
TRANSACTION_FIELDS = (
    "transaction_id",
    "user_id",
    "amount",
    "timestamp_text",
    "location_code",
)


def decode(messages: DataFrame, *columns: str) -> DataFrame:
    """Add the requested payload fields as columns, defaulting to all transaction fields.

    A missing, null or wrongly typed field becomes null without affecting the others. ``event_time`` is
    the parsed ``timestamp_text``, and ``is_readable`` indicates whether the payload is a JSON object.
    Only the requested fields are converted.
    """
    columns = columns or (*TRANSACTION_FIELDS, "event_time")
    required_cols = (
        {*columns, "timestamp_text"} if "event_time" in columns else set(columns)
    )
    json_keys = {
        name: key for name, key in WIRE_FIELDS.items() if name in required_cols
    }
    decoded = with_parsed_body(messages, list(json_keys.values())).selectExpr(
        *messages.columns,
        "body IS NOT NULL AS is_readable",
        *(f"body.{key} AS {name}" for name, key in json_keys.items()),
    )
    if "event_time" in columns:
        decoded = decoded.withColumn("event_time", parse_time(col("timestamp_text")))
    return select_with_pushdown_barrier(decoded, messages.columns, columns)
