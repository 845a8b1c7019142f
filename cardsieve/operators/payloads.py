"""Parse JSON message payloads. Malformed payloads never raise an error."""

import secrets
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, get, isnotnull, lit, when

# The JSON keys of all four topics, and the types of their values.
KEY_TYPES = {
    "transaction_id": "bigint",
    "user_id": "bigint",
    "amount": "double",
    "timestamp": "string",
    "location": "string",
    "txn_count": "bigint",
    "reason": "string",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
# Randomly generated per process so that producers cannot forge it.
_END_SENTINEL = secrets.randbits(62)


def with_parsed_body(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``body``, a struct of the given JSON keys, or null if the payload is not a single UTF-8 JSON object.

    Numeric fields are null on a type mismatch. Non-string values in string fields are read as JSON text.

    ``from_json`` alone ignores trailing content and cannot distinguish ``{}`` from malformed input.
    The payload is therefore wrapped in a two-element array whose last element must be the appended
    sentinel. A payload that closes the array early cannot forge that sentinel.
    """
    wrapped_json = expr(
        f"""concat('[', try_validate_utf8(string(payload)), ',{{"_end":{_END_SENTINEL}}}]')"""
    )
    fields_ddl = ", ".join(f"{key}: {KEY_TYPES[key]}" for key in keys)
    parsed = messages.withColumn(
        "_values",
        from_json(
            wrapped_json,
            f"array<struct<{fields_ddl}, _end: bigint>>",
            _STRICT_JSON_OPTIONS,
        ),
    )

    is_single_value = expr(
        f"size(_values) = 2 AND get(_values, 1)._end = {_END_SENTINEL}"
    )
    # A syntax error inside a requested string field is read as null. Reparsing with an empty schema
    # exposes it, and only the few messages with a null field need that second parse.
    has_all_fields = expr(
        " AND ".join(f"get(_values, 0).{key} IS NOT NULL" for key in keys)
    )
    is_well_formed = has_all_fields | isnotnull(
        from_json(wrapped_json, "array<struct<>>", _STRICT_JSON_OPTIONS)
    )
    return parsed.select(
        *messages.columns,
        when(is_single_value & is_well_formed, get("_values", 0)).alias("body"),
    )


def may_exceed_threshold(threshold: int | Decimal) -> Column:
    """Build a raw-payload prefilter that keeps every amount above the threshold and drops most others before parsing.

    A payload is excluded if every "amount" in it is a plain number with fewer integer digits than the
    threshold, and it contains no Unicode escape that could encode that key differently.
    """
    if threshold < 10:
        return lit(True)
    small_amount_pattern = rf"\d{{1,{len(str(int(threshold))) - 1}}}+(\.\d++)?+[^\deE]"
    payload_text = col("payload").cast("string")
    return payload_text.rlike(
        rf'"amount"\s*+:\s*+(?!{small_amount_pattern})'
    ) | payload_text.contains("\\u")


def select_with_pushdown_barrier(
    df: DataFrame, passthrough_cols: Sequence[str], computed_cols: Sequence[str]
) -> DataFrame:
    """Select the given columns so that downstream filters on ``computed_cols`` do not reparse the payload.

    Predicate pushdown inlines a column's whole expression into each filter, but Spark cannot push a
    filter through a generator.
    """
    return df.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(computed_cols)})))"
    )
