"""Validate messages against the schema of their target store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    expr,
    from_json,
    isnull,
    lit,
    map_keys,
    nullif,
    when,
)

from cardsieve.functions.times import parse_time_to_seconds
from cardsieve.operators.payloads import (
    KEY_TYPES,
    select_with_pushdown_barrier,
    with_parsed_body,
)
from cardsieve.rules import AMOUNT_REASON, FALLBACK_FREQUENCY_REASON
from cardsieve.schemas import AMOUNT, MAX_LOCATION_LENGTH, OFFSET

MALFORMED_PAYLOAD = "payload"

# Matching text is ambiguous: the JSON value may have been a string, number, boolean, array or object.
_NON_STRING_JSON_PATTERN = r'\A(?:[-+\d\[{"]|true|false|NaN|Infinity|INF)'


@dataclass(frozen=True)
class Field:
    """The mapping from a JSON key to a table column.

    ``convert`` takes the key and returns the column value, or null if conversion fails. A missing key is
    a validation error unless the field is ``optional``, in which case ``default`` is stored. A JSON null
    is stored as null if the field is ``nullable``.
    """

    key: str
    column: str
    convert: Callable[[str], Column]
    nullable: bool = True
    optional: bool = False
    default: object = None

    def or_else(self, default: object) -> "Field":
        return replace(self, optional=True, default=default)

    def value(self) -> Column:
        return when(expr(self._is_absent), self.default).otherwise(
            self.convert(self.key)
        )

    def fault(self) -> Column:
        """Return the key if the field is invalid, else null. Requires the column computed by ``value``."""
        is_invalid = f"""CASE
            WHEN {self._is_absent} THEN {not self.optional}
            WHEN {self.key}_kind = 'VOID' THEN {not self.nullable}
            ELSE {self.column} IS NULL
        END"""
        return when(expr(is_invalid), self.key)

    @property
    def _is_absent(self) -> str:
        return f"body.{self.key} IS NULL AND {self.key}_kind IS NULL"


def _parse_integer(key: str) -> Column:
    return expr(f"body.{key}")


def _parse_amount(key: str) -> Column:
    # Near half a cent, the double may be too imprecise to round correctly, so reparse the payload as a decimal.
    return expr(f"""CASE
            WHEN abs(body.{key} * 100 - rint(body.{key} * 100)) < 0.49 THEN try_cast(body.{key} AS {AMOUNT})
            WHEN abs(body.{key}) < 1e9 THEN from_json(string(payload), '{key} {AMOUNT}').{key}
        END""")


def _parse_string(key: str) -> Column:
    return expr(
        f"CASE WHEN coalesce({key}_kind, 'STRING') = 'STRING' THEN body.{key} END"
    )


def _parse_location(key: str) -> Column:
    return when(
        expr(f"char_length(body.{key}) <= {MAX_LOCATION_LENGTH}"), _parse_string(key)
    )


def _parse_time_drop_fraction(key: str) -> Column:
    return parse_time_to_seconds(expr(f"body.{key}"), ignored_tail=r"\.\d+")


def _parse_time_truncate_at_dot(key: str) -> Column:
    return parse_time_to_seconds(expr(f"body.{key}"), ignored_tail=r"\..*")


_ID_FIELD = Field("transaction_id", "transaction_id", _parse_integer, nullable=False)
_USER_FIELD = Field("user_id", "user_id", _parse_integer)
_AMOUNT_FIELD = Field("amount", "amount", _parse_amount)
_TIME_FIELD = Field("timestamp", "txn_time", _parse_time_drop_fraction)
_LOCATION_FIELD = Field("location", "location_code", _parse_location)
_REASON_FIELD = Field("reason", "reason", _parse_string)

# Record schemas for the four stores.
TRANSACTION_RECORD = (
    _ID_FIELD,
    _USER_FIELD,
    _AMOUNT_FIELD,
    _TIME_FIELD,
    _LOCATION_FIELD,
)
VALID_RECORD = (
    _ID_FIELD,
    _USER_FIELD,
    _AMOUNT_FIELD,
    Field("timestamp", "txn_time", _parse_time_truncate_at_dot, nullable=False),
    _LOCATION_FIELD,
)
AMOUNT_ALERT_RECORD = (
    _ID_FIELD.or_else(0),
    _USER_FIELD.or_else(None),
    _AMOUNT_FIELD.or_else(0),
    _TIME_FIELD.or_else(None),
    _LOCATION_FIELD.or_else(None),
    _REASON_FIELD.or_else(AMOUNT_REASON),
)
FREQUENCY_ALERT_RECORD = (
    _USER_FIELD.or_else(None),
    Field("txn_count", "txn_count", _parse_integer).or_else(0),
    Field("timestamp", "alert_time", _parse_time_drop_fraction).or_else(None),
    _REASON_FIELD.or_else(FALLBACK_FREQUENCY_REASON),
)


def validate(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add one column per field, plus ``bad_fields``, which is null for a valid message.

    Otherwise it lists the invalid keys, or is 'payload' if the message is not a JSON object.
    """
    keys = [field.key for field in fields]
    parsed = _with_json_types(with_parsed_body(messages, keys), keys)
    converted = parsed.withColumns({field.column: field.value() for field in fields})
    invalid_keys = nullif(concat_ws(",", *(field.fault() for field in fields)), lit(""))
    bad_fields = when(isnull("body"), MALFORMED_PAYLOAD).otherwise(invalid_keys)
    columns = [*(field.column for field in fields), "bad_fields"]
    return select_with_pushdown_barrier(
        converted.withColumn("bad_fields", bad_fields), messages.columns, columns
    )


def select_accepted(validated: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the offset and field columns of the messages that passed ``validate``."""
    return validated.filter("bad_fields IS NULL").select(
        OFFSET, *(field.column for field in fields)
    )


def _with_json_types(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each key's JSON type as ``<key>_kind`` for messages whose ``body`` is ambiguous.

    ``body`` cannot distinguish a missing key from a null or a type mismatch, or the string "7" from the number 7.
    Variants can, but are too expensive for every message. The type is null for a missing key and 'VOID' for a JSON null.

    Some JSON, such as an object with duplicate keys, cannot be parsed as a variant and may break sibling fields too.
    A key that is present but has no type is therefore reparsed on its own, and is 'UNKNOWN' if that also fails.
    """
    ambiguity_checks = [f"body.{key} IS NULL" for key in keys]
    free_text_keys = [
        key for key in keys if KEY_TYPES[key] == "string" and key != "timestamp"
    ]
    ambiguity_checks += [
        f"body.{key} RLIKE r'{_NON_STRING_JSON_PATTERN}'" for key in free_text_keys
    ]
    is_ambiguous = expr(" OR ".join(ambiguity_checks))
    payload_text = expr("string(payload)")
    reparsed = parsed.withColumns(
        {
            "_variants": when(
                is_ambiguous,
                from_json(payload_text, ", ".join(f"{key} variant" for key in keys)),
            ),
            "_present": when(
                is_ambiguous, map_keys(from_json(payload_text, "map<string, string>"))
            ),
        }
    )
    type_exprs = [f"""CASE WHEN array_contains(_present, '{key}') THEN coalesce(
            schema_of_variant(coalesce(_variants.{key}, from_json(string(payload), '{key} variant').{key})), 'UNKNOWN'
        ) END AS {key}_kind""" for key in keys]
    return reparsed.selectExpr(*parsed.columns, *type_exprs)
