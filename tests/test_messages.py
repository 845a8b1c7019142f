"""Tests for message decoding, validation and encoding. All malformed payloads are synthetic."""

import json
import math
import random

import pytest

from cardsieve.operators import validate as records
from cardsieve.operators.decode import decode
from cardsieve.operators.payloads import may_exceed_threshold
from cardsieve.operators.validate import validate
from cardsieve.schemas import PAYMENT_COLUMNS
from tests.support import at, make_event, messages, money, collect_sorted_rows


def column(df, name):
    return [value for _, value in collect_sorted_rows(df.select("msg_offset", name))]


def build_message_with_raw_value(key, raw_value):
    """Build a valid transaction message, then replace the value of `key` with raw JSON text."""
    return json.dumps({**json.loads(make_event(1)), key: "@"}).replace('"@"', raw_value)


def test_is_readable_requires_single_complete_utf8_json_object(spark):
    unreadable = [
        None,
        "",
        "garbage",
        "null",
        "7",
        '"text"',
        '[{"user_id": 1}]',
        '{"user_id": 1',
        '{"user_id": 1,}',
        '{"user_id": 1} x',
        '{"user_id": 1}{"user_id": 2}',
        '{"user_id": 1},{"user_id": 2}',
        '{"user_id": 1}]',
        "{'user_id': 1}",
        b'{"user_id": 1, "memo": "\xff"}',
        '{"user_id": 1, "location": "a\\x}',
        '{"user_id": 01}',
    ]
    readable = ["{}", ' \n{"user_id":\n1}\n', '{"other": {"user_id": [1, {}]}}']
    decoded_df = decode(
        messages(spark, unreadable + readable),
        "user_id",
        "location_code",
        "is_readable",
    )

    assert column(decoded_df, "is_readable") == [False] * len(unreadable) + [
        True
    ] * len(readable)
    assert column(decoded_df, "user_id") == [None] * len(unreadable) + [None, 1, None]


@pytest.mark.parametrize(
    "tail", [",null] any garbage", ",{}] x", ',{"_end":0}]', ",null]"]
)
def test_rejects_payload_that_closes_json_wrapper_array(spark, tail):
    messages_df = messages(spark, [make_event(1) + tail])

    assert column(
        decode(messages_df, "transaction_id", "is_readable"), "is_readable"
    ) == [False]
    assert column(validate(messages_df, records.AMOUNT_ALERT_RECORD), "bad_fields") == [
        "payload"
    ]


def test_nested_object_with_duplicate_keys_is_not_treated_as_missing_or_string(spark):
    mistyped_value = '{"a":1,"a":2}'
    payloads = [
        f'{{"transaction_id":{mistyped_value}}}',
        f'{{"reason":{mistyped_value}}}',
        f'{{"txn_count":{mistyped_value},"user_id":null,"reason":"7"}}',
        f'{{"amount":{mistyped_value},"user_id":null,"reason":"7"}}',
    ]
    messages_df = messages(spark, payloads)
    amount_alerts_df = validate(messages_df, records.AMOUNT_ALERT_RECORD)

    assert column(amount_alerts_df, "bad_fields") == [
        "transaction_id",
        "reason",
        None,
        "amount",
    ]
    assert column(
        validate(messages_df, records.FREQUENCY_ALERT_RECORD), "bad_fields"
    ) == [None, "reason", "txn_count", None]


def test_is_readable_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(5)
    valid_payload = b'{"transaction_id": 12, "amount": -1.5e2, "location": "a\\"\xc3\xa9", "extra": [true, {"k": null}]}'

    def fuzz_payload():
        payload = bytearray(valid_payload)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(payload) + 1)
            noise = rng.choices(b'{}[]",:\\ \n1e.-x\xff', k=rng.randint(0, 2))
            payload[start : start + rng.choice([0, 1, 1, 4, 40])] = noise
        return bytes(payload)

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload.decode()), dict)
        except ValueError:
            return False

    payloads = [fuzz_payload() for _ in range(20_000)]
    messages_df = messages(spark, payloads)
    expected = list(map(is_json_object, payloads))
    decode_flags = column(
        decode(messages_df, "transaction_id", "amount", "location_code", "is_readable"),
        "is_readable",
    )
    validate_flags = [
        bad_fields != "payload"
        for bad_fields in column(
            validate(messages_df, records.TRANSACTION_RECORD), "bad_fields"
        )
    ]

    assert 1000 < sum(expected) < 19_000
    assert [
        payload
        for payload, *flags in zip(payloads, expected, decode_flags, validate_flags)
        if len(set(flags)) > 1
    ] == []


def test_mistyped_field_decodes_to_null_without_affecting_other_fields(spark):
    raw_ids = ['"5"', "5.0", "5e0", "true", "[5]", str(2**63), str(2**63 - 1)]
    decoded_df = decode(
        messages(
            spark,
            [build_message_with_raw_value("transaction_id", text) for text in raw_ids],
        )
    )

    assert column(decoded_df, "transaction_id") == [None] * 6 + [2**63 - 1]
    assert set(
        collect_sorted_rows(decoded_df, "user_id", "amount", "location_code")
    ) == {(1, 10.0, "NORTH")}


def test_decoded_amounts_are_unrounded_and_may_be_non_finite(spark):
    raw_amounts = [
        '"NaN"',
        "NaN",
        '"Infinity"',
        "-Infinity",
        "1e999",
        "90000.004",
        '"5.5"',
        "true",
    ]
    amounts = column(
        decode(
            messages(
                spark,
                [build_message_with_raw_value("amount", text) for text in raw_amounts],
            )
        ),
        "amount",
    )

    assert all(map(math.isnan, amounts[:2]))
    assert amounts[2:] == [math.inf, -math.inf, math.inf, 90000.004, None, None]


@pytest.mark.parametrize("threshold", [-1, 9, 10, money(999.5), 90000, 100000])
def test_raw_payload_prefilter_has_no_false_negatives(spark, threshold):
    plain_amounts = [
        "0",
        "9.99",
        "10.5",
        "999.6",
        "9999.99999999999999999",
        "90000.004",
        "99999.99",
        "100000.01",
        "-5",
    ]
    raw_amounts = [
        *plain_amounts,
        "1e5",
        "1.5E+6",
        "0.1e9",
        "NaN",
        '"NaN"',
        '"Infinity"',
        "\n\t 95000 ",
        '5, "amount": 950000',
    ]
    payloads = [build_message_with_raw_value("amount", text) for text in raw_amounts]
    payloads += [
        '{"\\u0061mount": 950000}',
        '{"memo": {"amount": 1}, "amount"\n:950000}',
        None,
        b"\xff",
    ]
    decoded_df = decode(
        messages(spark, payloads).withColumn("passes", may_exceed_threshold(threshold)),
        "amount",
    )

    assert set(
        collect_sorted_rows(decoded_df.filter(decoded_df.amount > threshold), "passes")
    ) == {(True,)}
    assert column(decoded_df, "passes")[:2] == [threshold < 10] * 2


@pytest.mark.parametrize(
    "text, event_time, stored, stored_as_valid",
    [
        ("2025-04-20 10:00:00", "10:00:00", "10:00:00", "10:00:00"),
        ("2025-04-20T10:00:00.9", "10:00:00.9", "10:00:00", "10:00:00"),
        ("2025-04-20 10:00:00.1234567", None, "10:00:00", "10:00:00"),
        ("2025-04-20 10:00:00.5+02:00", None, None, "10:00:00"),
        ("2025-04-20 10:00:00Z", None, None, None),
        ("2025-04-20 10:00:00\n", None, None, None),
        ("2025-4-20 10:00:00", None, None, None),
        ("2025-02-29 10:00:00", None, None, None),
        ("2025-04-20 23:59:60", None, None, None),
        ("0000-01-01 00:00:00", None, None, None),
    ],
)
def test_timestamp_parsers_differ_in_strictness(
    spark, text, event_time, stored, stored_as_valid
):
    messages_df = messages(
        spark, [build_message_with_raw_value("timestamp", json.dumps(text))]
    )

    assert column(decode(messages_df), "event_time") == [at(event_time)]
    assert column(validate(messages_df, records.TRANSACTION_RECORD), "txn_time") == [
        at(stored)
    ]
    assert column(validate(messages_df, records.VALID_RECORD), "txn_time") == [
        at(stored_as_valid)
    ]


def test_stored_amounts_are_rounded_from_exact_decimal_text(spark):
    cases = {
        "1.005": 1.01,
        "-1.005": -1.01,
        "1005e-3": 1.01,
        "90000.004": 90000,
        "7": 7,
        "1e-999999999": 0,
        "0.004" + "9" * 50: 0,
        "99999999.994": 99999999.99,
        "99999999.995": None,
        "9.9999999995e7": None,
        "1e999999999": None,
        "NaN": None,
        '"5"': None,
        "true": None,
    }
    validated_df = validate(
        messages(
            spark, [build_message_with_raw_value("amount", text) for text in cases]
        ),
        records.TRANSACTION_RECORD,
    )

    assert column(validated_df, "amount") == list(map(money, cases.values()))
    assert column(validated_df, "bad_fields") == [
        "amount" if amount is None else None for amount in cases.values()
    ]


def test_nullable_fields_accept_null_but_reject_missing_key(spark):
    payloads = [
        make_event(1, None, None, None, None),
        make_event(None),
        '{"USER_ID": 1, "amount": 1}',
        make_event(1, location="🏪" * 11),
    ]
    bad_fields = column(
        validate(messages(spark, payloads), records.TRANSACTION_RECORD), "bad_fields"
    )

    assert bad_fields == [
        None,
        "transaction_id",
        "transaction_id,user_id,timestamp,location",
        "location",
    ]


def test_alert_defaults_apply_to_missing_keys_but_not_nulls(spark):
    messages_df = messages(
        spark, ["{}", '{"amount": null, "txn_count": null, "reason": null}']
    )
    amount_alerts_df = validate(messages_df, records.AMOUNT_ALERT_RECORD)
    frequency_alerts_df = validate(messages_df, records.FREQUENCY_ALERT_RECORD)

    assert collect_sorted_rows(
        amount_alerts_df, "bad_fields", "transaction_id", "amount", "reason"
    ) == [
        (None, 0, None, None),
        (None, 0, 0, "Unusual Amount Detected"),
    ]
    assert collect_sorted_rows(
        frequency_alerts_df, "bad_fields", "txn_count", "reason"
    ) == [
        (None, None, None),
        (None, 0, "High Frequency Transactions Detected"),
    ]
