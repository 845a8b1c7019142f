"""A small edge-case dataset. All of the data, including the malformed payloads, is synthetic.

The data is skewed toward one user, one location and one redelivered message. Timestamps cluster on
window boundaries, around midnight and in a daylight saving time gap.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import money

HOT_USER = 7
USERS = [None, -1, 0, 2**62, *range(10, 40)]
LOCATIONS = [
    None,
    "",
    " ",
    "north",
    "NORTH ",
    "SOUTH",
    "EAST",
    'a"b\\',
    "店舗",
    "é",
    "é",
    "🏪" * 10,
]
EDGE_AMOUNTS = [
    None,
    0,
    -5,
    0.01,
    100,
    100.01,
    999.99,
    1000,
    45000,
    45000.01,
    90000,
    90000.01,
    99999999.99,
]
EDGE_SECONDS = [
    0,
    0,
    0.000001,
    1,
    299,
    299.999999,
    300,
    300.5,
    600,
    899,
    900,
    1200,
    1800,
]
STORED_STARTS = [
    "1969-12-31 23:45",
    "2026-02-01 23:45",
    "2026-02-02 23:45",
    "2026-02-09 08:00",
    "2026-03-01 10:00",
]
LIVE_STARTS = [
    "2026-03-04 23:45",
    "2026-03-05 11:00",
    "2026-03-05 11:45",
    "2026-03-08 01:45",
    "2026-03-08 02:45",
]
VERDICT_TIMES = [None, datetime(2026, 2, 20), datetime(2026, 3, 3)]
REVIEW_PROBABILITIES = [None, 0.0, -0.5, 1.5, 0.0001, 0.25, 0.5, 1.0, 1.0]
REASONS = [None, "High", "high", "é", "🏪", "￮"]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"7",
    b"\xff\xfe",
    b'[{"user_id": 1}]',
    b'{"user_id": 1',
    b'{"user_id": 1} x',
]
EDGE_FIELD_VALUES = {
    "transaction_id": [None, "5", 5.5, 2**63, -(2**63), True],
    "user_id": [None, "7", 7.0, 2**64, [7]],
    "amount": [
        None,
        "NaN",
        "12.5",
        True,
        90000.004,
        90000.005,
        1.005,
        -1.005,
        1e8,
        99999999.994,
        2.5e-7,
        float("inf"),
    ],
    "timestamp": [
        None,
        "",
        1772700000,
        "2026-02-30 10:00:00",
        "2026-03-05 24:00:00",
        "2026-03-05 11:00:00.1234567",
        "2026-03-05 11:00:00.5Z",
        "2026-03-05",
        "05/03/2026 11:00",
    ],
    "location": [None, "ELEVEN-LONG", 5, False, {"code": "X"}],
    "txn_count": [None, "4", 4.5],
    "reason": [None, "", 5, "x" * 3000],
}


def tables(seed=1):
    rng = random.Random(seed)
    stored = [
        _random_payment(rng, 3 * index - 50, STORED_STARTS) for index in range(1500)
    ]
    stored += [
        (10_000 + index, 99, money(19.99), datetime(2026, 2, 3, index), "FLAT")
        for index in range(8)
    ]
    stored += [(10_010, 99, money(20), datetime(2026, 2, 4), "FLAT")]
    stored += [(10_011, None, money(1), datetime(2026, 2, 5), "")]

    def make_events(count, starts):
        ids = [
            (
                rng.choice(stored)[0]
                if rng.random() < 0.2
                else rng.randrange(20_000, 20_900)
            )
            for _ in range(count)
        ]
        return [
            _fields(rng, _random_payment(rng, transaction_id, starts))
            for transaction_id in ids
        ]

    frequency_alerts = [_random_frequency_alert(rng) for _ in range(150)]
    frequency_alerts += rng.choices(frequency_alerts, k=40)
    frequency_messages = [
        {
            "user_id": user,
            "txn_count": count,
            "timestamp": time and time.isoformat(),
            "reason": reason,
        }
        for user, count, time, reason in frequency_alerts
    ]
    alerted = [
        row
        for row in stored
        if rng.random() < (0.45 if (row[2] or 0) > 90000 else 0.03)
    ]
    alerted += [
        _random_payment(rng, 30_000 + index, STORED_STARTS) for index in range(5)
    ]
    skimmed = [
        (40_000 + hour, 500 + hour, money(50), datetime(2026, 2, 10, hour), "SKIMMED")
        for hour in range(24)
    ]
    return {
        "all_transactions": stored + skimmed,
        "valid_transactions": rng.sample(stored, 400),
        "frauds": [
            (
                key,
                user,
                rng.choice([amount, amount, None, money(0)]),
                rng.choice([time, None]),
                location,
                "why",
            )
            for key, user, amount, time, location in alerted
        ],
        "frauds_hf": frequency_alerts,
        "review_labels": [
            (key, rng.choice([True, False, False, None]), rng.choice(VERDICT_TIMES))
            for key in [row[0] for row in rng.sample(stored, 700)]
            + list(range(20_000, 20_200))
        ]
        + [(key, key % 4 > 0, datetime(2026, 2, 20)) for key, *_ in skimmed]
        + [
            (key, key % 2 > 0, datetime(2026, 3, 6, 12))
            for key in range(20_200, 20_500)
        ],
        "transaction_events": _topic(
            rng, make_events(500, LIVE_STARTS[:2]) + make_events(700, LIVE_STARTS)
        ),
        "valid_messages": _topic(rng, make_events(300, LIVE_STARTS)),
        "amount_alert_messages": _topic(
            rng,
            [{**fields, "reason": "why"} for fields in make_events(300, LIVE_STARTS)],
        ),
        "frequency_alert_messages": _topic(rng, frequency_messages),
        "review_chances": [
            (row[0], rng.choice(REVIEW_PROBABILITIES))
            for row in rng.sample(stored, 1400)
        ],
    }


def _random_time(rng, starts):
    seconds = rng.choice(EDGE_SECONDS) if rng.random() < 0.5 else rng.randrange(2700)
    return datetime.fromisoformat(rng.choice(starts)) + timedelta(seconds=seconds)


def _random_user(rng):
    return HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)


def _random_payment(rng, transaction_id, starts):
    amount = (
        rng.choice(EDGE_AMOUNTS)
        if rng.random() < 0.4
        else min(rng.lognormvariate(8, 2.5), 9e7)
    )
    time = None if rng.random() < 0.03 else _random_time(rng, starts)
    location = "NORTH" if rng.random() < 1 / 3 else rng.choice(LOCATIONS)
    return transaction_id, _random_user(rng), money(amount), time, location


def _random_frequency_alert(rng):
    time = (
        None
        if rng.random() < 0.05
        else _random_time(rng, STORED_STARTS[:2] + STORED_STARTS[3:])
    )
    return (
        _random_user(rng),
        rng.choice([None, 0, 4, 5, -(2**63)]),
        time,
        rng.choice(REASONS),
    )


def _fields(rng, row):
    transaction_id, user, amount, time, location = row
    return {
        "transaction_id": transaction_id,
        "user_id": user,
        "amount": None if amount is None else float(amount),
        "timestamp": time and time.isoformat(rng.choice(" T")),
        "location": location,
    }


def _topic(rng, records):
    payloads = []
    for fields in records:
        key = rng.choice(list(fields))
        if rng.random() < 0.2:
            fields = {**fields, key: rng.choice(EDGE_FIELD_VALUES[key])}
        elif rng.random() < 0.1:
            fields = {
                name.upper() if name == key else name: value
                for name, value in fields.items()
            }
        payloads.append(
            json.dumps(
                fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
            ).encode()
        )
        if rng.random() < 0.3:
            payloads.append(
                rng.choice(
                    [payloads[0], rng.choice(payloads), rng.choice(MALFORMED_PAYLOADS)]
                )
            )
    restart = len(payloads) * 2 // 5
    noon = datetime(2026, 3, 5, 12)
    rows = [
        (index * index, noon + timedelta(seconds=7.25 * (index - restart)), p)
        for index, p in enumerate(payloads)
    ]
    return rng.sample(rows, len(rows))
