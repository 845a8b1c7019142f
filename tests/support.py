"""Helpers for building test data and comparing results."""

import json
import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from cardsieve import FolderTopic, schemas
from cardsieve.definitions import definition

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    schemas.TIMESTAMP_TYPE: pa.timestamp("us"),
    schemas.AMOUNT: pa.decimal128(10, 2),
}
MESSAGE_COLUMNS = {
    "msg_offset": "bigint",
    "arrived_at": schemas.TIMESTAMP_TYPE,
    "payload": "binary",
}
TABLE_SCHEMAS = {
    **{
        spec.name: spec.columns
        for spec in (
            schemas.TRANSACTIONS,
            schemas.VALID_TRANSACTIONS,
            schemas.AMOUNT_ALERTS,
            schemas.FREQUENCY_ALERTS,
            schemas.VERDICTS,
            schemas.REVIEW_CHANCES,
        )
    },
    schemas.TRANSACTION_EVENTS: MESSAGE_COLUMNS,
    schemas.VALID_MESSAGES: MESSAGE_COLUMNS,
    schemas.AMOUNT_ALERT_MESSAGES: MESSAGE_COLUMNS,
    schemas.FREQUENCY_ALERT_MESSAGES: MESSAGE_COLUMNS,
}
DAY = "2025-04-20"


def at(clock, day=DAY):
    return None if clock is None else datetime.fromisoformat(f"{day} {clock}")


def money(amount):
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def payment(
    transaction_id, user=1, amount=10, clock="10:00:00", location="NORTH", day=DAY
):
    return transaction_id, user, money(amount), at(clock, day), location


def make_event(transaction_id, user=1, amount=10, clock="10:00:00", location="NORTH"):
    """Return the JSON payload for the ``payment`` row with the same arguments."""
    timestamp = None if clock is None else f"{DAY} {clock}"
    return json.dumps(
        {
            "transaction_id": transaction_id,
            "user_id": user,
            "amount": amount,
            "timestamp": timestamp,
            "location": location,
        }
    )


def make_arrow_table(columns, rows):
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def frame(spark, columns, rows):
    return spark.createDataFrame(
        make_arrow_table(columns, rows), ", ".join(map(" ".join, columns.items()))
    )


def payments(spark, rows):
    return frame(spark, schemas.PAYMENT_COLUMNS, rows)


def make_message_rows(payloads, first_offset=1):
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    return [
        (offset, at("12:00:00"), payload)
        for offset, payload in enumerate(encoded, first_offset)
    ]


def messages(spark, payloads, first_offset=1):
    return frame(spark, MESSAGE_COLUMNS, make_message_rows(payloads, first_offset))


def write_tables(data_dir, **rows_by_table):
    """Write the given rows as Parquet and return the directory path. Other tables and topics are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


class FileTopicStub(FolderTopic):
    """File-backed topic that lets tests publish messages one Parquet file at a time."""

    def __init__(self, spark, path):
        super().__init__(spark, path)
        Path(path).mkdir()
        self.next_offset = 1

    def deliver(self, *payloads):
        self.deliver_rows(make_message_rows(payloads, self.next_offset))

    def deliver_rows(self, rows):
        staging_path = Path(self.path, "_incoming")
        pq.write_table(make_arrow_table(MESSAGE_COLUMNS, rows), staging_path)
        staging_path.rename(Path(self.path, f"{self.next_offset}.parquet"))
        self.next_offset += len(rows)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for every table and topic in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def expected(name, data_dir):
    """Run the named SQL definition in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(data_dir).sql(definition(name)).to_arrow_table()


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual, reference):
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    reference = reference if isinstance(reference, pa.Table) else reference.toArrow()
    assert actual.column_names == reference.column_names
    assert actual.schema.types == reference.schema.types
    assert actual.num_rows == reference.num_rows
    for actual_row, reference_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(reference)
    ):
        assert all(
            map(_values_match, actual_row, reference_row)
        ), f"{actual_row} != {reference_row}"


def get_physical_plan(df):
    """Return the physical plan as a string. Once ``df`` has been collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def roc_auc(labels, scores):
    """Return the ROC AUC: the probability that a positive outranks a negative, with ties counting as half."""
    labels = np.asarray(labels, dtype=bool)
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    ranks = pd.Series(np.asarray(scores, dtype=float)).rank(na_option="top").to_numpy()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def _sort_key(row):
    """Return a sort key that compares floats last, so rounding errors cannot reorder rows."""
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [
        f"{value:.9g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
