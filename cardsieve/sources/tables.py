"""Table and warehouse interfaces shared by the Parquet and database backends."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.keyed import filter_not_null
from cardsieve.schemas import TableSpec
from cardsieve.session import materialize, run_concurrently


def create_empty_df(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return (
        spark.range(0)
        .limit(0)
        .selectExpr(
            *(
                f"CAST(NULL AS {data_type}) {name}"
                for name, data_type in columns.items()
            )
        )
    )


def create_literal_df(
    spark: SparkSession, columns: dict[str, str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from driver-side values, using Arrow so that no Python workers are needed."""
    arrow_table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    )
    return spark.createDataFrame(
        arrow_table, ", ".join(map(" ".join, columns.items()))
    ).coalesce(1)


class BlockRange(NamedTuple):
    """A block number and the inclusive bounds, as strings, of the values to read from that block."""

    block: int
    low: str
    high: str


class Table(ABC):
    """A table with one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows with all stored columns."""

    @abstractmethod
    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows, creating the table if it is missing."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new. If the write's tasks fail, no rows are added."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. A row never replaces one with a higher version.

        Rows that share a key must have distinct versions.
        """

    @abstractmethod
    def create_if_missing(self) -> None:
        """Create an empty table with the declared columns if it does not exist."""

    def snapshot(self) -> DataFrame:
        """Return a snapshot of the current rows that is stable across scans and task retries, even if the table changes."""
        return materialize(self.read())

    def compact(self) -> None:
        """Optimize the table for scans. A no-op by default, since databases handle this themselves."""

    def near(self, df: DataFrame) -> DataFrame:
        """Read at least the stored rows in the ``blocks`` ranges that the rows of ``df`` fall into.

        An outlier id or a very late message adds only its own range, not the ranges in between.
        """
        partitioning = self.spec.blocks
        bounds = F.min(partitioning.first).cast("string"), F.max(
            partitioning.last
        ).cast("string")
        block_ranges = [
            BlockRange(*row)
            for row in filter_not_null(df, partitioning.column)
            .groupBy(partitioning.number)
            .agg(*bounds)
            .collect()
        ]
        return (
            self._read_spans(sorted(block_ranges))
            if block_ranges
            else create_empty_df(self.spark, self.spec.stored_columns)
        )

    def add_missing(self, df: DataFrame) -> None:
        """Append only the rows whose keys are not yet stored, which makes batch writes idempotent."""
        self.append(df.join(self.near(df), list(self.spec.key), "left_anti"))

    @abstractmethod
    def _read_spans(self, block_ranges: Sequence[BlockRange]) -> DataFrame:
        """Read the stored rows within any of the given ranges. There are at most BLOCK_COUNT ranges."""


class Warehouse(ABC):
    """A collection of named tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it exists yet."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a snapshot of a table's declared columns."""
        return self.table(spec).snapshot().select(*spec.columns)

    def save(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.table(spec).overwrite(df)
        return self.read(spec)

    def retire(self, spec: TableSpec, df: DataFrame) -> None:
        """Write tombstones for rows about to be removed from a store, so that their keys are not reinserted."""
        tombstone_table = self.table(spec.retired)
        tombstone_table.create_if_missing()
        tombstone_table.add_missing(filter_not_null(df, *spec.key))

    def overwrite_all(self, *writes: tuple[TableSpec, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.table(spec).overwrite, df) for spec, df in writes),
        )

    def create_missing(self, *specs: TableSpec) -> None:
        """Create any of the given tables that do not exist yet."""
        run_concurrently(
            self.spark, *(self.table(spec).create_if_missing for spec in specs)
        )
