"""Tables and topics stored as Parquet under one root directory."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from cardsieve.operators.keyed import latest_per_key, lookup_join
from cardsieve.schemas import TableSpec
from cardsieve.session import materialize, create_scratch_dir
from cardsieve.sources import files, metastore
from cardsieve.sources.tables import BlockRange, Table, Warehouse, create_empty_df
from cardsieve.sources.topics import FolderTopic

BLOCK_COLUMN = "block"

_GENERATION_GLOB = "[0-9]" * 8
_ROWS, _UPSERTS = "rows", "upserts"
_UNVERSIONED_GLOB = "{*.parquet,part-*,*=*}"
_WRITTEN_AT = "written_at"


class ParquetTable(Table):
    """A versioned Parquet table in which each overwrite creates a new numbered subdirectory, called a generation.

    A generation is committed once Spark writes ``_SUCCESS`` to its ``rows`` directory. An interrupted overwrite
    therefore has no effect, readers are unaffected, and a table can be overwritten from its own rows. Appends add
    files to ``rows``. Upserts add files to ``upserts``, which are merged on read until ``compact`` is called. A
    write only looks up the name of the current generation, so its cost does not depend on the table's history.

    If ``catalog`` is set, the table of the same name in that database is pointed at the ``rows`` of each new
    generation so that other tools can read it. Unversioned Parquet written by another tool is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        catalog: str | None = None,
    ):
        super().__init__(spark, spec)
        self.path = path
        self.catalog = catalog

    def exists(self) -> bool:
        return self._generation() is not None or self._is_plain_parquet()

    def create_if_missing(self) -> None:
        if not self.exists():
            self.overwrite(create_empty_df(self.spark, self.spec.columns))

    def read(self) -> DataFrame:
        return self._read()

    def snapshot(self) -> DataFrame:
        """Return a snapshot without copying the immutable files. Pending upserts are merged once, not on every scan."""
        return self._read(merge_now=True)

    def location(self) -> str:
        """Return the Parquet directory that holds the current rows, excluding uncompacted upserts."""
        generation = self._generation()
        return files.join(generation, _ROWS) if generation else self.path

    def overwrite(self, df: DataFrame) -> None:
        if self._is_plain_parquet():
            raise ValueError(
                f"{self.path} is plain Parquet and read-only; copy it into a new table first"
            )
        latest_generation = next(
            files.last_first(self.spark, self.path, _GENERATION_GLOB), "0"
        )
        location = files.join(
            self.path, f"{int(files.name(latest_generation)) + 1:08d}", _ROWS
        )
        self._writer(self.spec.conform(df)).parquet(location)
        if self.catalog:
            table_name = f"{self.catalog}.{self.spec.name}"
            partition_ddl = f"{BLOCK_COLUMN} int" if self.spec.blocks else None
            metastore.set_table_location(
                self.spark, table_name, self.spec.schema, location, partition_ddl
            )

    def append(self, df: DataFrame) -> None:
        self._add(self.spec.conform(df), _ROWS)

    def upsert(self, df: DataFrame) -> None:
        if not self.spec.key:
            raise ValueError(f"table {self.spec.name} has no key to upsert by")
        self._add(
            self.spec.conform(df).withColumn(_WRITTEN_AT, lit(time.time_ns())), _UPSERTS
        )

    def compact(self) -> None:
        """Write a new generation that merges pending upserts and compacts the small files from earlier batches."""
        self.overwrite(self.read())

    def superseded(self) -> list[str]:
        """List the generations older than the current one, committed or not. A retention policy may expire them."""
        current_generation = self._generation() or ""
        return sorted(
            path
            for path in files.last_first(self.spark, self.path, _GENERATION_GLOB)
            if path < current_generation
        )

    def _read_spans(self, block_ranges: Sequence[BlockRange]) -> DataFrame:
        """Read the given ranges, listing only their partitions and using file statistics to skip data within them."""
        column = self.spec.blocks.column
        data_type = self.spec.stored_columns[self.spec.blocks.column]
        predicates = [
            f"{column} BETWEEN CAST('{low}' AS {data_type}) AND CAST('{high}' AS {data_type})"
            for _, low, high in block_ranges
        ]
        return self._read(
            [f"{BLOCK_COLUMN}={block_range.block}" for block_range in block_ranges]
        ).filter(" OR ".join(predicates))

    def _read(
        self, partition_dirs: Sequence[str] = ("",), merge_now: bool = False
    ) -> DataFrame:
        def scan(paths: Sequence[str]) -> DataFrame:
            columns = {**self.spec.stored_columns, _WRITTEN_AT: "bigint"}
            reader = self.spark.read.schema(f"{self.spec.schema}, {_WRITTEN_AT} bigint")
            return (
                reader.parquet(*paths).select(*columns)
                if paths
                else create_empty_df(self.spark, columns)
            )

        def list_existing_paths(subdir: str) -> list[str]:
            candidate_paths = (
                files.join(generation, subdir, partition_dir)
                for partition_dir in partition_dirs
            )
            return [path for path in candidate_paths if files.exists(self.spark, path)]

        if generation := self._generation():
            base_paths = list_existing_paths(_ROWS)
            upsert_paths = list_existing_paths(_UPSERTS)
        elif self._is_plain_parquet():
            base_paths, upsert_paths = [self.path], []
        else:
            raise FileNotFoundError(f"no table {self.spec.name} at {self.path}")
        df = (
            self._overlay(scan(base_paths), scan(upsert_paths), merge_now)
            if upsert_paths
            else scan(base_paths)
        )
        return df.drop(_WRITTEN_AT)

    def _overlay(
        self, base_df: DataFrame, upserts_df: DataFrame, merge_now: bool
    ) -> DataFrame:
        """Merge upserts into the base rows. Only upserted keys are aggregated; all other rows pass through."""
        key, version = self.spec.key, self.spec.version
        recency = struct(*filter(None, [version]), _WRITTEN_AT)
        if merge_now and base_df.isEmpty():
            # A table populated only by upserts has no base rows until its first compaction.
            return materialize(latest_per_key(upserts_df, key, recency))
        upserted_keys = upserts_df.select(*key).distinct()
        if version:
            # A base row can only take precedence over a replayed upsert. Without replays, file statistics prune all base rows.
            min_version = upserts_df.agg(
                F.min(coalesce(version, lit(-(2**63))))
            ).scalar()
            upserts_df = upserts_df.unionByName(
                lookup_join(
                    base_df.filter(col(version) >= min_version),
                    upserted_keys,
                    key,
                    "left_semi",
                )
            )
        latest_df = latest_per_key(upserts_df, key, recency)
        if merge_now:
            latest_df = materialize(latest_df)
            upserted_keys = latest_df.select(*key)
        return lookup_join(base_df, upserted_keys, key, "left_anti").unionByName(
            latest_df
        )

    def _add(self, df: DataFrame, subdir: str) -> None:
        if (generation := self._generation()) is None:
            self.overwrite(create_empty_df(self.spark, self.spec.columns))
        files.with_isolated_append(self._writer(df)).parquet(
            files.join(generation or self._generation(), subdir)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write
        if self.spec.blocks:
            # Without the rebalance, every task would write a small file to every partition.
            writer = (
                df.withColumn(BLOCK_COLUMN, self.spec.blocks.number)
                .hint("rebalance", BLOCK_COLUMN)
                .write.partitionBy(BLOCK_COLUMN)
            )
        return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")

    def _generation(self) -> str | None:
        generations = files.last_first(self.spark, self.path, _GENERATION_GLOB)
        return next(
            (
                path
                for path in generations
                if files.exists(self.spark, files.join(path, _ROWS, "_SUCCESS"))
            ),
            None,
        )

    def _is_plain_parquet(self) -> bool:
        return files.is_file(self.spark, self.path) or any(
            files.last_first(self.spark, self.path, _UNVERSIONED_GLOB)
        )


class Folder(Warehouse):
    """A warehouse directory that stores the table or topic ``name`` as the file or subdirectory ``name.parquet``.

    ``catalog`` names an existing database in the session catalog where written tables are registered.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: str | None = None):
        super().__init__(spark)
        self.root = str(root)
        self.catalog = catalog

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Create a folder in the shared scratch space. It is deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark, prefix))

    @classmethod
    def for_work(
        cls, spark: SparkSession, work_dir: str | None, catalog: str | None = None
    ) -> "Folder":
        """Return the folder for a job's tables, topics and checkpoints: ``work_dir``, or a new scratch directory."""
        return cls(spark, work_dir or create_scratch_dir(spark, "work"), catalog)

    def working_copy(self, spec: TableSpec, work_dir: str | None = None) -> "Folder":
        """Return a work folder for a job that modifies a table, copying the table there unless a copy exists."""
        work_folder = Folder.for_work(self.spark, work_dir)
        source_table = self.table(spec)
        if source_table.exists() and not work_folder.table(spec).exists():
            work_folder.table(spec).overwrite(source_table.read())
        return work_folder

    def path(self, name: str) -> str:
        return files.join(self.root, name)

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(
            self.spark, spec, self.path(f"{spec.name}.parquet"), self.catalog
        )

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, self.path(f"{name}.parquet"))
