"""Start and monitor streaming queries."""

import hashlib
import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsieve.functions.times import format_duration
from cardsieve.schemas import TableSpec
from cardsieve.sources import files
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Table

log = logging.getLogger(__name__)

POLL_SECONDS = 1
PUBLISHED_METRIC = "published"

# Defaults for the queries started here. Values already set on the session take precedence.
STREAM_SETTINGS = {
    # Keep state on disk instead of the heap, and upload only the changelog after each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Session windows are shuffled by user only, so merge them locally first to limit skew from shared accounts.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_settings_lock = threading.Lock()


@dataclass
class QueryProgress:
    """Metrics for one run of a query, accumulated over its micro-batches."""

    batch_count: int = 0
    input_rows: int = 0
    published_rows: int = 0
    state_rows: int = 0
    busy_seconds: float = 0.0
    last_batch_id: int = -1

    @property
    def rows_per_second(self) -> float:
        return self.input_rows / self.busy_seconds if self.busy_seconds else 0.0

    def catch_up(self, query: StreamingQuery) -> None:
        """Record and log the batches completed since the last call. Spark retains only the last 100 progress updates."""
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= self.last_batch_id:
            return
        for batch in query.recentProgress:
            if (
                batch.batchId <= self.last_batch_id
                or "addBatch" not in batch.durationMs
            ):
                continue
            self.last_batch_id = batch.batchId
            self.batch_count += 1
            self.input_rows += batch.numInputRows
            self.published_rows += sum(batch.observedMetrics.get(PUBLISHED_METRIC, ()))
            self.state_rows = sum(
                operator.numRowsTotal for operator in batch.stateOperators
            )
            seconds = batch.durationMs["triggerExecution"] / 1000
            self.busy_seconds += seconds
            log.info(
                "%s: batch %d read %d messages in %.1f s",
                batch.name,
                batch.batchId,
                batch.numInputRows,
                seconds,
            )


@dataclass(frozen=True)
class StreamRunner:
    """Runs named streaming queries, each with its own checkpoint under ``checkpoint_root``.

    If ``every`` is None, the queries process the backlog and stop (``availableNow`` trigger); otherwise
    they run indefinitely at that trigger interval. Either way, a later run with the same root resumes
    from the checkpoints.
    """

    spark: SparkSession
    checkpoint_root: str
    every: timedelta | None = None

    @classmethod
    def within(cls, folder: Folder) -> "StreamRunner":
        """Create an ``availableNow`` runner that stores its checkpoints alongside the folder's tables."""
        return cls(folder.spark, folder.path("checkpoints"))

    def run(self, writers: Mapping[str, DataStreamWriter]) -> dict[str, QueryProgress]:
        """Start and log a query for each writer, then wait for termination.

        If a query fails, the others are stopped and its exception is raised. With a trigger interval, stopping
        one query also stops the rest; with ``availableNow``, each query finishes its backlog independently.
        """
        queries: dict[str, StreamingQuery] = {}
        try:
            with _temporary_defaults(self.spark, STREAM_SETTINGS):
                for name, writer in writers.items():
                    queries[name] = self._start(name, writer)
            return self._watch(queries)
        finally:
            for query in queries.values():
                query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": format_duration(self.every)}
        )
        # Active queries need unique names, even when the same job runs concurrently for two destinations.
        instance_id = hashlib.sha256(self.checkpoint_root.encode()).hexdigest()[:8]
        query = (
            writer.queryName(f"{name}@{instance_id}")
            .option("checkpointLocation", files.join(self.checkpoint_root, name))
            .trigger(**trigger)
            .start()
        )
        log.info("output %s runs as query %s", query.name, query.id)
        return query

    def _watch(self, queries: Mapping[str, StreamingQuery]) -> dict[str, QueryProgress]:
        progress = {name: QueryProgress() for name in queries}
        while True:
            active = [query for query in queries.values() if query.isActive]
            for name, query in queries.items():
                if error := query.exception():
                    raise error
                progress[name].catch_up(query)
            if not active or (self.every is not None and len(active) < len(queries)):
                return progress
            active[0].awaitTermination(POLL_SECONDS)


def append_writer(rows: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends rows to a Parquet directory with exactly-once semantics."""
    return rows.writeStream.format("parquet").option("path", path)


def upsert_writer(aggregates: DataFrame, table: Table) -> DataStreamWriter:
    """Build a writer that upserts the rows of a streaming aggregation updated by each micro-batch.

    The rows are complete totals, not increments, so replaying a batch is idempotent.
    """
    table.create_if_missing()
    return aggregates.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: table.upsert(updates)
    )


def insert_missing_writer(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], table: Table
) -> DataStreamWriter:
    """Build a writer that applies ``transform`` to each micro-batch and appends rows whose keys are not in the table.

    ``transform`` receives a cached batch DataFrame, so unlike with a stream it may count it or join it twice.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        with cached(batch) as cached_batch:
            table.append(
                transform(cached_batch).join(
                    table.near(cached_batch), list(table.spec.key), "left_anti"
                )
            )

    table.create_if_missing()
    return rows.writeStream.foreachBatch(write_batch)


def append_backlog(rows: DataFrame, name: str, folder: Folder) -> DataFrame:
    """Append a stream's backlog to the subfolder ``name`` and return all rows stored there."""
    StreamRunner.within(folder).run({name: append_writer(rows, folder.path(name))})
    return folder.spark.read.schema(rows.schema.toDDL()).parquet(folder.path(name))


def run_backlog_into_table(
    writer: DataStreamWriter, spec: TableSpec, folder: Folder
) -> DataFrame:
    """Run ``writer`` until its backlog is processed and return the table it populates in ``folder``."""
    StreamRunner.within(folder).run({spec.name: writer})
    return folder.table(spec).read().select(*spec.columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    A query copies the session config when it starts, so they can be unset immediately afterwards.
    """
    with _settings_lock:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
