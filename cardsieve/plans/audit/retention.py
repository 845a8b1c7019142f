"""Move old rows from the growing store tables into a date-partitioned archive."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from cardsieve.functions.money import total
from cardsieve.functions.scores import holds
from cardsieve.functions.times import to_day, moment
from cardsieve.operators.keyed import (
    broadcast_if_small,
    add_membership_flags_unique,
    union_by_name,
)
from cardsieve.schemas import (
    AMOUNT_ALERTS,
    TRANSACTION_KEY,
    STORE_TABLES,
    TRANSACTIONS,
    VERDICTS,
    TableSpec,
)
from cardsieve.session import materialize, run_concurrently
from cardsieve.sources import files
from cardsieve.sources.folder import Folder

DEFAULT_RETENTION_CUTOFF = datetime(2026, 2, 25)


class RetentionPolicy:
    """Archive rows dated before ``cutoff``, except payments with a pending review.

    A payment's timestamp comes from ``transactions``, falling back to its own; if both are null, it is retained.
    Each archived row records the store generation it came from in ``taken_from``. If that generation is still
    current, the move is incomplete, and a rerun finishes it instead of archiving the row again.

    Use one instance per run. The constructor queries the stored payments, so the stores must already exist
    and must have no other writer until the run ends.
    """

    def __init__(
        self,
        stores: Folder,
        archive_dir: str,
        transactions: DataFrame,
        verdicts: DataFrame,
        cutoff: datetime,
    ):
        self.stores = stores
        self.archive_dir = archive_dir
        self.times = transactions.selectExpr("transaction_id", "txn_time AS known_time")
        self.undecided = verdicts.filter("is_fraud IS NULL")
        self.cutoff = cutoff
        self.special_cases = self._find_special_cases()

    def move(self, spec: TableSpec) -> None:
        """Append expired rows to the archive, then remove them from the store."""
        store = self.stores.table(spec)
        store_df = store.read()
        generation = store.location()

        def read_archived() -> DataFrame:
            return (
                self.archive(spec)
                .filter(col("taken_from") == generation)
                .select(*store_df.columns)
            )

        def get_remaining() -> DataFrame:
            return (
                store_df.join(read_archived(), list(TRANSACTION_KEY), "left_anti")
                if spec.key == TRANSACTION_KEY
                else store_df.exceptAll(read_archived())
            )

        classified_df = self._judge(spec, get_remaining())
        should_archive = holds(expr("is_due AND NOT is_undecided"))
        expired_df = classified_df.filter(should_archive).select(
            *store_df.columns, lit(generation).alias("taken_from"), "row_date"
        )
        files.with_isolated_append(
            expired_df.hint("rebalance", "row_date").write
        ).partitionBy("row_date").parquet(self._path(spec))
        if not read_archived().isEmpty():
            # Only the transaction store lets later messages replace rows; the others must keep rejecting archived keys.
            if spec != TRANSACTIONS:
                self.stores.retire(spec, read_archived())
            has_ambiguous_ids = (
                spec.key == TRANSACTION_KEY and spec.name not in self.special_cases
            )
            store.overwrite(
                get_remaining()
                if has_ambiguous_ids
                else classified_df.filter(~should_archive)
            )

    def archive(self, spec: TableSpec) -> DataFrame:
        """Read a store's archived rows, including the ``row_date`` partition column."""
        files.make_folder(self.stores.spark, self._path(spec))
        schema = f"{spec.schema}, taken_from string, row_date date"
        return self.stores.spark.read.schema(schema).parquet(self._path(spec))

    def summary(self) -> DataFrame:
        """Count the rows archived, retained, and retained only for a pending review, per store and date."""
        dfs = []
        for spec in STORE_TABLES:
            retained_df = self._judge(spec, self.stores.read(spec))
            for is_archived, df in ((True, self.archive(spec)), (False, retained_df)):
                dfs.append(
                    df.withColumns(
                        {"store_name": lit(spec.name), "is_archived": lit(is_archived)}
                    )
                )
        return (
            union_by_name(dfs)
            .groupBy("store_name", "row_date")
            .agg(
                count("*").alias("rows_before"),
                count_if("is_archived").alias("archived_rows"),
                expr("count_if(NOT is_archived)").alias("kept_rows"),
                expr("count_if(is_due AND is_undecided)").alias("held_rows"),
                total(when(col("is_archived"), col("amount"))).alias("archived_amount"),
            )
        )

    def _find_special_cases(self) -> dict[str, DataFrame]:
        """Map each store name to its payments that are under review or take their timestamp from the transactions.

        All other rows can be classified without a lookup. The stores are checked in a single query so that they
        share one scan of the transactions and one of the verdicts. A store is omitted if any of its ids is null,
        or is duplicated in the store or in the transactions, because such an id does not identify a single row.
        """
        specs = [spec for spec in STORE_TABLES if spec.key == TRANSACTION_KEY]
        special_cases_df = materialize(
            union_by_name(map(self._special_payments, specs))
        )
        counts = special_cases_df.groupBy("store_name", "is_doubtful").count().collect()
        counts_by_store = {
            row.store_name: row["count"] for row in counts if not row.is_doubtful
        }
        ambiguous_stores = {row.store_name for row in counts if row.is_doubtful}

        def get_store_cases(spec: TableSpec) -> DataFrame:
            cases_df = special_cases_df.filter(col("store_name") == spec.name).drop(
                "store_name", "is_doubtful"
            )
            # Amount alerts are published without a timestamp, so nearly every row is a special case; don't broadcast.
            return (
                cases_df
                if spec == AMOUNT_ALERTS
                else broadcast_if_small(cases_df, counts_by_store.get(spec.name, 0))
            )

        return {
            spec.name: get_store_cases(spec)
            for spec in specs
            if spec.name not in ambiguous_stores
        }

    def _special_payments(self, spec: TableSpec) -> DataFrame:
        has_ambiguous_id = (
            count("transaction_id").over(Window.partitionBy(*TRANSACTION_KEY)) != 1
        )
        payments_df = self._look_up(self.stores.table(spec).read()).withColumn(
            "is_doubtful", has_ambiguous_id
        )
        special_cases_df = payments_df.filter(
            "is_undecided OR row_time IS DISTINCT FROM txn_time OR is_doubtful"
        )
        tagged_df = special_cases_df.select(
            lit(spec.name).alias("store_name"),
            "is_doubtful",
            *TRANSACTION_KEY,
            "row_time",
            "is_undecided",
        )
        # If left co-partitioned, all stores would be joined in the same tasks and mixed in the same files.
        return tagged_df.hint("rebalance")

    def _look_up(self, payments_df: DataFrame) -> DataFrame:
        enriched_df = add_membership_flags_unique(
            payments_df.join(self.times, list(TRANSACTION_KEY), "left"),
            TRANSACTION_KEY,
            is_undecided=self.undecided,
        )
        return enriched_df.withColumn("row_time", coalesce("known_time", "txn_time"))

    def _judge(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec.name in self.special_cases:
            df = df.join(
                self.special_cases[spec.name], list(TRANSACTION_KEY), "left"
            ).withColumns(
                {
                    "row_time": coalesce("row_time", "txn_time"),
                    "is_undecided": holds("is_undecided"),
                }
            )
        elif spec.key == TRANSACTION_KEY:
            df = self._look_up(df)
        else:
            df = df.withColumns(
                {"row_time": col("alert_time"), "is_undecided": lit(False)}
            )
        return df.withColumns(
            {
                "row_date": to_day("row_time"),
                "is_due": col("row_time") < moment(self.cutoff),
            }
        )

    def _path(self, spec: TableSpec) -> str:
        return files.join(self.archive_dir, spec.name)


def store_retention_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    archive_dir: str | None = None,
    cutoff: datetime = DEFAULT_RETENTION_CUTOFF,
) -> DataFrame:
    """Archive rows dated before ``cutoff`` from working copies of the four stores, unless their review is pending."""
    data_folder = Folder(spark, data_dir)
    work_folder = Folder.for_work(spark, work_dir)
    archive_dir = archive_dir or work_folder.path("archive")
    run_concurrently(
        spark,
        *(
            partial(data_folder.working_copy, spec, work_folder.root)
            for spec in STORE_TABLES
        ),
    )
    policy = RetentionPolicy(
        work_folder,
        archive_dir,
        data_folder.read(TRANSACTIONS),
        data_folder.read(VERDICTS),
        cutoff,
    )
    run_concurrently(spark, *(partial(policy.move, spec) for spec in STORE_TABLES))
    return policy.summary()
