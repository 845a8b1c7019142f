"""Batch detector: apply both rules to the stored transactions and write three result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardsieve.functions.times import window_start
from cardsieve.operators.detect import (
    USER_WINDOW_KEY,
    amount_alerts,
    frequency_alerts,
    filter_valid_payments,
)
from cardsieve.operators.keyed import lookup_join, union_by_name
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import (
    BATCH_AMOUNT_ALERTS,
    BATCH_FREQUENCY_ALERTS,
    BATCH_VALID_TRANSACTIONS,
    TRANSACTION_KEY,
    PAYMENT_COLUMNS,
    TRANSACTIONS,
    TableSpec,
)
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import Warehouse

BATCH_TABLES = (BATCH_FREQUENCY_ALERTS, BATCH_AMOUNT_ALERTS, BATCH_VALID_TRANSACTIONS)
CLEARED_TRANSACTIONS = TableSpec(
    "cleared_transactions", PAYMENT_COLUMNS, TRANSACTION_KEY
)


def run_batch_detection(
    source: Warehouse, destination: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the three result tables and return the transactions snapshot they were computed from.

    Only the frequency rule needs a shuffle, and it shuffles only aggregated counts.
    """
    transactions_df = source.read(TRANSACTIONS)
    destination.overwrite_all(
        (BATCH_FREQUENCY_ALERTS, frequency_alerts(transactions_df, rules)),
        (BATCH_AMOUNT_ALERTS, amount_alerts(transactions_df, rules)),
        (
            BATCH_VALID_TRANSACTIONS,
            filter_valid_payments(transactions_df, rules).withColumn(
                "event_time", col("txn_time")
            ),
        ),
    )
    return transactions_df


def filter_cleared_transactions(
    transactions_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid transactions outside flagged windows. As in the detector, null ids count as one user."""
    valid_df = filter_valid_payments(transactions_df, rules).withColumn(
        "window_start", window_start("txn_time", rules.batch_window)
    )
    return lookup_join(
        valid_df, frequency_alerts(transactions_df, rules), USER_WINDOW_KEY, "left_anti"
    ).drop("window_start")


def batch_detection_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    catalog: str | None = None,
) -> DataFrame:
    """Run the batch detector and return the union of its three tables, with the table name in ``output_table``."""
    work_folder = Folder.for_work(spark, work_dir, catalog)
    run_batch_detection(Folder(spark, data_dir), work_folder, rules)
    results_df = union_by_name(
        work_folder.read(spec).withColumn("output_table", lit(spec.name))
        for spec in BATCH_TABLES
    )
    return results_df.select(
        "output_table", *BATCH_VALID_TRANSACTIONS.columns, "reason"
    )


def cleared_transactions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the transactions that pass both rules; the valid transactions table applies only the amount rule."""
    cleared_df = filter_cleared_transactions(
        Folder(spark, data_dir).read(TRANSACTIONS), rules
    )
    return Folder.for_work(spark, work_dir).save(CLEARED_TRANSACTIONS, cleared_df)
