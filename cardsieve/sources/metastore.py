"""External catalog tables that expose a table's current Parquet files to other tools.

Replacing a table or a partition only updates its location. No files are moved or deleted.
"""

import threading

from pyspark.sql import SparkSession

from cardsieve.sources import files

# Spark's existence check and table creation are not atomic.
_creation_lock = threading.Lock()


def create_table_if_not_exists(
    spark: SparkSession,
    table_name: str,
    schema: str,
    location: str,
    partition_ddl: str | None = None,
) -> None:
    """Create the table if it does not exist. ``partition_ddl`` is the name and type of its partition column."""
    partition_clause = f"PARTITIONED BY ({partition_ddl})" if partition_ddl else ""
    with _creation_lock:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet {partition_clause} {_location_clause(spark, location)}"
        )


def set_table_location(
    spark: SparkSession,
    table_name: str,
    schema: str,
    location: str,
    partition_ddl: str | None = None,
) -> None:
    """Point the table at only the files in ``location``, creating it if needed."""
    if partition_ddl:
        # Partitions have their own locations, so the table is dropped and recreated.
        if (
            spark.catalog.tableExists(table_name)
            and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{table_name} exists and is not an external table")
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    create_table_if_not_exists(spark, table_name, schema, location, partition_ddl)
    spark.sql(
        f"ALTER TABLE {table_name} {'RECOVER PARTITIONS' if partition_ddl else 'SET ' + _location_clause(spark, location)}"
    )


def set_partition_location(
    spark: SparkSession, table_name: str, partition_spec: str, location: str
) -> None:
    """Point one partition, given as ``column = value``, at the files in ``location``."""
    spark.sql(
        f"ALTER TABLE {table_name} ADD IF NOT EXISTS PARTITION ({partition_spec}) {_location_clause(spark, location)}"
    )
    spark.sql(
        f"ALTER TABLE {table_name} PARTITION ({partition_spec}) SET {_location_clause(spark, location)}"
    )


def _location_clause(spark: SparkSession, location: str) -> str:
    escaped = (
        files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped}'"
