"""Spark session setup and shared scratch space for jobs."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cardsieve.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins on a hot user or location key rely on adaptive execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Recommended when streams checkpoint to a local disk, where Spark's default checkpoint file manager spawns
# several processes for every file it renames.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "cardsieve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the jobs. They also run in any other session, regardless of its time zone."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Local mode falls back to a temporary directory."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardsieve-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in the shared scratch space. It is deleted when the application exits."""
    path = files.join(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner the actual
    size of the result and a columnar file to prune. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = files.join(create_scratch_dir(spark, "step"), "rows")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
