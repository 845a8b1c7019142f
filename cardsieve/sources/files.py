"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import re
import secrets
from collections.abc import Iterator

from pyspark.sql import DataFrameWriter, SparkSession


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def name(path: str) -> str:
    return path.rpartition("/")[2]


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def as_stream_source(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, since Spark's file stream source accepts only directories and globs."""
    return f"{escape_glob(path[:-1])}[{path[-1]}]" if is_file(spark, path) else path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def last_first(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Iterate over the paths in ``folder`` that match a glob, in descending order. Each is fetched lazily from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, join(escape_glob(folder), pattern))
    matches = fs.globStatus(hadoop_path) or []
    return (
        matches[index].getPath().toString() for index in reversed(range(len(matches)))
    )


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Return the writer in append mode, with its own staging directory.

    By default all writes to a directory share one, so the next write would commit files left by a killed write.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def deliver(spark: SparkSession, path: str, folder: str, modified_millis: int) -> None:
    """Set the modification time of a newly written file and move it into ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, modified_millis, -1)
    if not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, join(folder, name(path)))[1]
    ):
        raise OSError(f"could not move {path} to {folder}")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. It must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
