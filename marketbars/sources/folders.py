"""Utilities for directories and small files on any Hadoop file system available to the session."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the format used by Spark's file listings."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a file, overwriting any existing content."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path)) as file:
        file.write(text.encode())


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    file_system, hadoop_path = resolve(spark, path)
    if exists(spark, target) or not file_system.rename(
        hadoop_path, resolve(spark, target)[1]
    ):
        raise OSError(
            f"could not rename {path} to {target}; is another job writing there?"
        )


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, in epoch milliseconds."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.setTimes(hadoop_path, millis, -1)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def find_last_filename(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in ``folder`` matching a glob pattern, or None."""
    statuses = _glob(spark, folder, pattern)
    return statuses[-1].getPath().getName() if statuses else None


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a directory."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, pattern: str):
    """Return the Hadoop ``FileStatus`` of each matching path, sorted by name."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, hadoop_path = resolve(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(hadoop_path) or ()
