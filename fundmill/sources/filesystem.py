"""File utilities built on the Hadoop FileSystem API, so that they work on any storage Spark can read."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class FileEntry(NamedTuple):
    """A file or directory, with its modification time in UTC."""

    name: str
    modified_at: datetime
    is_folder: bool


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """Return a directory's direct children sorted by name, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    file_entries = []
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        modified_at = datetime(1970, 1, 1) + timedelta(
            milliseconds=status.getModificationTime()
        )
        file_entries.append(
            FileEntry(status.getPath().getName(), modified_at, status.isDirectory())
        )
    return sorted(file_entries)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def has_committed_output(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` was ever committed. A failed write leaves only hidden entries."""
    fs, glob_path = _get_filesystem_and_path(
        spark, f"{path}/{{{SUCCESS_MARKER},[^._]*}}"
    )
    return bool(fs.globStatus(glob_path))


@contextmanager
def staging_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory that is deleted if the block succeeds and kept if it fails."""
    path = f"{prefix}{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
