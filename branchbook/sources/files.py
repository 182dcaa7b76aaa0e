"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Hadoop writes a hidden checksum file next to every file on a ``file:`` path, which doubles the file
# count in hourly partitions. These options disable that; other file systems ignore them.
WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Serialize in the JVM as "{first,second}": fetching thousands of names one by one over Py4J takes seconds.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        children
    )
    return sorted(f",{listing[1:-1]}".split(f",{fs.makeQualified(hadoop_path)}/")[1:])


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    parent_dir, _, name = path.rpartition("/")
    fs, hadoop_path = _get_fs_and_path(
        spark, temp_path := f"{parent_dir}/.{name}.{uuid4().hex}"
    )
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    move(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            getattr(spark._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. All files in a directory become visible at the target at once."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")
