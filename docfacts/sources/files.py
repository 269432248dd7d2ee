"""File utilities for any Hadoop-compatible file system."""

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def arrow_uri(address: str) -> str:
    """Convert a path returned by ``qualify_path`` to a PyArrow file system URI."""
    return quote(address.replace("s3a://", "s3://", 1), safe=":/@")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    entries = filesystem.listStatus(hadoop_path)
    return sorted(entries[i].getPath().getName() for i in range(len(entries)))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``OSError`` if the target exists or the rename fails."""
    filesystem, hadoop_path = resolve_path(spark, source)
    if exists(spark, target) or not filesystem.rename(
        hadoop_path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file via a temporary file, so ``path`` never holds a partial write."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file via a temporary file, so ``path`` never holds a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)
