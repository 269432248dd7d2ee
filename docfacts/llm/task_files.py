"""Direct file I/O from Spark tasks, on any filesystem that PyArrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from docfacts.sources import files


def create_new_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified path for use in tasks. Fails if it already exists."""
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(address)
    return fs.open_input_file(path)


@contextmanager
def new_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so failed or duplicate task attempts are safe."""
    fs, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(files.arrow_uri(address))
