"""Copy files on the executors, without decoding them or routing their bytes through the driver."""

import logging
import posixpath
import uuid
from functools import partial
from urllib.parse import unquote

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession

from docfacts.sources import files

# URI schemes that PyArrow supports natively. For HDFS it would start a JVM in every Python worker.
_SCHEMES = ("file:", "s3:", "s3a:", "gs:")


def try_copy(spark: SparkSession, uris: list[str], folder: str) -> bool:
    """Copy files, given as ``inputFiles`` URIs, into a new folder that appears only when complete.

    Runs one task per file. Tasks use PyArrow, which may be unable to access storage that Spark can.
    In that case, return False without creating the target folder.
    """
    staging_dir = files.qualify_path(spark, f"{folder}.{uuid.uuid4().hex}")
    if not all(uri.startswith(_SCHEMES) for uri in (staging_dir, *uris)):
        return False
    files.make_folder(spark, staging_dir)
    uris_rdd = spark.sparkContext.parallelize(
        [files.arrow_uri(unquote(uri)) for uri in uris], len(uris)
    )
    uris_rdd.foreach(partial(_copy_file, folder_uri=files.arrow_uri(staging_dir)))
    if len(files.list_names(spark, staging_dir)) != len(uris):
        return False
    files.move(spark, staging_dir, folder)
    return True


def _copy_file(source_uri: str, folder_uri: str) -> None:
    """Copy via a temporary file outside the folder, so failed or duplicate task attempts are safe."""
    try:
        filesystem, folder = fs.FileSystem.from_uri(folder_uri)
        temp_path = f"{folder}.{uuid.uuid4().hex}"
        fs.copy_files(
            source_uri, temp_path, destination_filesystem=filesystem, use_threads=False
        )
        filesystem.move(
            temp_path, f"{folder}/{unquote(posixpath.basename(source_uri))}"
        )
    except (OSError, ArrowException) as error:
        logging.getLogger(__name__).warning("cannot copy %s: %s", source_uri, error)
