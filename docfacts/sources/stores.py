"""Document stores that return the content or a failure reason for each requested URL."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.operators.joins import semi_join_keys
from docfacts.operators.outcomes import as_outcomes
from docfacts.operators.partitions import is_small
from docfacts.operators.plugins import Model, apply_model
from docfacts.operators.retries import Retries
from docfacts.sources import files

NOT_FOUND = "not_found"
FETCH_FAILED = "fetch_failed"
HIDDEN_NAME = "hidden_name"
EMPTY_FILE = "empty_file"

# By default a stream ignores files that are a week older than the newest it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

# Maximum number of URLs or file paths to push down as a scan filter. Larger sets rely on the join alone.
_MAX_PUSHED_VALUES = 1_000

# Maps a URL to the document's bytes. Raises FileNotFoundError if the document does not exist.
Fetcher = Callable[[str], bytes | None]

_FOLDER_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


class DocumentStore(Protocol):
    """Interface for fetching documents by URL."""

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return one ``(file_url, content, reason, detail)`` row per distinct, non-null ``file_url``.

        ``reason`` is null for a document that was found.
        """


def _distinct_urls(urls: DataFrame) -> DataFrame:
    return urls.select("file_url").filter(F.col("file_url").isNotNull()).distinct()


@dataclass(frozen=True)
class TableStore:
    """A document store backed by a table with one ``(file_url, content)`` row per document."""

    files: DataFrame

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Filter the table by URL; content is shuffled only if there are too many URLs to broadcast."""
        requested_df = _distinct_urls(urls)
        found_df = semi_join_keys(
            self._pruned(requested_df).select("file_url", "content"), requested_df
        )
        missing_df = requested_df.join(
            found_df.select("file_url"), "file_url", "left_anti"
        )
        missing_df = missing_df.withColumn("reason", F.lit(NOT_FOUND))
        return as_outcomes(found_df).unionByName(missing_df, allowMissingColumns=True)

    def _pruned(self, wanted: DataFrame) -> DataFrame:
        """Prune files and, for small URL sets, row groups that contain none of the requested URLs.

        Matching files are identified by scanning only the URL column.
        """
        if is_small(self.files):
            return self.files
        df = self.files
        if len(urls := wanted.take(_MAX_PUSHED_VALUES + 1)) <= _MAX_PUSHED_VALUES:
            df = df.filter(F.col("file_url").isin([url for (url,) in urls]))
        try:
            path_col = df.metadataColumn("_metadata")["file_path"]
        except AnalysisException:
            return df
        matched_paths_df = (
            semi_join_keys(df.select("file_url", path_col), wanted)
            .drop("file_url")
            .distinct()
        )
        if (
            len(paths := matched_paths_df.take(_MAX_PUSHED_VALUES + 1))
            <= _MAX_PUSHED_VALUES
        ):
            df = df.filter(path_col.isin([path for (path,) in paths]))
        return df


@dataclass(frozen=True)
class FetcherStore:
    """A store that fetches documents individually on executors, in ``tasks`` tasks (default: one per core)."""

    fetcher: Fetcher
    tasks: int | None = None
    retries: Retries = Retries()

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch each URL. Errors that persist after retries set ``reason`` instead of failing the job."""
        n_partitions = self.tasks or urls.sparkSession.sparkContext.defaultParallelism
        requested_df = _distinct_urls(urls).repartition(n_partitions, "file_url")
        fetched_df = apply_model(
            requested_df,
            F.col("file_url"),
            Model.of(self.fetcher, self.retries),
            "binary",
        )
        error = F.col("error")
        reason = F.when(error.startswith("FileNotFoundError"), NOT_FOUND)
        return fetched_df.select(
            "file_url",
            F.col("output").alias("content"),
            reason.when(error.isNotNull(), FETCH_FAILED).alias("reason"),
            error.alias("detail"),
        )


def folder_store(folder: str, url_prefix: str = "") -> FetcherStore:
    """Create a store that maps the URL ``<url_prefix><name>`` to ``<name>`` in a shared folder or bucket.

    Only the requested files are opened, and URLs that point outside the folder are rejected.
    """
    filesystem, root = fs.FileSystem.from_uri(
        folder if urlsplit(folder).scheme else os.path.abspath(folder)
    )
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise NotADirectoryError(folder)

    def read_file(url: str) -> bytes:
        rel_path = url.removeprefix(url_prefix)
        is_under_root = url.startswith(url_prefix) and ".." not in rel_path.split("/")
        if (
            not is_under_root
            or not filesystem.get_file_info(f"{root}/{rel_path}").is_file
        ):
            raise FileNotFoundError(url)
        with filesystem.open_input_file(f"{root}/{rel_path}") as source:
            return source.read()

    return FetcherStore(read_file)


def web_fetcher(
    headers: dict[str, str] | None = None, timeout: float = 60.0
) -> Fetcher:
    """Create a fetcher that downloads ``http`` and ``https`` URLs and rejects other schemes."""

    def download(url: str) -> bytes:
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError("only http and https URLs are downloaded")
        try:
            with urlopen(
                Request(url, headers=headers or {}), timeout=timeout
            ) as response:
                return response.read()
        except HTTPError as error:
            if error.code in (404, 410):
                raise FileNotFoundError(url) from error
            raise

    return download


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files recursively as ``(file_url, modified_at, content)``, except those in ``list_ignored_files``."""
    return _load_folder(spark, spark.read, folder)


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the rows of ``read_folder``, picking up files as they arrive regardless of age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **ANY_FILE_AGE
    )
    return _load_folder(spark, reader, folder)


def list_ignored_files(files_df: DataFrame) -> DataFrame | None:
    """Return ``(file_url, reason)`` for the files Spark skips in ``read_folder`` or ``watch_folder``.

    Spark skips empty files and any whose name or folder starts with ``_`` or ``.``. Checksum files and
    success markers are not documents and are omitted. Returns ``None`` for any other source.
    """
    if not (folder := files_df.schema["file_url"].metadata.get("folder")):
        return None

    def scan_ignored_files(_):
        filesystem, root = fs.FileSystem.from_uri(files.arrow_uri(folder))
        pending_dirs = [root]
        while pending_dirs:
            ignored = []
            for entry in filesystem.get_file_info(
                fs.FileSelector(pending_dirs.pop(), allow_not_found=True)
            ):
                rel_path = entry.path.removeprefix(root)
                is_hidden = "/_" in rel_path or "/." in rel_path
                if entry.type == fs.FileType.Directory:
                    pending_dirs.append(entry.path)
                elif (is_hidden or entry.size == 0) and not rel_path.endswith(
                    (".crc", "/_SUCCESS")
                ):
                    ignored.append(
                        {
                            "file_url": folder + rel_path,
                            "reason": HIDDEN_NAME if is_hidden else EMPTY_FILE,
                        }
                    )
            if ignored:
                yield pa.RecordBatch.from_pylist(ignored)

    return files_df.sparkSession.range(0, 1, 1, 1).mapInArrow(
        scan_ignored_files, "file_url STRING, reason STRING"
    )


def _load_folder(spark: SparkSession, reader, folder: str) -> DataFrame:
    reader = (
        reader.format("binaryFile")
        .schema(_FOLDER_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return reader.load(folder).select(
        F.col("path").alias(
            "file_url", metadata={"folder": files.qualify_path(spark, folder)}
        ),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
