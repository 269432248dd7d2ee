"""Resolve ingestion requests to the documents they reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.functions import formats, urls
from docfacts.operators.joins import with_row_counts
from docfacts.sources.stores import DocumentStore


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, since the queue may deliver a request more than once."""
    return requests.distinct()


def requested_urls(requests: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``file_url`` values across all requests."""
    exploded = requests.select(F.explode("document_urls").alias("file_url"))
    return exploded.filter(F.col("file_url").isNotNull()).distinct()


def requested_documents(requests: DataFrame) -> DataFrame:
    """Return one ``(request_id, received_at, channel, file_url)`` row per request and distinct URL."""
    exploded = requests.select(
        "request_id",
        "received_at",
        "channel",
        F.explode("document_urls").alias("file_url"),
    )
    return exploded.filter(F.col("file_url").isNotNull()).distinct()


def scan_documents(requests: DataFrame, store: DocumentStore) -> DataFrame:
    """Fetch each requested URL once and report its request count, file size and file format."""
    request_counts = (
        deduplicate_requests(requests.select("request_id", "document_urls"))
        .select(F.explode("document_urls").alias("file_url"))
        .groupBy("file_url")
        .agg(F.count("*").alias("times_requested"))
    )
    file_metadata = store.fetch(requested_urls(requests)).select(
        "file_url",
        F.col("reason").isNull().alias("found"),
        F.octet_length("content").cast("long").alias("n_bytes"),
        formats.file_format(F.col("content")).alias("file_format"),
    )
    return request_counts.join(file_metadata, "file_url")


def count_name_collisions(files: DataFrame) -> DataFrame:
    """Return each file's ``source_file`` name and ``n_sharing``, the number of files with that name."""
    file_names = files.select(
        "file_url", urls.file_name(F.col("file_url")).alias("source_file")
    )
    return with_row_counts(file_names, file_names, "source_file", "n_sharing")
