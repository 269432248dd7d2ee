"""Streaming table loaders. Each micro-batch runs the same plan as the batch job.

``progress`` is the checkpoint location. A batch replayed after a failure skips writes that already
committed. A query stops after processing the available data, unless ``every`` sets a trigger interval.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docfacts.operators.batches import requested_urls
from docfacts.plans.database import FilingsDatabase
from docfacts.plans.ingestion import Extractor, ingest_files, ingest_new_urls
from docfacts.plans.knowledge_base import KnowledgeBase
from docfacts.plans.quarantine import append_if_absent
from docfacts.plans.results import upsert_newer_results
from docfacts.sources.stores import DocumentStore, list_ignored_files
from docfacts.streaming.runner import start


def serve_requests(
    requests: DataFrame,
    database: FilingsDatabase,
    store: DocumentStore,
    extract: Extractor,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Process a request stream, loading each URL once despite duplicate or late requests.

    URLs are deduplicated against the target tables, so a failed URL is retried when requested again.
    """

    def ingest_batch(batch_df: DataFrame, run_id: str) -> None:
        ingest_new_urls(database, requested_urls(batch_df), store, extract, run_id)

    return start(
        requests, ingest_batch, [*database.tables, database.skipped], progress, every
    )


def ingest_arrivals(
    files: DataFrame,
    database: FilingsDatabase,
    extract: Extractor,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest ``(file_url, content)`` files as they arrive; each run processes only new files.

    Files that Spark ignores in a watched folder are quarantined at the start of each run and,
    if ``every`` is set, after each batch.
    """

    def quarantine_ignored_files() -> None:
        if (
            ignored_df := list_ignored_files(files)
        ) is not None and not ignored_df.isEmpty():
            append_if_absent(database.quarantine, ignored_df)

    def ingest_batch(batch_df: DataFrame, run_id: str) -> None:
        ingest_files(database, batch_df, extract, run_id)
        if every:
            quarantine_ignored_files()

    quarantine_ignored_files()
    return start(
        files, ingest_batch, [*database.tables, database.skipped], progress, every
    )


def keep_latest_filings(
    results: DataFrame,
    database: FilingsDatabase,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each URL's latest extraction result into a database with ``VERSIONED_FILINGS``."""

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        upsert_newer_results(database, batch_df, run_id)

    return start(results, upsert_batch, database.tables, progress, every)


def refresh_knowledge(
    fetches: DataFrame,
    knowledge: KnowledgeBase,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update a knowledge base as pages are refetched."""

    def refresh_batch(batch_df: DataFrame, run_id: str) -> None:
        knowledge.refresh(batch_df, run_id=run_id)

    return start(fetches, refresh_batch, knowledge.tables, progress, every)
