"""Quarantine failed records with a reason, so the rest of the batch can continue."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.operators.batches import requested_documents, requested_urls
from docfacts.operators.joins import lookup_join, prefilter_by_batch_keys
from docfacts.operators.outcomes import filter_failed, filter_succeeded
from docfacts.operators.pages import parse_documents
from docfacts.sources.scratch import checkpoint
from docfacts.sources.stores import DocumentStore
from docfacts.sources.tables import Table, TableSpec

# Documents and payloads that failed.
QUARANTINE = TableSpec(
    "quarantine",
    "file_url STRING, request_id BIGINT, received_at TIMESTAMP, parse_id STRING,"
    " reason STRING, detail STRING",
)

# Documents that were processed successfully but had nothing to load.
SKIPPED = replace(QUARANTINE, name="skipped")

_DEDUP_KEY = ["file_url", "request_id", "parse_id", "reason"]


def append_if_absent(table: Table, df: DataFrame) -> None:
    """Append rows with a ``file_url`` and a ``reason`` to ``QUARANTINE`` or ``SKIPPED``.

    Rows whose deduplication key is already in the table are ignored, so reruns are idempotent.
    """
    missing_fields = (f for f in table.schema if f.name not in df.columns)
    df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing_fields})
    if table.loads():
        existing_df = prefilter_by_batch_keys(table.read(), df, ["file_url"])
        existing_df = existing_df.select(
            *(F.col(name).alias(f"known_{name}") for name in _DEDUP_KEY)
        )
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in _DEDUP_KEY
        ]
        df = df.join(existing_df, join_conditions, "left_anti")
    # Failures are sparse across partitions; rebalance to avoid writing a tiny file per task.
    table.append(df.hint("rebalance"))


def quarantine_failed_outcomes(outcomes: DataFrame, location: str) -> DataFrame:
    """Write outcomes to ``location``, quarantine the failures there, and return the successful rows."""
    spark = outcomes.sparkSession
    table = Table.create(
        spark, location, TableSpec("outcomes", outcomes.schema.toNullable())
    )
    stored_outcomes = table.read_load(table.append(outcomes))
    append_if_absent(
        Table.create(spark, location, QUARANTINE), filter_failed(stored_outcomes)
    )
    return filter_succeeded(stored_outcomes)


def validate_requested_documents(
    requests: DataFrame, store: DocumentStore, quarantine: Table
) -> DataFrame:
    """Quarantine requested documents that cannot be read as text, and return the valid ones.

    Each URL is fetched once, but its outcome is reported for every request that lists it.
    """
    documents = requested_documents(requests)
    failures = filter_failed(parse_documents(store.fetch(requested_urls(requests))))
    failures = checkpoint(failures.select("file_url", "reason", "detail"))
    outcomes = lookup_join(documents, failures, ["file_url"])
    append_if_absent(quarantine, filter_failed(outcomes))
    return filter_succeeded(outcomes)
