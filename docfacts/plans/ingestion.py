"""Ingest URLs or files into the filings and mentions tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.operators import prompting
from docfacts.operators.extraction import extract_filings
from docfacts.operators.joins import filter_new_rows
from docfacts.operators.lexicons import PageClass, Rules
from docfacts.operators.outcomes import filter_failed, filter_succeeded
from docfacts.operators.pages import parse_documents
from docfacts.operators.plugins import Model
from docfacts.plans.database import FilingsDatabase
from docfacts.plans.parallel import run_concurrently
from docfacts.plans.quarantine import append_if_absent
from docfacts.sources.pdf import PageReader
from docfacts.sources.scratch import checkpoint, staged
from docfacts.sources.stores import DocumentStore
from docfacts.sources.tables import TableWrite

NO_RISK_PAGE = "no_risk_page"

# Maps files to outcomes: one row per filing record, and one row with a reason per failure.
Extractor = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RuleExtractor:
    """A lexicon-based ``Extractor``. Requires no shuffle, and no Python workers for text files."""

    rules: Rules
    pdf_reader: PageReader | None = None
    ocr: Model | None = None
    context_pages: Sequence[int] = ()

    def __call__(self, files: DataFrame) -> DataFrame:
        documents = parse_documents(files, self.pdf_reader, self.ocr)
        return extract_filings(documents, self.rules, self.context_pages)


@dataclass(frozen=True)
class ModelExtractor:
    """An LLM-based ``Extractor`` that selects pages matching ``page_class``, then extracts from them."""

    model: Model
    page_class: PageClass
    pdf_reader: PageReader | None = None
    ocr: Model | None = None
    max_chars: int = prompting.MAX_PROMPT_CHARS

    def __call__(self, files: DataFrame) -> DataFrame:
        # Checkpoint between steps: each result is read twice and is expensive to recompute.
        documents = checkpoint(parse_documents(files, self.pdf_reader, self.ocr))
        selected = prompting.select_pages_with_model(
            documents, self.page_class, self.model, self.max_chars
        )
        return prompting.extract_filings_with_model(
            checkpoint(selected), self.model, self.max_chars
        )


def store_outcomes(
    database: FilingsDatabase,
    outcomes: DataFrame,
    write_records: Callable[[DataFrame], TableWrite],
    inputs: DataFrame | None = None,
) -> TableWrite:
    """Materialize outcomes once, quarantine the failures and pass the rest to ``write_records``.

    URLs in ``inputs`` that produced no outcome are recorded as skipped.
    """

    def record_skipped() -> None:
        if inputs is not None:
            skipped_urls = (
                inputs.select("file_url")
                .dropna()
                .distinct()
                .join(staged_outcomes, "file_url", "left_anti")
            )
            append_if_absent(
                database.skipped, skipped_urls.withColumn("reason", F.lit(NO_RISK_PAGE))
            )

    with staged(outcomes) as staged_outcomes:
        filings_write, *_ = run_concurrently(
            database.spark,
            lambda: write_records(filter_succeeded(staged_outcomes)),
            lambda: append_if_absent(
                database.quarantine, filter_failed(staged_outcomes)
            ),
            record_skipped,
        )
    return filings_write


def ingest_files(
    database: FilingsDatabase,
    files: DataFrame,
    extract: Extractor,
    run_id: str | None = None,
) -> TableWrite:
    """Load, skip or quarantine each file. Only a failed write fails the job.

    Rerunning with the same ``run_id`` only completes the earlier run's unfinished writes.
    """
    return store_outcomes(
        database,
        extract(files),
        lambda records: database.append(records, run_id),
        files,
    )


def ingest_urls(
    database: FilingsDatabase,
    urls: DataFrame | Sequence[str],
    store: DocumentStore,
    extract: Extractor,
    run_id: str | None = None,
) -> TableWrite:
    """Fetch each distinct URL once and ingest it, whether or not it was loaded before."""
    if not isinstance(urls, DataFrame):
        urls = database.spark.createDataFrame(
            [(url,) for url in urls], "file_url STRING"
        )
    outcomes = extract(store.fetch(urls))
    return store_outcomes(
        database, outcomes, lambda records: database.append(records, run_id), urls
    )


def ingest_new_urls(
    database: FilingsDatabase,
    urls: DataFrame,
    store: DocumentStore,
    extract: Extractor,
    run_id: str | None = None,
) -> TableWrite:
    """Fetch and ingest only URLs that are neither already loaded nor known to lack a risk page.

    Use ``ingest_urls`` to reprocess skipped URLs after changing the rules or model.
    """
    skipped_urls = (
        database.skipped.read()
        .filter(F.col("reason") == NO_RISK_PAGE)
        .select("file_url")
    )
    filing_urls, mention_urls = (
        t.read().select("file_url") for t in (database.filings, database.mentions)
    )
    processed_urls = filing_urls.union(mention_urls).union(skipped_urls)
    with staged(
        filter_new_rows(urls.select("file_url"), processed_urls, ["file_url"])
    ) as new_urls:
        return ingest_urls(database, new_urls, store, extract, run_id)
