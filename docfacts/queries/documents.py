"""Queries for each stage of the document pipeline, from requested URLs to extracted records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.functions.formats import is_pdf
from docfacts.operators import answers, batches, extraction, lexicons, plugins
from docfacts.operators.outcomes import filter_succeeded
from docfacts.operators.pages import explode_pages, parse_documents
from docfacts.operators.records import mention_rows
from docfacts.plans.quarantine import (
    QUARANTINE,
    quarantine_failed_outcomes,
    validate_requested_documents,
)
from docfacts.plans.scans import ocr_scans
from docfacts.presets import key_figures
from docfacts.queries.common import read_rules, read_store, read_text_documents
from docfacts.schemas import FILING_SCALAR_FIELDS, MENTION_SCHEMA, RISK_PAGE_CLASS
from docfacts.sources.files import exists
from docfacts.sources.inputs import (
    read_input,
    read_repartitioned,
    repartition_if_needed,
)
from docfacts.sources.pdf import PageReader, read_simple_pdf
from docfacts.sources.scratch import new_folder
from docfacts.sources.tables import Table


def distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in each request, deduplicating both requests and their URLs."""
    return batches.requested_documents(read_input(spark, data_dir, "ingest_requests"))


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, existence flag, file size and format for each requested URL."""
    requests = read_input(spark, data_dir, "ingest_requests")
    return batches.scan_documents(requests, read_store(spark, data_dir))


def source_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's name and how many files share it. The timeline treats colliding names as one file."""
    return batches.count_name_collisions(read_input(spark, data_dir, "filing_files"))


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine requested documents that cannot be read as text and return the quarantined rows."""
    quarantine = Table.create(spark, new_folder(spark, "database"), QUARANTINE)
    requests = read_input(spark, data_dir, "ingest_requests")
    validate_requested_documents(requests, read_store(spark, data_dir), quarantine)
    return quarantine.read().select("request_id", "file_url", "received_at", "reason")


def document_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank pages of every text file."""
    pages = explode_pages(parse_documents(read_input(spark, data_dir, "filing_files")))
    return pages.withColumn("n_chars", F.length("page_text"))


def pdf_pages(
    spark: SparkSession, data_dir: str, reader: PageReader = read_simple_pdf
) -> DataFrame:
    """Return the PDF pages that contain text. Truncated and unreadable files are quarantined."""
    pdfs = read_repartitioned(spark, data_dir, "filing_files").filter(
        is_pdf(F.col("content"))
    )
    return explode_pages(
        quarantine_failed_outcomes(
            parse_documents(pdfs, reader), new_folder(spark, "pdfs")
        )
    )


def ocr_scanned_pages(
    spark: SparkSession, data_dir: str, model: plugins.Model
) -> DataFrame:
    """Extract the pages of every image and PDF using embedded text or the given OCR model.

    Also reads the optional ``scanned_files`` store if it exists in ``data_dir``.
    """
    store = read_repartitioned(spark, data_dir, "filing_files")
    if exists(spark, scans_path := f"{data_dir}/scanned_files.parquet"):
        store = store.union(
            repartition_if_needed(
                spark.read.schema(store.schema).parquet(scans_path), scans_path
            )
        )
    return ocr_scans(store, model, new_folder(spark, "scans"))


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page using the configured lexicons."""
    pages = explode_pages(read_text_documents(spark, data_dir))
    return lexicons.classify_pages(pages, read_rules(spark, data_dir))


def select_class_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that the lexicons classify as AI risk factors, with their text."""
    rules = read_rules(spark, data_dir)
    documents = read_text_documents(spark, data_dir)
    return explode_pages(lexicons.select_class_pages(documents, rules, RISK_PAGE_CLASS))


def page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk page numbers in each classification result from the document service."""
    return answers.page_ranges(read_input(spark, data_dir, "classify_results"))


def skipped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification results with no risk pages, for which extraction is skipped."""
    return answers.skipped_documents(read_input(spark, data_dir, "classify_results"))


def restrict_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page text passed to the extractor for each classification result."""
    pages = explode_pages(parse_documents(read_input(spark, data_dir, "filing_files")))
    return answers.filter_pages_by_classification(
        pages, read_input(spark, data_dir, "classify_results")
    )


def _extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_text_documents(spark, data_dir)
    return filter_succeeded(
        extraction.extract_filings(documents, read_rules(spark, data_dir))
    )


def extract_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the header fields, mention count and flags from each document with risk pages."""
    return _extract_records(spark, data_dir).select("file_url", *FILING_SCALAR_FIELDS)


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sentences on risk pages that mention an AI risk, with labels and citations."""
    mentions = mention_rows(_extract_records(spark, data_dir))
    return mentions.select("file_url", "mention_index", *MENTION_SCHEMA.names)


def extract_headers_with_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract header fields, adding the first page as context to recover fields found only on the cover."""
    documents = read_text_documents(spark, data_dir)
    return extraction.extract_headers(
        documents, read_rules(spark, data_dir), context_pages=[1]
    )


def custom_schema_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract key figures from cover pages and financial statements with a custom schema and Python extractor."""
    outcomes = extraction.extract_custom(
        read_text_documents(spark, data_dir),
        read_rules(spark, data_dir),
        key_figures.PAGE_CLASSES,
        key_figures.SCHEMA,
        key_figures.extract_key_figures,
    )
    return quarantine_failed_outcomes(outcomes, new_folder(spark, "key-figures"))


def _count_words(file: dict) -> dict | None:
    if file["content"] is None:
        raise ValueError("the file has no content")
    file["content"].decode("utf-8")
    words = file["content"].split()
    return (
        {"n_words": len(words), "n_distinct_words": len(set(words))} if words else None
    )


def map_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each file with a Python function, capturing exceptions as error rows."""
    files = read_repartitioned(spark, data_dir, "filing_files").select(
        "file_url", "content"
    )
    return plugins.map_documents(
        files, _count_words, "n_words BIGINT, n_distinct_words BIGINT"
    )
