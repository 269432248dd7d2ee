"""Process recorded document service responses: page classifications and extraction results.

A response is identified by its ``parse_id`` and may be delivered more than once, as exact duplicate rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.operators.joins import broadcast_lookup_join, lookup_join
from docfacts.operators.pages import parse_documents, select_page_numbers
from docfacts.operators.ranking import latest_per_key
from docfacts.schemas import RISK_PAGE_CLASS
from docfacts.sources.pdf import PageReader

# Ordering columns for responses; the highest values identify the latest one.
ANSWER_ORDER = ["finished_at", "parse_id"]

# Composite key linking a response to a document within a request.
DOCUMENT_KEY = ["request_id", "file_url"]


def class_page_numbers(page_class: str) -> Column:
    """Return the sorted, distinct page numbers in ``page_classes`` whose class equals ``page_class``."""
    entries = F.filter("page_classes", lambda entry: entry["page_class"] == page_class)
    page_numbers = F.array_compact(F.flatten(F.array_compact(entries["page_numbers"])))
    return F.coalesce(F.sort_array(F.array_distinct(page_numbers)), F.array())


def filter_successful(classifications: DataFrame) -> DataFrame:
    """Return the classifications that completed without an error."""
    return classifications.filter(F.col("error_message").isNull())


def latest_classifications(classifications: DataFrame) -> DataFrame:
    """Return ``(file_url, page_classes)`` from each file's latest successful classification."""
    successful = filter_successful(classifications).select(
        "file_url", "page_classes", *ANSWER_ORDER
    )
    return latest_per_key(successful, ["file_url"], ANSWER_ORDER).drop(*ANSWER_ORDER)


def _select_class_page_numbers(
    classifications: DataFrame, page_class: str
) -> DataFrame:
    page_numbers = class_page_numbers(page_class).alias("numbers")
    return (
        filter_successful(classifications)
        .select("parse_id", *DOCUMENT_KEY, page_numbers)
        .distinct()
    )


def page_ranges(
    classifications: DataFrame, page_class: str = RISK_PAGE_CLASS
) -> DataFrame:
    """For each classification with ``page_class`` pages, format their numbers as text, e.g. ``2,3,10``."""
    return (
        _select_class_page_numbers(classifications, page_class)
        .filter(F.size("numbers") > 0)
        .select(
            "parse_id",
            *DOCUMENT_KEY,
            F.array_join(F.col("numbers").cast("array<string>"), ",").alias(
                "page_range"
            ),
            F.size("numbers").alias("n_pages"),
        )
    )


def skipped_documents(
    classifications: DataFrame, page_class: str = RISK_PAGE_CLASS
) -> DataFrame:
    """Return the successful classifications with no ``page_class`` pages, along with the reason."""
    is_unclassified = F.col("page_classes").isNull() | (F.size("page_classes") == 0)
    has_class = F.array_contains("page_classes.page_class", page_class)
    reason = (
        F.when(is_unclassified, "no_classes")
        .when(has_class, "no_pages")
        .otherwise("other_classes")
    )
    return (
        filter_successful(classifications)
        .filter(F.size(class_page_numbers(page_class)) == 0)
        .select("parse_id", *DOCUMENT_KEY, reason.alias("reason"))
        .distinct()
    )


def filter_pages_by_classification(
    pages: DataFrame, classifications: DataFrame, page_class: str = RISK_PAGE_CLASS
) -> DataFrame:
    """Return the page rows that each successful classification assigns to ``page_class``."""
    page_keys = _select_class_page_numbers(classifications, page_class).select(
        "parse_id", "file_url", F.explode("numbers").alias("page_number")
    )
    matched_pages = lookup_join(page_keys, pages, ["file_url", "page_number"], "inner")
    return matched_pages.select("parse_id", "file_url", "page_number", "page_text")


def read_classified_pages(
    files: DataFrame,
    classifications: DataFrame,
    pdf_reader: PageReader | None = None,
    page_class: str = RISK_PAGE_CLASS,
) -> DataFrame:
    """Parse files, keeping only the ``page_class`` pages from their latest successful classification.

    Files with no such pages are never parsed; unreadable files classified as having some are kept.
    Page numbers are joined to the files first, so pages are filtered in the task that reads them.
    """
    page_lists = latest_classifications(classifications).select(
        "file_url", class_page_numbers(page_class).alias("numbers")
    )
    matched_files = broadcast_lookup_join(
        files, page_lists.filter(F.size("numbers") > 0), ["file_url"], "inner"
    )
    return select_page_numbers(parse_documents(matched_files, pdf_reader), "numbers")
