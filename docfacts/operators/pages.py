"""Parse files into documents with numbered pages.

A *document* is a ``(file_url, pages, reason, detail)`` row. ``pages`` is an ordered array of
``(page_number, page_text)``; for a failed document it is null and ``reason`` gives the cause. Pages
stay nested in their document's row, so parsing, page selection and extraction need no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions import formats
from docfacts.functions.binding import with_column_no_pushdown
from docfacts.functions.text import split_on_form_feed
from docfacts.operators.outcomes import as_outcomes
from docfacts.operators.plugins import Model, apply_model
from docfacts.sources.pdf import PageReader

NO_CONTENT = "no_content"
NOT_UTF8 = "not_utf8"
UNREADABLE_PDF = "unreadable_pdf"
UNREADABLE_SCAN = "unreadable_scan"


def parse_documents(
    files: DataFrame, pdf_reader: PageReader | None = None, ocr: Model | None = None
) -> DataFrame:
    """Parse ``(file_url, content)`` rows or a store's fetch results into documents, keeping other columns.

    The file format is detected from the content. PDFs are parsed with ``pdf_reader``. Images, and PDFs
    with any page missing text, are passed to ``ocr``, a model that maps file bytes to per-page text;
    its output only fills in the missing pages. All other files, including those with no configured
    reader, must be UTF-8 text with pages separated by form feeds.
    """
    content, texts = F.col("content"), F.col("texts")
    passthrough_cols = [
        name for name in files.columns if name not in ("content", "reason", "detail")
    ]
    df = as_outcomes(files).withColumn("texts", F.lit(None).cast("array<string>"))
    if pdf_reader:
        df = _apply_reader(
            df, formats.is_pdf(content), Model.of(pdf_reader), UNREADABLE_PDF
        )
    if ocr:
        has_missing_text = (
            texts.isNull()
            | (F.size(texts) == 0)
            | F.exists(texts, lambda text: text.isNull())
        )
        needs_ocr = formats.is_image(content) | (
            formats.is_pdf(content) & has_missing_text
        )
        df = _apply_reader(df, needs_ocr, ocr, UNREADABLE_SCAN)

    plain_text_pages = F.when(
        F.col("reason").isNull(), split_on_form_feed(formats.decode_utf8(content))
    )
    df = with_column_no_pushdown(
        df, "pages", _number_pages(F.coalesce(texts, plain_text_pages))
    )
    failure_reason = F.when(content.isNull(), NO_CONTENT).when(
        F.col("pages").isNull(), NOT_UTF8
    )
    return df.select(
        *passthrough_cols,
        "pages",
        F.coalesce("reason", failure_reason).alias("reason"),
        "detail"
    )


def _apply_reader(
    df: DataFrame, should_read: Column, reader: Model, failure_reason: str
) -> DataFrame:
    """Apply a reader plugin to files matching ``should_read``. Other files' bytes never leave the JVM."""
    results = apply_model(
        df, F.when(should_read, F.col("content")), reader, "array<string>"
    )
    has_error = F.col("error").isNotNull()
    existing_texts, new_texts = (
        F.coalesce(name, F.array()) for name in ("texts", "output")
    )
    merged = F.zip_with(
        existing_texts, new_texts, lambda existing, new: F.coalesce(existing, new)
    )
    texts = F.when(~should_read, F.col("texts")).when(~has_error, merged)
    updates = {
        "texts": texts,
        "reason": F.when(~should_read, F.col("reason")).when(has_error, failure_reason),
        "detail": F.when(~should_read, F.col("detail")).otherwise(F.col("error")),
    }
    return results.withColumns(updates).drop("output", "error")


def _number_pages(texts: Column) -> Column:
    """Number the pages from 1, then drop those with null text, so page numbers may have gaps."""
    pages = F.transform(
        texts,
        lambda text, i: F.struct((i + 1).alias("page_number"), text.alias("page_text")),
    )
    return F.filter(pages, lambda page: page["page_text"].isNotNull())


def select_pages(
    documents: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Keep the pages whose text satisfies ``predicate``, dropping documents with no pages left.

    Failed documents pass through so they can be quarantined downstream.
    """
    return _keep_pages(documents, lambda page: predicate(page["page_text"]))


def select_page_numbers(documents: DataFrame, numbers_col: str) -> DataFrame:
    """Keep the pages listed in each document's ``numbers_col``, then drop that column. See ``select_pages``."""
    return _keep_pages(
        documents, lambda page: F.array_contains(numbers_col, page["page_number"])
    ).drop(numbers_col)


def _keep_pages(
    documents: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    df = with_column_no_pushdown(
        documents,
        "pages",
        F.when(F.col("reason").isNull(), F.filter("pages", predicate)),
    )
    return df.filter(F.col("reason").isNotNull() | (F.size("pages") > 0))


def explode_pages(documents: DataFrame) -> DataFrame:
    """Return one ``(file_url, page_number, page_text)`` row per page."""
    return documents.select("file_url", F.inline("pages"))
