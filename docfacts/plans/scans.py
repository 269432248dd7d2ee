"""Run OCR on the scanned documents in a document store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.functions.formats import is_image, is_pdf
from docfacts.operators.pages import explode_pages, parse_documents
from docfacts.operators.plugins import Model
from docfacts.plans.quarantine import quarantine_failed_outcomes
from docfacts.sources.pdf import PageReader, read_simple_pdf


def ocr_scans(
    files: DataFrame,
    ocr: Model,
    location: str,
    pdf_reader: PageReader | None = read_simple_pdf,
) -> DataFrame:
    """Parse all images and PDFs, write the results to ``location``, and return one row per page.

    OCR is expensive, so a PDF is sent to the model only if ``pdf_reader`` finds a page with no text.
    Files that also fail OCR are quarantined at the same location.
    """
    content = F.col("content")
    documents = parse_documents(
        files.filter(is_image(content) | is_pdf(content)), pdf_reader, ocr
    )
    return explode_pages(quarantine_failed_outcomes(documents, location))
