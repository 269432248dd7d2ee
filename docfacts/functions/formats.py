"""Detect file formats from content, since extensions and content types are unreliable."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magic bytes for each file format.
PDF_SIGNATURE = b"%PDF-"
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"
TIFF_SIGNATURES = (b"II*\x00", b"MM\x00*")


def _starts_with(content: Column, *signatures: bytes) -> Column:
    matches = F.lit(False)
    for signature in signatures:
        matches |= F.substring(content, 1, len(signature)).eqNullSafe(F.lit(signature))
    return matches


def is_pdf(content: Column) -> Column:
    """Check whether the content starts with the PDF signature."""
    return _starts_with(content, PDF_SIGNATURE)


def is_image(content: Column) -> Column:
    """Check whether the content starts with a PNG, JPEG or TIFF signature."""
    return _starts_with(content, PNG_SIGNATURE, JPEG_SIGNATURE, *TIFF_SIGNATURES)


def decode_utf8(content: Column) -> Column:
    """Decode the content as UTF-8, or return null if it is invalid."""
    return F.try_validate_utf8(content.cast("string"))


def file_format(content: Column) -> Column:
    """Classify the content as ``pdf``, ``png``, ``text`` or ``other``; return null for null content."""
    return (
        F.when(is_pdf(content), "pdf")
        .when(_starts_with(content, PNG_SIGNATURE), "png")
        .when(decode_utf8(content).isNotNull(), "text")
        .when(content.isNotNull(), "other")
    )
