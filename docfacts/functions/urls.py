"""Extract URL components without decoding, trimming, case folding or validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docfacts.functions.text import null_if_empty

_ORIGIN = r"[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*+"


def file_name(url: Column) -> Column:
    """Return the text after the last slash, including query and fragment; empty for a trailing slash."""
    return F.substring_index(url, "/", -1)


def origin(url: Column) -> Column:
    """The scheme and host, like ``https://example.org``; null if the URL has none."""
    return null_if_empty(F.regexp_extract(url, rf"\A{_ORIGIN}", 0))


def path(url: Column) -> Column:
    """Return the path after the scheme and host, excluding the query and fragment."""
    return F.regexp_extract(url, rf"\A{_ORIGIN}([^?#]*)", 1)


def page_type(url: Column) -> Column:
    """Return the first path segment, or null if there is none."""
    return null_if_empty(F.regexp_extract(url, rf"\A{_ORIGIN}/([^/?#]*)", 1))


def resolve_same_site_link(site: Column, link: Column) -> Column:
    """Resolve a root-relative or absolute link on ``site`` to a URL without query or fragment; null otherwise."""
    stripped_link = F.substring_index(F.substring_index(link, "#", 1), "?", 1)
    is_root_relative = link.startswith("/") & ~link.startswith("//")
    is_same_site_absolute = link.startswith(F.concat(site, F.lit("/")))
    return F.when(is_root_relative, F.concat(site, stripped_link)).when(
        is_same_site_absolute, stripped_link
    )
