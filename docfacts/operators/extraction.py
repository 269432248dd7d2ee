"""Extract filing records from documents with rules, or arbitrary records with a custom extractor."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docfacts.functions.binding import built_once, with_column_no_pushdown
from docfacts.functions.text import null_if_empty, sentences
from docfacts.operators.lexicons import Rules, select_class_pages
from docfacts.operators.plugins import Model, apply_model
from docfacts.schemas import FILING_SCHEMA, HEADER_FIELDS, RISK_PAGE_CLASS

EXTRACTOR_FAILED = "extractor_failed"

# Lexicons matched against each sentence of a risk page.
_SENTENCE_LEXICONS = ("ai", "risk", "category", "severity", "strategy", "investment")

# Matches a full line like "Acme Inc. (ACM); Form 10-Q; Filed 2025-05-02; FY2025 Q1", with one
# capture group per header field.
HEADER_LINE = (
    r"(?<![^\r\n])([^;\r\n]+) \(([^;()\r\n]+)\); Form ([^;\r\n]+); Filed ([^;\r\n]+);"
    r" FY([0-9]{4})(?: (Q[1-4]))?(?![^\r\n])"
)

# Maps a document's selected pages (dicts with page_number and page_text) to a record.
Extractor = Callable[[list[dict]], dict | None]


def extract_filings(
    documents: DataFrame, rules: Rules, context_pages: Sequence[int] = ()
) -> DataFrame:
    """Extract one filing record per document with risk pages, using only those pages.

    A mention is a sentence with both an ``ai`` and a ``risk`` term, labelled using the ``category``
    and ``severity`` lexicons. The header search also covers ``context_pages``. The result has
    ``file_url`` and the ``FILING_SCHEMA`` fields; upstream failures are passed through in ``reason``
    and ``detail``.
    """
    df = _with_header(documents, rules, context_pages)
    df = with_column_no_pushdown(df, "statements", _ai_statements(rules))
    df = with_column_no_pushdown(df, "ai_risk_mentions", _mentions(rules))
    records = df.withColumns(_header_fields() | _summary_columns(rules))
    return records.select("file_url", *FILING_SCHEMA.names, "reason", "detail")


def extract_headers(
    documents: DataFrame, rules: Rules, context_pages: Sequence[int]
) -> DataFrame:
    """Extract the header fields and header page number of each document with a risk page.

    ``recovered`` is true if a header line was found only on a context page.
    """
    df = _with_header(documents, rules, context_pages).filter(F.col("reason").isNull())
    is_on_risk_page = F.exists(
        "risk_pages", lambda page: page["page_text"].rlike(HEADER_LINE)
    )
    return df.withColumns(_header_fields()).select(
        "file_url",
        *HEADER_FIELDS,
        F.col("header.page_number").alias("header_page"),
        (F.col("header").isNotNull() & ~is_on_risk_page).alias("recovered"),
    )


def _with_header(
    documents: DataFrame, rules: Rules, context_pages: Sequence[int]
) -> DataFrame:
    """Add ``risk_pages`` and ``header``, and drop readable documents that have no risk page."""
    df = with_column_no_pushdown(
        rules.prepare(documents, F.col("pages.page_text")),
        "risk_pages",
        _risk_pages(rules),
    )
    df = df.filter(F.col("reason").isNotNull() | (F.size("risk_pages") > 0))
    return with_column_no_pushdown(df, "header", _first_header(tuple(context_pages)))


@built_once
def _risk_pages(rules: Rules) -> Column:
    return F.filter(
        "pages", lambda page: rules.in_classes(page["page_text"], RISK_PAGE_CLASS)
    )


@built_once
def _first_header(context_pages: tuple[int, ...]) -> Column:
    """Return ``(page_number, line)`` for the first header line in the context pages and ``risk_pages``."""
    candidate_pages = F.col("risk_pages")
    if context_pages:
        context = F.filter(
            "pages", lambda page: page["page_number"].isin(*context_pages)
        )
        candidate_pages = F.concat(context, candidate_pages)
    header_lines = F.transform(
        candidate_pages,
        lambda page: F.struct(
            page["page_number"].alias("page_number"),
            F.regexp_extract(page["page_text"], HEADER_LINE, 0).alias("line"),
        ),
    )
    return F.array_min(F.filter(header_lines, lambda header: header["line"] != ""))


@built_once
def _header_fields() -> dict[str, Column]:
    return {
        name: null_if_empty(F.regexp_extract("header.line", HEADER_LINE, group))
        for group, name in enumerate(HEADER_FIELDS, start=1)
    }


@built_once
def _ai_statements(rules: Rules) -> Column:
    """Return ``(page_number, sentence, found)`` for each sentence in ``risk_pages`` with an ``ai`` term."""

    def scan_page(page: Column) -> Column:
        return F.transform(
            sentences(page["page_text"]),
            lambda text: F.struct(
                page["page_number"].alias("page_number"),
                text.alias("sentence"),
                rules.scan(text, _SENTENCE_LEXICONS).alias("found"),
            ),
        )

    statements = F.flatten(F.transform("risk_pages", scan_page))
    return F.filter(
        statements, lambda statement: rules.has_term(statement["found"], "ai")
    )


@built_once
def _mentions(rules: Rules) -> Column:
    """Convert the ``statements`` that contain a ``risk`` term to mention structs."""
    return F.transform(
        F.filter(
            "statements", lambda statement: rules.has_term(statement["found"], "risk")
        ),
        lambda statement: F.struct(
            rules.label(statement["found"], "category").alias("risk_category"),
            statement["sentence"].alias("risk_description"),
            rules.label(statement["found"], "severity").alias("severity_indicator"),
            F.concat(F.lit("p. "), statement["page_number"].cast("string")).alias(
                "citation"
            ),
        ),
    )


@built_once
def _summary_columns(rules: Rules) -> dict[str, Column]:
    """Derive the mention count and flag columns from ``statements`` and ``ai_risk_mentions``."""

    def has_lexicon_match(lexicon: str) -> Column:
        return F.exists(
            "statements", lambda statement: rules.has_term(statement["found"], lexicon)
        )

    def has_category(category: str) -> Column:
        return F.exists(
            "ai_risk_mentions",
            lambda mention: mention["risk_category"].eqNullSafe(category),
        )

    mention_count = F.size("ai_risk_mentions")
    return {
        "ai_risk_mentioned": mention_count > 0,
        "num_ai_risk_mentions": mention_count,
        "ai_strategy_mentioned": has_lexicon_match("strategy"),
        "ai_investment_mentioned": has_lexicon_match("investment"),
        "ai_competition_mentioned": has_category("Competitive"),
        "regulatory_ai_risk": has_category("Regulatory"),
    }


def extract_custom(
    documents: DataFrame,
    rules: Rules,
    page_classes: Sequence[str],
    schema: StructType | str,
    extractor: Extractor,
) -> DataFrame:
    """Call ``extractor`` once per document with pages in ``page_classes``, passing only those pages.

    The result has ``file_url``, the fields of ``schema``, ``reason`` and ``detail``. If the extractor
    raises, only that document is marked as failed; if it returns ``None``, the document is dropped.
    """
    selected = select_class_pages(documents, rules, *page_classes)
    extracted = apply_model(selected, F.col("pages"), Model.of(extractor), schema)
    reason = F.coalesce("reason", F.when(F.col("error").isNotNull(), EXTRACTOR_FAILED))
    return extracted.filter(reason.isNotNull() | F.col("output").isNotNull()).select(
        "file_url",
        "output.*",
        reason.alias("reason"),
        F.coalesce("detail", "error").alias("detail"),
    )
