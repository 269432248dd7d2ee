"""Custom extractor for key figures in ``Label: value`` lines of cover pages and financial statements."""

import re
from datetime import date
from decimal import Decimal

PAGE_CLASSES = ("cover_page", "financial_statements")

SCHEMA = (
    "period_end DATE, employees BIGINT, total_revenue DECIMAL(18,2), auditor STRING,"
    " unfit_fields INT"
)


def _parse_date(raw: str) -> date | None:
    try:
        return (
            date.fromisoformat(raw)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", raw)
            else None
        )
    except ValueError:
        return None


def _parse_decimal(raw: str, pattern: str, limit: int) -> Decimal | None:
    digits = raw.replace(",", "")
    is_valid = re.fullmatch(pattern, digits) and -limit < Decimal(digits) < limit
    return Decimal(digits) if is_valid else None


def _parse_count(raw: str) -> int | None:
    number = _parse_decimal(raw, "[0-9]+", 2**63)
    return None if number is None else int(number)


# Maps each field to its (label, parser). Parsers return None for invalid values.
_FIELD_PARSERS = {
    "period_end": ("Period end:", _parse_date),
    "employees": ("Employees:", _parse_count),
    "total_revenue": (
        "Total revenue:",
        lambda raw: _parse_decimal(raw, r"-?[0-9]+(\.[0-9]{1,2})?", 10**16),
    ),
    "auditor": ("Auditor:", lambda raw: raw or None),
}


def extract_key_figures(pages: list[dict]) -> dict:
    """Parse each field from the first line that starts with its label, and count invalid values."""
    text = "".join("\n" + page["page_text"] for page in pages)
    record = {}
    for name, (label, parser) in _FIELD_PARSERS.items():
        if match := re.search(rf"[\r\n]{re.escape(label)}([^\r\n]*)", text):
            record[name] = parser(match[1].strip(" "))
    return record | {"unfit_fields": sum(value is None for value in record.values())}
