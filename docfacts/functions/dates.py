"""Parse dates and years from free text, and bucket timestamps in UTC.

These functions never raise on invalid input and ignore the session time zone and date parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docfacts.functions.binding import let

MONTHS = (
    "January February March April May June July August September October November December"
).split()

_YEAR = "(?<year>(?!0000)[0-9]{4})"
_MONTH_NAME = f"(?<month>{'|'.join(MONTHS)})"

# Supported date formats.
ISO = f"{_YEAR}-(?<month>[0-9]{{2}})-(?<day>[0-9]{{2}})"
US_NUMERIC = f"(?<month>[0-9]{{2}})/(?<day>[0-9]{{2}})/{_YEAR}"
MONTH_FIRST = f"{_MONTH_NAME} (?<day>[0-9]{{1,2}}), {_YEAR}"
DAY_FIRST = f"(?<day>[0-9]{{1,2}}) {_MONTH_NAME} {_YEAR}"

MICROS_PER_SECOND = 1_000_000


def parse_date(text: Column, *formats: str, allow_suffix: bool = False) -> Column:
    """Parse a date using the first matching format; return null if none matches or the date is invalid.

    With ``allow_suffix``, trailing text after the date is ignored.
    """
    suffix_pattern = "(?![0-9]).*" if allow_suffix else r"\z"

    def to_iso(value: Column, fmt: str) -> Column:
        pattern = rf"(?s)\A{fmt}{suffix_pattern}"
        year, month, day = (
            F.regexp_replace(value, pattern, f"${{{part}}}")
            for part in ("year", "month", "day")
        )
        if _MONTH_NAME in fmt:
            month = F.find_in_set(month, F.lit(",".join(MONTHS))).cast("string")
        return F.when(value.rlike(pattern), F.concat_ws("-", year, month, day))

    iso = let(text, lambda value: F.coalesce(*(to_iso(value, fmt) for fmt in formats)))
    return iso.try_cast("date")


def year_number(label: Column) -> Column:
    """Parse a year label of exactly four ASCII digits as an integer; return null otherwise."""
    return F.when(label.rlike(r"\A[0-9]{4}\z"), label.try_cast("int"))


def format_year_label(year: Column) -> Column:
    """Format a year as a zero-padded four-digit string. Inverse of ``year_number``."""
    return F.lpad(year.cast("string"), 4, "0")


def epoch_period_index(instant: Column, seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    micros = F.unix_micros(instant)
    period_micros = F.lit(seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_date(instant: Column) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(epoch_period_index(instant, 86_400).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    return F.timestamp_seconds(epoch_period_index(instant, 3_600) * 3_600)
