"""Individual steps that transform the document service's raw extraction results into table rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.operators import records
from docfacts.operators.outcomes import filter_succeeded
from docfacts.plans.quarantine import QUARANTINE, append_if_absent
from docfacts.queries.common import FILING_COLUMNS
from docfacts.schemas import FILING_SCHEMA, MENTION_SCHEMA
from docfacts.sources.inputs import read_repartitioned
from docfacts.sources.scratch import checkpoint, new_folder
from docfacts.sources.tables import Table


def _read_filing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_succeeded(
        records.parse_extraction_results(
            read_repartitioned(spark, data_dir, "extraction_results")
        )
    )


def normalize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's JSON record and payload shape, quarantining unparseable payloads."""
    results_df = read_repartitioned(spark, data_dir, "extraction_results")
    normalized_df = checkpoint(
        records.normalize_payloads(results_df).dropDuplicates(["parse_id"])
    )
    quarantine = Table.create(spark, new_folder(spark, "database"), QUARANTINE)
    append_if_absent(
        quarantine, normalized_df.filter(F.col("reason") == records.UNPARSEABLE)
    )
    return normalized_df.select(
        "parse_id", "file_url", "outcome", "n_items", "n_fields", "record_json"
    )


def project_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed filing columns of each successfully parsed result."""
    return records.filing_rows(_read_filing_records(spark, data_dir)).select(
        "parse_id", *FILING_COLUMNS
    )


def flatten_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each parsed result into one row per mention, with the filing's company and period."""
    return records.mention_rows(
        _read_filing_records(spark, data_dir), "parse_id"
    ).select(
        "parse_id",
        "mention_index",
        "file_url",
        "source_file",
        "company_name",
        "ticker",
        "fiscal_year",
        "fiscal_quarter",
        *MENTION_SCHEMA.names,
    )


def mentions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each parsed result's mentions to the JSON string stored in its filing row."""
    return records.serialize_mentions(_read_filing_records(spark, data_dir)).select(
        "parse_id", "file_url", "ai_risk_mentions", "listed_mentions", "null_values"
    )


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply schema defaults to each parsed result and report its validation errors."""
    fields_with_defaults = [
        f.name for f in FILING_SCHEMA if "default_value" in f.metadata
    ]
    return records.conform_records(_read_filing_records(spark, data_dir)).select(
        "parse_id",
        "file_url",
        *fields_with_defaults,
        "missing_fields",
        "bad_mentions",
        "is_valid",
    )
