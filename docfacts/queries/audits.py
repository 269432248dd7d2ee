"""Data quality checks for the stored tables, extraction results and ingestion pipeline."""

from pyspark.sql import DataFrame, SparkSession

from docfacts.operators import audits, evaluation, tracking
from docfacts.operators.outcomes import filter_succeeded
from docfacts.operators.pages import explode_pages
from docfacts.operators.records import parse_extraction_results
from docfacts.queries.common import read_rules, read_tables, read_text_documents
from docfacts.sources.inputs import read_input, read_repartitioned
from docfacts.sources.scratch import new_folder


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each filing row's reported mention count with the number of mentions it lists."""
    return audits.compare_mention_counts(
        read_repartitioned(spark, data_dir, "ai_risk_filings")
    )


def validate_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all constraint violations in the mentions table."""
    return audits.find_mention_violations(read_input(spark, data_dir, "ai_risks"))


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each document's mention count between the filings and mentions tables."""
    filings = read_repartitioned(spark, data_dir, "ai_risk_filings")
    return audits.reconcile_mention_counts(
        filings, read_input(spark, data_dir, "ai_risks")
    )


def flag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filing flags that are inconsistent with the stored mentions."""
    return audits.find_inconsistent_flags(*read_tables(spark, data_dir))


def citation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each extracted mention appears on the page it cites."""
    records = filter_succeeded(
        parse_extraction_results(
            read_repartitioned(spark, data_dir, "extraction_results")
        )
    )
    return evaluation.check_citations(records, read_text_documents(spark, data_dir))


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon classifier's precision and recall, with the document service as ground truth."""
    return evaluation.classifier_agreement(
        explode_pages(read_text_documents(spark, data_dir)),
        read_input(spark, data_dir, "classify_results"),
        read_rules(spark, data_dir),
    )


def ingestion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's documents by ingestion outcome."""
    return tracking.ingestion_funnel(
        read_input(spark, data_dir, "ingest_requests"),
        read_input(spark, data_dir, "classify_results"),
        read_repartitioned(spark, data_dir, "extraction_results"),
    )


def retry_failed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the URLs eligible for retry as a batch that ``ingest_urls`` accepts directly."""
    batch = tracking.documents_to_retry(
        read_input(spark, data_dir, "ingest_requests"),
        read_input(spark, data_dir, "classify_results"),
        read_input(spark, data_dir, "ai_risk_filings"),
    )
    folder = new_folder(spark, "retry")
    batch.write.parquet(folder)
    return spark.read.schema(batch.schema).parquet(folder)


def approx_ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate request-to-extraction latency percentiles per day and channel."""
    return tracking.latency_percentiles(
        read_input(spark, data_dir, "ingest_requests"),
        read_input(spark, data_dir, "extraction_results"),
    )
