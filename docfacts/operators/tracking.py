"""Track the status and latency of requested documents in the document service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.functions import dates
from docfacts.operators.answers import ANSWER_ORDER, DOCUMENT_KEY, class_page_numbers
from docfacts.operators.batches import requested_documents
from docfacts.operators.joins import lookup_join
from docfacts.operators.records import NO_RESULT, UNPARSEABLE, parse_payloads
from docfacts.schemas import RISK_PAGE_CLASS

UNANSWERED = "unanswered"
FAILED = "failed"
SKIPPED = "skipped"
LOADED = "loaded"

# Possible final stages of a document, in pipeline order.
STAGES = (UNANSWERED, FAILED, SKIPPED, NO_RESULT, UNPARSEABLE, LOADED)


def classification_status(requests: DataFrame, classifications: DataFrame) -> DataFrame:
    """Return one row per requested document, with a ``reason`` if it is excluded from extraction.

    Uses the latest successful classification. For failed documents, ``detail`` is the latest error.
    """
    recency = F.struct(*ANSWER_ORDER)
    succeeded = F.col("error_message").isNull()
    has_pages = F.size(class_page_numbers(RISK_PAGE_CLASS)) > 0
    latest_classifications = classifications.groupBy(*DOCUMENT_KEY).agg(
        F.max_by(has_pages, F.when(succeeded, recency)).alias("has_pages"),
        F.max_by("error_message", recency).alias("last_error"),
    )
    is_unclassified = F.col("has_pages").isNull()
    reason = (
        F.when(is_unclassified & F.col("last_error").isNull(), UNANSWERED)
        .when(is_unclassified, FAILED)
        .when(~F.col("has_pages"), SKIPPED)
    )
    documents = requested_documents(requests)
    return documents.join(latest_classifications, DOCUMENT_KEY, "left").select(
        *documents.columns,
        reason.alias("reason"),
        F.when(is_unclassified, F.col("last_error")).alias("detail"),
    )


def ingestion_funnel(
    requests: DataFrame, classifications: DataFrame, extractions: DataFrame
) -> DataFrame:
    """Count each request's documents by final stage."""
    # Parse payloads before aggregating, so only each result's status is shuffled.
    extraction_statuses = (
        parse_payloads(extractions)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max_by(
                F.coalesce("reason", F.lit(LOADED)), F.struct(*ANSWER_ORDER)
            ).alias("verdict")
        )
    )
    stage = F.coalesce("reason", "verdict", F.lit(NO_RESULT)).alias("stage")
    documents = classification_status(requests, classifications).join(
        extraction_statuses, DOCUMENT_KEY, "left"
    )
    # Add a null-stage row per request, so requests without documents still appear in the output.
    request_stages = documents.select("request_id", "channel", stage).unionByName(
        requests.select("request_id", "channel"), allowMissingColumns=True
    )
    return request_stages.groupBy("request_id", "channel").agg(
        F.count("stage").alias("n_documents"),
        *(F.count_if(F.col("stage") == name).alias(f"n_{name}") for name in STAGES),
    )


def documents_to_retry(
    requests: DataFrame, classifications: DataFrame, filings: DataFrame
) -> DataFrame:
    """Return the requested URLs that were never classified successfully and have no filing row."""
    request_stats = (
        requested_documents(requests)
        .groupBy("file_url")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("received_at").alias("first_requested_at"),
        )
    )
    attempt_stats = (
        classifications.select("file_url", "error_message", *ANSWER_ORDER)
        .distinct()
        .groupBy("file_url")
        .agg(
            F.count("*").alias("n_failures"),
            F.max_by("error_message", F.struct(*ANSWER_ORDER)).alias("last_error"),
            F.bool_or(F.col("error_message").isNull()).alias("classified"),
        )
    )
    return (
        request_stats.join(attempt_stats, "file_url", "left")
        .filter(~F.coalesce("classified", F.lit(False)))
        .join(filings.select("file_url").distinct(), "file_url", "left_anti")
        .fillna(0, "n_failures")
        .drop("classified")
    )


def latency_percentiles(requests: DataFrame, extractions: DataFrame) -> DataFrame:
    """Summarize the seconds from request to each document's first extraction, by UTC day and channel.

    Percentiles are approximated with mergeable sketches and have a rank error of at most 0.01%.
    """
    first_extractions = extractions.groupBy(*DOCUMENT_KEY).agg(
        F.min("finished_at").alias("finished_at")
    )
    request_times = requests.select("request_id", "received_at", "channel").distinct()
    latency_micros = F.unix_micros("finished_at") - F.unix_micros("received_at")
    latency_seconds = latency_micros / dates.MICROS_PER_SECOND
    percentiles = (50, 90, 99)
    summary = (
        lookup_join(first_extractions, request_times, ["request_id"], "inner")
        .groupBy(dates.utc_date(F.col("received_at")).alias("request_day"), "channel")
        .agg(
            F.count("*").alias("n_documents"),
            F.percentile_approx(
                latency_seconds, [p / 100 for p in percentiles], 10_000
            ).alias("quantiles"),
            F.max(latency_seconds).alias("max_seconds"),
        )
    )
    percentile_cols = (
        F.col("quantiles")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    )
    return summary.select(
        "request_day", "channel", "n_documents", *percentile_cols, "max_seconds"
    )
