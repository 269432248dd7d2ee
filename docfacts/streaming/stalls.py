"""Detect documents with risk pages that are not extracted within the timeout after classification.

A stream-stream outer join would need a watermark and so drop late rows. Matching uses only event time
(``finished_at``), never arrival time, so pending extractions and extraction times are stored in tables.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docfacts.functions.dates import epoch_period_index
from docfacts.operators.answers import (
    DOCUMENT_KEY,
    class_page_numbers,
    filter_successful,
)
from docfacts.operators.joins import prefilter_by_batch_keys
from docfacts.plans.parallel import run_concurrently
from docfacts.schemas import RISK_PAGE_CLASS
from docfacts.sources.tables import Table, TableSpec
from docfacts.streaming.runner import start

STALL_TIMEOUT = timedelta(hours=1)

PENDING_EXTRACTIONS = TableSpec(
    "extraction_waits",
    "parse_id STRING, request_id BIGINT, file_url STRING, classified_at TIMESTAMP",
    merge_key=("parse_id",),
)

# Each document's first and last extraction per time bucket of length STALL_TIMEOUT. A timeout window
# spans the end of one bucket and the start of the next, so other extractions cannot affect the result.
_EXTRACTION_TIMES = TableSpec(
    "extraction_times", "request_id BIGINT, file_url STRING, answered_at TIMESTAMP"
)


class StallMonitor:
    """Tracks classifications with a pending extraction in a persistent table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.waits = Table.create(spark, location, PENDING_EXTRACTIONS)
        self._answers = Table.create(spark, location, _EXTRACTION_TIMES)

    def stalled(self, as_of: datetime | None = None) -> DataFrame:
        """Return pending extractions that timed out by ``as_of``. If omitted, assume input ended and return all."""
        pending_df = self.waits.read()
        return (
            pending_df
            if as_of is None
            else pending_df.filter(F.col("classified_at") < as_of - STALL_TIMEOUT)
        )

    def watch(
        self,
        classifications: DataFrame,
        extractions: DataFrame,
        progress: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Consume both streams, adding and resolving pending extractions in each micro-batch."""
        classified_df = (
            filter_successful(classifications)
            .filter(F.size(class_page_numbers(RISK_PAGE_CLASS)) > 0)
            .select(
                "parse_id", *DOCUMENT_KEY, F.col("finished_at").alias("classified_at")
            )
        )
        responses_df = extractions.select(
            *DOCUMENT_KEY, F.col("finished_at").alias("answered_at")
        )
        events_df = classified_df.unionByName(responses_df, allowMissingColumns=True)
        return start(
            events_df, self._update, [self.waits, self._answers], progress, every
        )

    def _update(self, events_df: DataFrame, run_id: str) -> None:
        new_responses_df = _first_and_last_responses(
            events_df.filter(F.col("answered_at").isNotNull())
        )
        classified_df = events_df.filter(F.col("answered_at").isNull()).drop(
            "answered_at"
        )
        responses_df = prefilter_by_batch_keys(
            self._answers.read(), events_df, DOCUMENT_KEY
        ).union(new_responses_df)
        pending_df = prefilter_by_batch_keys(self.waits.read(), events_df, DOCUMENT_KEY)
        unmatched_df = _join_within_timeout(
            classified_df.distinct(),
            _first_and_last_responses(responses_df),
            "left_anti",
        )
        resolved_df = _join_within_timeout(pending_df, new_responses_df, "left_semi")
        run_concurrently(
            self.spark,
            lambda: self.waits.merge(
                unmatched_df, unmatched_df.union(resolved_df), run_id
            ),
            lambda: self._answers.append(new_responses_df, run_id),
        )


def _time_bucket(timestamp_col: str) -> Column:
    return epoch_period_index(F.col(timestamp_col), int(STALL_TIMEOUT.total_seconds()))


def _first_and_last_responses(responses_df: DataFrame) -> DataFrame:
    """Return the first and last response per document and time bucket."""
    time_bounds = F.array_distinct(F.array(F.min("answered_at"), F.max("answered_at")))
    return (
        responses_df.groupBy(*DOCUMENT_KEY, _time_bucket("answered_at"))
        .agg(time_bounds.alias("ends"))
        .select(*DOCUMENT_KEY, F.explode("ends").alias("answered_at"))
    )


def _join_within_timeout(
    pending_df: DataFrame, responses_df: DataFrame, how: str
) -> DataFrame:
    """Equi-join on document key and time bucket, so each pending row is compared with at most four responses."""
    bucket = _time_bucket("answered_at")
    candidates_df = responses_df.select(
        *(F.col(name).alias(f"answered_{name}") for name in DOCUMENT_KEY),
        "answered_at",
        F.explode(F.array(bucket - 1, bucket)).alias("period"),
    )
    classified_at = F.col("classified_at")
    return pending_df.join(
        candidates_df,
        [
            *(F.col(name) == F.col(f"answered_{name}") for name in DOCUMENT_KEY),
            _time_bucket("classified_at") == F.col("period"),
            F.col("answered_at").between(classified_at, classified_at + STALL_TIMEOUT),
        ],
        how,
    ).select("parse_id", *DOCUMENT_KEY, "classified_at")
