"""Streaming aggregations that each maintain a small summary table.

Neither uses a watermark, because late-arriving rows must never be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docfacts.functions.dates import utc_hour
from docfacts.operators.joins import prefilter_by_batch_keys
from docfacts.session import ROCKSDB_STATE_STORE_CONFIG, configured
from docfacts.sources.scratch import staged
from docfacts.sources.tables import Table, TableSpec
from docfacts.streaming.runner import start

REQUEST_LOAD = TableSpec(
    "request_load",
    "hour_start TIMESTAMP, channel STRING, n_requests BIGINT, n_documents BIGINT,"
    " largest_request INT",
    merge_key=("hour_start", "channel"),
)

RISK_DISTRIBUTION = TableSpec(
    "risk_distribution",
    "risk_category STRING, total_mentions BIGINT, companies_mentioning BIGINT",
)

# Per-batch mention counts by category and company, with a flag for the pair's first occurrence.
_CONTRIBUTIONS = TableSpec(
    "risk_contributions",
    "risk_category STRING, company_name STRING, mentions BIGINT, is_first BOOLEAN",
)


def track_request_load(
    requests: DataFrame, location: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``REQUEST_LOAD`` at ``location``: request and document counts per UTC hour and channel.

    The state store tracks every request ID, so duplicates are dropped and a late request still
    updates its hour. State is stored in RocksDB so that it can exceed available memory.
    """
    table = Table.create(requests.sparkSession, location, REQUEST_LOAD)
    document_count = F.coalesce(
        F.array_size(F.array_distinct(F.array_compact("document_urls"))), F.lit(0)
    )
    hourly_df = (
        requests.select(
            "request_id", "received_at", "channel", document_count.alias("size")
        )
        .dropDuplicates(["request_id"])
        .groupBy(utc_hour(F.col("received_at")).alias("hour_start"), "channel")
        .agg(
            F.count("*").alias("n_requests"),
            F.sum("size").alias("n_documents"),
            F.max("size").alias("largest_request"),
        )
    )

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        # Staging evaluates the batch exactly once, even on replay, which commits the state store.
        with staged(batch_df) as updates_df:
            table.merge(updates_df, updates_df, run_id)

    with configured(requests.sparkSession, ROCKSDB_STATE_STORE_CONFIG):
        return start(
            hourly_df, upsert_batch, [table], progress, every, output_mode="update"
        )


def track_risk_distribution(
    mentions: DataFrame, location: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``RISK_DISTRIBUTION`` at ``location``: mention and distinct company counts per category.

    Streaming does not support exact distinct counts, so the (category, company) pairs seen so far
    are stored in a table. Each batch adds its mentions and newly seen pairs to the summary.
    """
    summary = Table.create(mentions.sparkSession, location, RISK_DISTRIBUTION)
    contributions = Table.create(mentions.sparkSession, location, _CONTRIBUTIONS)
    key_cols = ["risk_category", "company_name"]

    def update_summary(batch_df: DataFrame, run_id: str) -> None:
        counts_df = batch_df.groupBy(*key_cols).agg(F.count("*").alias("mentions"))
        seen_df = prefilter_by_batch_keys(
            contributions.read().filter("is_first").select(*key_cols),
            batch_df,
            key_cols,
        )
        joined_df = counts_df.join(
            seen_df.withColumn("seen", F.lit(True)), key_cols, "left"
        )
        is_first = F.col("company_name").isNotNull() & F.col("seen").isNull()
        load = contributions.append(joined_df.withColumn("is_first", is_first), run_id)
        increments_df = contributions.read_load(load).select(
            "risk_category", "mentions", F.col("is_first").cast("long")
        )
        totals = (
            F.sum(name).alias(name)
            for name in ("total_mentions", "companies_mentioning")
        )
        summary.rewrite(
            summary.read().union(increments_df).groupBy("risk_category").agg(*totals),
            run_id,
        )

    categorized_df = mentions.filter(F.col("risk_category").isNotNull()).select(
        *key_cols
    )
    return start(categorized_df, update_summary, [contributions], progress, every)
