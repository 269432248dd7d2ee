"""Streaming jobs, run by replaying full input tables in micro-batches with mid-stream restarts.

Each returns the final state of the tables that its stream maintains.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docfacts.operators.joins import with_row_counts
from docfacts.plans.database import VERSIONED_FILINGS, FilingsDatabase
from docfacts.plans.ingestion import RuleExtractor
from docfacts.plans.knowledge_base import KnowledgeBase
from docfacts.queries.common import (
    create_empty_database,
    read_rules,
    read_store,
    read_stored_filings,
    with_stored_mentions,
)
from docfacts.sources.inputs import read_input, read_repartitioned
from docfacts.sources.scratch import new_folder
from docfacts.sources.tables import Table
from docfacts.streaming import loaders, summaries
from docfacts.streaming.replay import replay
from docfacts.streaming.stalls import StallMonitor


def stream_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the request queue and return one row per stored filing."""
    database = create_empty_database(spark)
    job = partial(
        loaders.serve_requests,
        database=database,
        store=read_store(spark, data_dir),
        extract=RuleExtractor(read_rules(spark, data_dir)),
    )
    replay(job, read_input(spark, data_dir, "ingest_requests"))
    return read_stored_filings(database)


def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving files over two scheduled runs and return the mentions table."""
    database = create_empty_database(spark)
    extractor = RuleExtractor(read_rules(spark, data_dir))
    job = partial(loaders.ingest_arrivals, database=database, extract=extractor)
    replay(job, read_repartitioned(spark, data_dir, "filing_files"))
    return database.mentions.read()


def stream_latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extraction results and return the latest filing for each document."""
    database = FilingsDatabase.create(
        spark, new_folder(spark, "database"), VERSIONED_FILINGS
    )
    job = partial(loaders.keep_latest_filings, database=database)
    replay(job, read_repartitioned(spark, data_dir, "extraction_results"))
    filings_df = database.filings.read().select(
        "file_url",
        "parse_id",
        "finished_at",
        "company_name",
        "ticker",
        "fiscal_year",
        "fiscal_quarter",
        "num_ai_risk_mentions",
    )
    return with_stored_mentions(filings_df, database)


def stream_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the appended mentions and return the incrementally updated category distribution."""
    location = new_folder(spark, "monitoring")
    job = partial(summaries.track_risk_distribution, location=location)
    replay(job, read_input(spark, data_dir, "ai_risks"))
    return Table(spark, location, summaries.RISK_DISTRIBUTION.name).read()


def stream_request_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request queue and return the request volume per hour and channel."""
    location = new_folder(spark, "monitoring")
    job = partial(summaries.track_request_load, location=location)
    replay(job, read_input(spark, data_dir, "ingest_requests"))
    return Table(spark, location, summaries.REQUEST_LOAD.name).read()


def stream_stalled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream classifications and extractions and return documents not extracted within an hour."""
    monitor = StallMonitor(spark, new_folder(spark, "monitoring"))
    replay(
        monitor.watch,
        read_input(spark, data_dir, "classify_results"),
        read_input(spark, data_dir, "extraction_results"),
    )
    return monitor.stalled()


def stream_knowledge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crawl into the knowledge base and return its pages with event and chunk counts."""
    knowledge_base = KnowledgeBase(spark, new_folder(spark, "knowledge"))
    job = partial(loaders.refresh_knowledge, knowledge=knowledge_base)
    replay(job, read_input(spark, data_dir, "crawled_pages"))
    pages_df = knowledge_base.facts.read().select(
        "url", "fetch_id", "subject_name", "birth_date"
    )
    pages_df = with_row_counts(
        pages_df, knowledge_base.events.read(), "url", "n_events"
    )
    return with_row_counts(pages_df, knowledge_base.chunks.read(), "url", "n_chunks")
