"""Jobs that create, load and maintain the tables. Each returns a result read back from them."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.operators.analyses import risk_distribution
from docfacts.operators.audits import profile_mentions
from docfacts.operators.batches import requested_urls
from docfacts.operators.companies import risk_matrix
from docfacts.operators.joins import lookup_join, with_row_counts
from docfacts.operators.records import with_listed_mentions
from docfacts.plans import maintenance, publishing, results
from docfacts.plans.database import MENTIONS, FilingsDatabase
from docfacts.plans.ingestion import RuleExtractor, ingest_new_urls, ingest_urls
from docfacts.plans.quarantine import QUARANTINE
from docfacts.queries.common import (
    FILING_COLUMNS,
    create_seeded_database,
    create_empty_database,
    read_rules,
    read_store,
    read_stored_filings,
    with_stored_mentions,
)
from docfacts.sources.inputs import read_input, read_repartitioned
from docfacts.sources.pdf import PageReader, read_simple_pdf
from docfacts.sources.scratch import new_folder
from docfacts.sources.tables import TableWrite, Table
from docfacts.sources.warehouse import configured_warehouse

_SUMMARY_COLUMNS = [
    "file_url",
    "company_name",
    "ticker",
    "fiscal_year",
    "fiscal_quarter",
    "num_ai_risk_mentions",
]


def _ingest_requested(
    database: FilingsDatabase, data_dir: str, pdf_reader: PageReader | None = None
) -> TableWrite:
    spark = database.spark
    urls_df = requested_urls(read_input(spark, data_dir, "ingest_requests"))
    extractor = RuleExtractor(read_rules(spark, data_dir), pdf_reader)
    return ingest_urls(database, urls_df, read_store(spark, data_dir), extractor)


def _read_filings_with_counts(database: FilingsDatabase) -> DataFrame:
    return with_listed_mentions(database.filings.read()).select(
        *FILING_COLUMNS, "listed_mentions"
    )


def ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all requested text filings into new tables and return one row per stored filing."""
    database = create_empty_database(spark)
    _ingest_requested(database, data_dir)
    return read_stored_filings(database)


def ingest_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all requested text and PDF filings into new tables and return one row per filing."""
    database = create_empty_database(spark)
    _ingest_requested(database, data_dir, read_simple_pdf)
    return read_stored_filings(database)


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build new tables from the raw requests and files and return the risk distribution."""
    database = create_empty_database(spark)
    _ingest_requested(database, data_dir, read_simple_pdf)
    return risk_distribution(database.mentions.read())


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requested filings and return the risk distribution with new mention counts."""
    database = create_seeded_database(spark, data_dir)
    new_mentions_df = database.mentions_of(_ingest_requested(database, data_dir))
    distribution_df = risk_distribution(database.mentions.read())
    report_df = with_row_counts(
        distribution_df, new_mentions_df, "risk_category", "new_mentions"
    )
    return report_df.orderBy(F.desc("total_mentions"), "risk_category")


def ingest_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the document store and return one row per newly added filing."""
    database = create_seeded_database(spark, data_dir)
    load = ingest_new_urls(
        database,
        read_input(spark, data_dir, "filing_files"),
        read_store(spark, data_dir),
        RuleExtractor(read_rules(spark, data_dir)),
    )
    return with_stored_mentions(
        database.filings.read_load(load).select(*_SUMMARY_COLUMNS), database
    )


def ingest_service_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the document service's responses into new tables and return one row per filing."""
    database = create_empty_database(spark)
    results.ingest_answers(
        database,
        read_input(spark, data_dir, "ingest_requests"),
        read_input(spark, data_dir, "classify_results"),
        read_input(spark, data_dir, "extraction_results"),
    )
    return _read_filings_with_counts(database)


def append_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all extraction results to the existing filings and return the filings table."""
    database = create_empty_database(spark)
    database.filings.append(read_input(spark, data_dir, "ai_risk_filings"))
    results.append_results(
        database, read_repartitioned(spark, data_dir, "extraction_results")
    )
    return _read_filings_with_counts(database)


def append_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all extraction results to the existing mentions and return the mentions table."""
    database = create_empty_database(spark)
    database.mentions.append(read_input(spark, data_dir, "ai_risks"))
    results.append_results(
        database, read_repartitioned(spark, data_dir, "extraction_results")
    )
    return database.mentions.read()


def upsert_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extraction results and return all filings, labeled kept, replaced or inserted."""
    database = create_seeded_database(spark, data_dir)
    before_df = database.filings.read()
    load = results.upsert_results(
        database, read_repartitioned(spark, data_dir, "extraction_results")
    )
    upserted_df = database.filings.read_load(load).select("file_url")
    upserted_df = with_row_counts(upserted_df, before_df, "file_url", "rows_before")
    rows_before = F.col("rows_before")
    action = (
        F.when(rows_before > 0, "replaced")
        .when(rows_before == 0, "inserted")
        .otherwise("kept")
    )
    after_df = lookup_join(database.filings.read(), upserted_df, ["file_url"])
    return with_stored_mentions(
        after_df.select(*_SUMMARY_COLUMNS, action.alias("merge_action")), database
    )


class _CrashingDatabase(FilingsDatabase):
    """Simulates a crash after a load writes its filings but before it writes their mentions."""

    def write_mentions(self, load: TableWrite) -> None:
        raise InterruptedError(f"stopped after {load.path}")


def replay_safe_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise idempotent recovery: interrupt a load between its writes, restart it, then replay it."""
    extractions_df = read_repartitioned(spark, data_dir, "extraction_results")
    database = create_empty_database(spark)
    with suppress(InterruptedError):
        results.load_first_results(
            _CrashingDatabase(spark, database.location), extractions_df
        )
    for _ in ("restart", "replay"):
        results.load_first_results(database, extractions_df)
    filings_df = _read_filings_with_counts(database).select(
        "file_url",
        "company_name",
        "fiscal_year",
        "num_ai_risk_mentions",
        "listed_mentions",
    )
    return with_stored_mentions(filings_df, database)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun table creation on a seeded database and return both tables' schemas and row counts."""
    database = FilingsDatabase.create(
        spark, create_seeded_database(spark, data_dir).location
    )
    return maintenance.describe_table(database.filings).union(
        maintenance.describe_table(database.mentions)
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mentions table, reopen it by location and name, and return its control totals."""
    location = new_folder(spark, "database")
    Table.create(spark, location, MENTIONS).append(
        read_input(spark, data_dir, "ai_risks")
    )
    return profile_mentions(Table(spark, location, "ai_risks").read())


def backfill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mentions table from the filings' mention arrays and return the inserted rows."""
    database = create_seeded_database(spark, data_dir)
    return database.mentions.read_load(maintenance.backfill_mentions(database))


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates and return the row counts before and after, per table and year."""
    database = create_seeded_database(spark, data_dir)
    old_filings_df = database.filings.read()
    old_mentions_df = database.mentions.read()
    maintenance.deduplicate_tables(database)
    return maintenance.compare_row_counts(old_filings_df, database.filings).union(
        maintenance.compare_row_counts(old_mentions_df, database.mentions)
    )


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, upsert, compact and republish both tables; return control totals of the Parquet output."""
    database = create_seeded_database(spark, data_dir)
    location = new_folder(spark, "published")
    publishing.publish(database, location)
    results.upsert_results(
        database, read_repartitioned(spark, data_dir, "extraction_results")
    )
    maintenance.deduplicate_tables(database)
    publishing.publish(database, location)
    table_names = database.filings.name, database.mentions.name
    return publishing.control_totals(
        *(spark.read.parquet(f"{location}/{name}") for name in table_names)
    )


def outside_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extraction results into a JDBC warehouse and return its company risk matrix."""
    warehouse = configured_warehouse(spark)
    quarantine = Table.create(spark, new_folder(spark, "database"), QUARANTINE)
    results.load_warehouse(
        warehouse, read_repartitioned(spark, data_dir, "extraction_results"), quarantine
    )
    table_dfs = (
        warehouse.read(spark, name, key) for name, key in results.WAREHOUSE_KEYS.items()
    )
    return risk_matrix(*table_dfs)
