"""Input readers and database helpers shared by the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from docfacts.operators.joins import with_row_counts
from docfacts.operators.lexicons import Rules
from docfacts.operators.pages import parse_documents
from docfacts.plans.database import FilingsDatabase
from docfacts.schemas import FILING_SCALAR_FIELDS
from docfacts.sources.inputs import read_input, read_repartitioned
from docfacts.sources.scratch import new_folder
from docfacts.sources.stores import TableStore

# Output columns for a filing row: source columns first, excluding the JSON array column.
FILING_COLUMNS = ["file_url", "source_file", *FILING_SCALAR_FIELDS]


def read_rules(spark: SparkSession, data_dir: str) -> Rules:
    """Read the user-supplied page classes and lexicons."""
    return Rules.from_tables(
        read_input(spark, data_dir, "page_class_specs"),
        read_input(spark, data_dir, "lexicon_terms"),
    )


def read_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Return a document store backed by the ``filing_files`` table."""
    return TableStore(read_repartitioned(spark, data_dir, "filing_files"))


def read_text_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored file as a text document."""
    return parse_documents(read_repartitioned(spark, data_dir, "filing_files"))


def read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the filings and mentions tables written by previous runs."""
    return read_input(spark, data_dir, "ai_risk_filings"), read_input(
        spark, data_dir, "ai_risks"
    )


def create_empty_database(spark: SparkSession) -> FilingsDatabase:
    """Create an empty database in a new folder."""
    return FilingsDatabase.create(spark, new_folder(spark, "database"))


def create_seeded_database(spark: SparkSession, data_dir: str) -> FilingsDatabase:
    """Create a database seeded with the rows of the input tables."""
    database = create_empty_database(spark)
    database.import_rows(*read_tables(spark, data_dir))
    return database


def with_stored_mentions(filings: DataFrame, database: FilingsDatabase) -> DataFrame:
    """Add ``stored_mentions``, the row count for each URL in the mentions table."""
    return with_row_counts(
        filings, database.mentions.read(), "file_url", "stored_mentions"
    )


def read_stored_filings(database: FilingsDatabase) -> DataFrame:
    """Read all filing rows from the database with their stored mention counts."""
    return with_stored_mentions(
        database.filings.read().select(*FILING_COLUMNS), database
    )
