"""Reports on the filings and mentions tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.operators import analyses, companies, sketches, trends
from docfacts.operators.rewording import match_rewordings
from docfacts.plans import reporting
from docfacts.plans.parallel import run_concurrently
from docfacts.queries.common import read_tables
from docfacts.schemas import FILING_ROW_SCHEMA
from docfacts.sources.inputs import read_input
from docfacts.sources.json_records import (
    read_json_records,
    record_json,
    write_json_records,
)
from docfacts.sources.scratch import new_folder

# Example ad hoc query: filings with a mention in a given category, by filing type and year. Filing rows
# are pre-aggregated and salted before the join to avoid skew when one file was loaded many times.
FILINGS_NAMING_CATEGORY = """
    WITH loads AS (
        SELECT FILE_URL, FILING_TYPE, FISCAL_YEAR, COMPANY_NAME,
               pmod(hash(FILING_TYPE, FISCAL_YEAR, COMPANY_NAME), 1024) AS salt,
               count(*) AS n_rows, max(NUM_AI_RISK_MENTIONS) AS reported
        FROM AI_RISK_FILINGS
        GROUP BY ALL
    ),
    naming AS (
        SELECT * FROM (SELECT DISTINCT file_url, salt FROM loads)
        JOIN (SELECT DISTINCT file_url FROM ai_risks WHERE risk_category = :category) USING (file_url)
    )
    SELECT filing_type, fiscal_year, sum(n_rows) AS filings,
           count(DISTINCT company_name) AS companies, max(reported) AS max_reported
    FROM loads LEFT SEMI JOIN naming USING (file_url, salt)
    GROUP BY ALL
"""


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and distinct companies per risk category."""
    return analyses.risk_distribution(read_input(spark, data_dir, "ai_risks"))


def operational_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest operational risk description for each company."""
    return analyses.operational_risks(read_input(spark, data_dir, "ai_risks"))


def risk_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mentions for fiscal year 2025, ordered by company and quarter."""
    return analyses.risk_evolution(read_input(spark, data_dir, "ai_risks"))


def risk_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings and mentions per fiscal period."""
    return analyses.risk_timeline(read_input(spark, data_dir, "ai_risk_filings"))


def risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per company and risk category."""
    return analyses.risk_profiles(read_input(spark, data_dir, "ai_risks"))


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filing counts, flag counts and average mentions per company, highest average first."""
    return analyses.company_summary(read_input(spark, data_dir, "ai_risk_filings"))


def run_named_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return JSON records for every named analysis, plus an unknown name that falls back to the default."""
    tables = read_tables(spark, data_dir)

    def run_analysis(name: str) -> DataFrame:
        records = reporting.analysis_records(name, *tables)
        return records.select(F.lit(name).alias("query_choice"), "*")

    tasks = (
        partial(run_analysis, name) for name in [*reporting.ANALYSES, "no-such-query"]
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *tasks))


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize filings with a security risk by filing type and year, using the SQL entry point."""
    tables = read_tables(spark, data_dir)
    return reporting.run_sql(FILINGS_NAMING_CATEGORY, *tables, {"category": "Security"})


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored mention as a JSON object for message-based consumers."""
    mentions = read_input(spark, data_dir, "ai_risks")
    json_col = record_json(mentions.columns).alias("record_json")
    return mentions.select("file_url", "mention_index", json_col)


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the filings table to a folder of JSON records and read it back."""
    folder = new_folder(spark, "export")
    write_json_records(read_input(spark, data_dir, "ai_risk_filings"), folder)
    return read_json_records(spark, folder, FILING_ROW_SCHEMA)


def top_risks_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's three longest risk descriptions across all categories."""
    return analyses.longest_descriptions(read_input(spark, data_dir, "ai_risks"), k=3)


def emerging_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that each company first mentions in fiscal year 2025."""
    return trends.emerging_risks(read_input(spark, data_dir, "ai_risks"), year=2025)


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of mentions per fiscal year and its year-over-year growth."""
    return trends.category_trend(read_input(spark, data_dir, "ai_risks"))


def risk_statement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the risk statements that each company added, kept and dropped year over year."""
    return trends.statement_changes(read_input(spark, data_dir, "ai_risks"))


def shared_risk_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate statements used by at least three companies."""
    return trends.shared_statements(
        read_input(spark, data_dir, "ai_risks"), min_companies=3
    )


def severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mentions by fiscal year, category and severity."""
    return trends.severity_rollup(read_input(spark, data_dir, "ai_risks"))


def reworded_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 2025 descriptions that are near-duplicates of the same company's 2024 descriptions."""
    return match_rewordings(
        read_input(spark, data_dir, "ai_risks"), "2025", "2024", threshold=0.7
    )


def approx_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies and descriptions per category from persisted yearly sketches."""
    folder = new_folder(spark, "summaries")
    summaries = sketches.summarize_mentions(read_input(spark, data_dir, "ai_risks"))
    summaries.write.parquet(folder)
    return sketches.estimate_distribution(
        spark.read.schema(summaries.schema).parquet(folder)
    )


def company_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mention counts to one row per company and one column per risk category."""
    return companies.risk_matrix(*read_tables(spark, data_dir))


def latest_filing_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filing for each company."""
    return companies.latest_filings(read_input(spark, data_dir, "ai_risk_filings"))


def company_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company's spelling variants and former names to one canonical name."""
    return companies.resolve_identities(read_input(spark, data_dir, "ai_risk_filings"))
