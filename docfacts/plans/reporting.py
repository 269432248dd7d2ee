"""Entry points for running named analyses and ad hoc SQL queries."""

import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.operators import analyses
from docfacts.operators.ranking import with_row_numbers
from docfacts.plans.database import FILINGS, MENTIONS
from docfacts.sources.json_records import record_json

# Maps each analysis name to its function and source table.
ANALYSES = {
    "risk-distribution": (analyses.risk_distribution, MENTIONS.name),
    "operational-risks": (analyses.operational_risks, MENTIONS.name),
    "risk-evolution": (analyses.risk_evolution, MENTIONS.name),
    "risk-timeline": (analyses.risk_timeline, FILINGS.name),
    "risk-profiles": (analyses.risk_profiles, MENTIONS.name),
    "company-summary": (analyses.company_summary, FILINGS.name),
}
DEFAULT_ANALYSIS = "risk-distribution"


def resolve_analysis(name: str) -> str:
    """Return ``name`` if it is a known analysis; otherwise warn and fall back to the default."""
    if name in ANALYSES:
        return name
    warnings.warn(
        f"unknown analysis {name!r}; running {DEFAULT_ANALYSIS}", stacklevel=3
    )
    return DEFAULT_ANALYSIS


def run_analysis(name: str, filings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Run the named analysis and return its sorted result."""
    analysis_fn, table_name = ANALYSES[resolve_analysis(name)]
    return analysis_fn(filings if table_name == FILINGS.name else mentions)


def analysis_records(name: str, filings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the analysis result as JSON records, with ``row_position`` recording the sort order."""
    analysis_name = resolve_analysis(name)
    result = run_analysis(analysis_name, filings, mentions)
    records = result.select(
        F.lit(analysis_name).alias("analysis"),
        F.col(result.columns[0]).alias("first_column"),
        record_json(result.columns).alias("record_json"),
    )
    return with_row_numbers(records, "row_position")


def run_sql(
    statement: str,
    filings: DataFrame,
    mentions: DataFrame,
    parameters: Mapping | None = None,
) -> DataFrame:
    """Run a Spark SQL query over ``ai_risk_filings`` and ``ai_risks``. Errors propagate to the caller.

    Both names are CTEs scoped to the query, so the session's views are unaffected.
    ``parameters`` are bound to ``:name`` markers, never interpolated into the SQL text.
    """
    query = statement.rstrip("; \t\r\n").replace("{", "{{").replace("}", "}}")
    scoped_query = f"WITH {FILINGS.name} AS (TABLE {{filings}}), {MENTIONS.name} AS (TABLE {{mentions}}) ({query}\n)"
    return filings.sparkSession.sql(
        scoped_query, args=dict(parameters or {}), filings=filings, mentions=mentions
    )
