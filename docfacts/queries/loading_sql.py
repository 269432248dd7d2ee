"""Independent DuckDB SQL reference queries for ``queries.loading``."""

from docfacts.queries.analyses_sql import COMPANY_RISK_MATRIX
from docfacts.queries.audits_sql import DOCUMENT_STAGES
from docfacts.queries.documents_sql import (
    DISTINCT_DOCUMENTS,
    EXTRACT_FILINGS,
    EXTRACT_MENTIONS,
)
from docfacts.queries.records_sql import (
    FLATTEN_MENTIONS,
    LISTED_MENTIONS,
    PROJECT_FILINGS,
    explode_mentions_sql,
)

_MENTION_COLUMNS = """
    company_name, ticker, fiscal_year, fiscal_quarter, source_file, risk_category, risk_description,
    severity_indicator, citation, file_url, mention_index
"""

_SUMMARY_COLUMNS = (
    "file_url, company_name, ticker, fiscal_year, fiscal_quarter, num_ai_risk_mentions"
)

_EXTRACTED_FILING_ROWS = f"""
    SELECT file_url, string_split(file_url, '/')[-1] AS source_file, * EXCLUDE (file_url),
           num_ai_risk_mentions::BIGINT AS stored_mentions
    FROM ({EXTRACT_FILINGS})
"""

# Expected rows of the mentions table after ingesting every file in the document store.
EXTRACTED_MENTION_ROWS = f"""
    SELECT {_MENTION_COLUMNS}
    FROM ({EXTRACT_MENTIONS}) JOIN ({_EXTRACTED_FILING_ROWS}) USING (file_url)
"""

INGEST_DOCUMENTS = f"""
    SELECT * FROM ({_EXTRACTED_FILING_ROWS}) SEMI JOIN ({DISTINCT_DOCUMENTS}) USING (file_url)
"""

INGEST_AND_REPORT = f"""
    SELECT risk_category, count(*) AS total_mentions,
           count(DISTINCT company_name) AS companies_mentioning,
           count(*) FILTER (is_new) AS new_mentions
    FROM (
        SELECT risk_category, company_name, false AS is_new FROM ai_risks
        UNION ALL
        SELECT risk_category, company_name, true
        FROM ({EXTRACTED_MENTION_ROWS}) SEMI JOIN ({DISTINCT_DOCUMENTS}) USING (file_url)
    )
    WHERE risk_category IS NOT NULL
    GROUP BY risk_category
    ORDER BY total_mentions DESC, risk_category
"""

INGEST_NEW_DOCUMENTS = f"""
    SELECT {_SUMMARY_COLUMNS}, stored_mentions
    FROM ({_EXTRACTED_FILING_ROWS})
    ANTI JOIN ai_risk_filings USING (file_url)
    ANTI JOIN ai_risks USING (file_url)
"""

# Each successfully parsed extraction result with its completion timestamp and mention count.
COUNTED_RESULTS = f"""
    SELECT * EXCLUDE (n), coalesce(n, 0) AS n_mentions
    FROM ({PROJECT_FILINGS})
    JOIN (SELECT DISTINCT parse_id, finished_at FROM extraction_results) USING (parse_id)
    LEFT JOIN (SELECT parse_id, count(*) AS n FROM ({FLATTEN_MENTIONS}) GROUP BY 1) USING (parse_id)
"""

LATEST_RESULTS = f"""
    SELECT DISTINCT ON (file_url) * FROM ({COUNTED_RESULTS})
    ORDER BY file_url, finished_at DESC, parse_id DESC
"""

_LISTED_RESULTS = f"""
    SELECT * EXCLUDE (parse_id, finished_at, n_mentions), n_mentions::INT AS listed_mentions
    FROM ({COUNTED_RESULTS})
"""

INGEST_SERVICE_RESULTS = f"""
    {_LISTED_RESULTS}
    WHERE parse_id IN (SELECT parse_id FROM ({DOCUMENT_STAGES}) WHERE stage = 'loaded')
"""

APPEND_FILINGS = f"""
    {_LISTED_RESULTS}
    UNION ALL BY NAME
    SELECT * EXCLUDE (ai_risk_mentions), {LISTED_MENTIONS} AS listed_mentions FROM ai_risk_filings
"""

APPEND_MENTIONS = f"""
    SELECT * FROM ai_risks UNION ALL SELECT {_MENTION_COLUMNS} FROM ({FLATTEN_MENTIONS})
"""

UPSERT_FILINGS = f"""
    WITH latest AS ({LATEST_RESULTS})
    SELECT {_SUMMARY_COLUMNS},
           if(file_url IN (SELECT file_url FROM ai_risk_filings), 'replaced', 'inserted')
               AS merge_action,
           n_mentions AS stored_mentions
    FROM latest
    UNION ALL
    SELECT {_SUMMARY_COLUMNS}, 'kept', coalesce(n, 0)
    FROM ai_risk_filings
    ANTI JOIN latest USING (file_url)
    LEFT JOIN (SELECT file_url, count(*) AS n FROM ai_risks GROUP BY 1) USING (file_url)
"""

REPLAY_SAFE_INGESTION = f"""
    SELECT DISTINCT ON (file_url)
           file_url, company_name, fiscal_year, num_ai_risk_mentions,
           n_mentions::INT AS listed_mentions, n_mentions AS stored_mentions
    FROM ({COUNTED_RESULTS})
    ORDER BY file_url, finished_at, parse_id
"""

TABLE_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
           CASE column_type WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int'
                            ELSE 'string' END AS data_type,
           (SELECT count(*) FROM {table}) AS row_count
    FROM (DESCRIBE {table})
    """ for table in ("ai_risk_filings", "ai_risks"))

MENTION_TOTALS = """
    SELECT fiscal_year, count(*) AS n_rows, count(DISTINCT file_url) AS n_files,
           count(*) - count(risk_description) AS null_descriptions,
           sum(length(coalesce(risk_description, '')))::BIGINT AS description_chars
    FROM ai_risks
    GROUP BY fiscal_year
"""

_LISTED_MENTION_ROWS = explode_mentions_sql(
    "ai_risk_filings",
    "company_name, ticker, fiscal_year, fiscal_quarter, source_file, file_url, mention_index",
)

BACKFILL_MENTIONS = f"""
    SELECT DISTINCT {_MENTION_COLUMNS}
    FROM ({_LISTED_MENTION_ROWS}) ANTI JOIN ai_risks USING (file_url, mention_index)
"""

COMPACT_TABLES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, fiscal_year, count(*) AS rows_before,
           count(DISTINCT whole_row) AS rows_after, count(DISTINCT file_url) AS n_files
    FROM {table} AS whole_row
    GROUP BY fiscal_year
    """ for table in ("ai_risk_filings", "ai_risks"))

RESULTS_RISK_MATRIX = f"""
    WITH ai_risk_filings AS ({PROJECT_FILINGS}), ai_risks AS ({FLATTEN_MENTIONS})
    SELECT * FROM ({COMPANY_RISK_MATRIX})
"""
