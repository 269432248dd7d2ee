"""Independent DuckDB reference queries for ``queries.audits``."""

from docfacts.queries.documents_sql import (
    CLASSIFIED_PAGES,
    CLASSIFY_PAGES,
    DISTINCT_DOCUMENTS,
    DOCUMENT_PAGES,
    PAGE_RANGES,
)
from docfacts.queries.records_sql import (
    CATEGORIES,
    FLATTEN_MENTIONS,
    LISTED_MENTIONS,
    NORMALIZED_RECORDS,
)

MENTION_COUNTS = f"""
    SELECT file_url, company_name, num_ai_risk_mentions AS reported_mentions,
           {LISTED_MENTIONS} AS listed_mentions,
           CASE sign(reported_mentions::BIGINT - listed_mentions)
                WHEN 0 THEN 'match' WHEN 1 THEN 'over' WHEN -1 THEN 'under'
                ELSE 'unknown' END AS count_status
    FROM ai_risk_filings
"""

VALIDATE_MENTIONS = f"""
    WITH declared(column_name, max_length, is_required) AS (
        VALUES ('company_name', 100, true), ('ticker', 10, true), ('fiscal_year', 4, true),
               ('fiscal_quarter', 10, false), ('source_file', 500, false),
               ('risk_category', 50, true), ('risk_description', 16777216, true),
               ('severity_indicator', 20, false), ('citation', 100, true)
    ),
    cells AS (
        FROM ai_risks UNPIVOT INCLUDE NULLS (
            cell FOR column_name IN (COLUMNS(* EXCLUDE (file_url, mention_index)))
        )
    )
    SELECT file_url, mention_index, column_name, violation, length(cell)::INT AS value_length
    FROM cells JOIN declared USING (column_name), unnest([
        if(is_required AND cell IS NULL, 'missing', NULL),
        if(length(cell) > max_length, 'too_long', NULL),
        if(column_name = 'risk_category' AND cell NOT IN {CATEGORIES}, 'unknown_category', NULL)
    ]) AS findings(violation)
    WHERE violation IS NOT NULL
"""

RECONCILE_TABLES = f"""
    WITH entries AS (
        SELECT file_url, true AS is_filing, {LISTED_MENTIONS} AS listed FROM ai_risk_filings
        UNION ALL
        SELECT file_url, false, NULL FROM ai_risks
    )
    SELECT file_url, count(*) FILTER (is_filing) AS filing_rows,
           count(*) FILTER (NOT is_filing) AS mention_rows,
           if(bool_or(is_filing AND listed IS NULL), NULL, sum(listed))::BIGINT AS listed_mentions,
           CASE WHEN filing_rows = 0 THEN 'orphan'
                WHEN listed_mentions IS NULL THEN 'unknown'
                WHEN mention_rows < listed_mentions THEN 'missing'
                WHEN mention_rows > listed_mentions THEN 'surplus'
                ELSE 'consistent' END AS table_status
    FROM entries
    GROUP BY file_url
"""

FLAG_CONSISTENCY = """
    WITH claims AS (
        FROM ai_risk_filings UNPIVOT (
            reported FOR flag_name IN (
                ai_risk_mentioned, regulatory_ai_risk, ai_competition_mentioned
            )
        )
    ),
    evidence AS (
        SELECT file_url, 'ai_risk_mentioned' AS flag_name, true AS supported FROM ai_risks
        UNION
        SELECT file_url, 'regulatory_ai_risk', true FROM ai_risks WHERE risk_category = 'Regulatory'
        UNION
        SELECT file_url, 'ai_competition_mentioned', true
        FROM ai_risks WHERE risk_category = 'Competitive'
    )
    SELECT file_url, flag_name, reported, count(*) AS filing_rows
    FROM claims LEFT JOIN evidence USING (file_url, flag_name)
    WHERE reported <> (supported IS TRUE)
    GROUP BY ALL
"""

CITATION_CHECK = rf"""
    WITH pages AS ({DOCUMENT_PAGES}),
    cited AS (
        SELECT *, try_cast(regexp_extract(citation, '[pP](\.|[aA][gG][eE]) *(\d+)', 2) AS INT)
                      AS cited_page
        FROM ({FLATTEN_MENTIONS})
    ),
    searched AS (
        SELECT parse_id, mention_index, file_url, cited_page, risk_description,
               count(page_number) AS n_pages,
               list(page_number) FILTER (contains(page_text, risk_description)) AS holding
        FROM cited LEFT JOIN pages USING (file_url)
        GROUP BY ALL
    )
    SELECT parse_id, mention_index, file_url, cited_page,
           CASE WHEN coalesce(risk_description, '') = '' THEN 'no_description'
                WHEN n_pages = 0 THEN 'no_source'
                WHEN list_contains(holding, cited_page) THEN 'confirmed'
                WHEN len(holding) > 0 THEN 'elsewhere'
                ELSE 'not_quoted' END AS verdict,
           CASE verdict WHEN 'confirmed' THEN cited_page
                        WHEN 'elsewhere' THEN list_min(holding) END AS found_page
    FROM searched
"""

CLASSIFIER_AGREEMENT = f"""
    WITH latest AS (
        SELECT DISTINCT ON (file_url) file_url, parse_id
        FROM classify_results
        WHERE error_message IS NULL
        ORDER BY file_url, finished_at DESC, parse_id DESC
    ),
    compared AS (
        SELECT file_url, page_number, parse_id FROM ({DOCUMENT_PAGES}) JOIN latest USING (file_url)
    ),
    by_rules AS (
        SELECT file_url, page_number, page_class, true AS ruled
        FROM compared JOIN ({CLASSIFY_PAGES}) USING (file_url, page_number)
    ),
    by_service AS (
        SELECT file_url, page_number, page_class, true AS served
        FROM compared JOIN ({CLASSIFIED_PAGES}) USING (file_url, page_number, parse_id)
    )
    SELECT page_class, count(*) FILTER (ruled AND served) AS both_pages,
           count(ruled) - both_pages AS rule_only_pages,
           count(served) - both_pages AS service_only_pages,
           (SELECT count(*) FROM compared) - count(file_url) AS neither_pages,
           both_pages / nullif(count(ruled), 0) AS rule_precision,
           both_pages / nullif(count(served), 0) AS rule_recall
    FROM page_class_specs
    LEFT JOIN (FROM by_rules FULL JOIN by_service USING (file_url, page_number, page_class))
        USING (page_class)
    GROUP BY page_class
"""

# Each requested document with its final ingestion stage and latest extraction.
DOCUMENT_STAGES = f"""
    WITH classified AS (
        SELECT DISTINCT ON (request_id, file_url)
               request_id, file_url, error_message IS NULL AS succeeded,
               parse_id IN (SELECT parse_id FROM ({PAGE_RANGES})) AS has_pages
        FROM classify_results
        ORDER BY request_id, file_url, succeeded DESC, finished_at DESC, parse_id DESC
    ),
    extracted AS (
        SELECT DISTINCT ON (request_id, file_url) request_id, file_url, parse_id, outcome
        FROM extraction_results JOIN ({NORMALIZED_RECORDS}) USING (parse_id, file_url)
        ORDER BY request_id, file_url, finished_at DESC, parse_id DESC
    )
    SELECT request_id, file_url, parse_id,
           CASE WHEN succeeded IS NULL THEN 'unanswered'
                WHEN NOT succeeded THEN 'failed'
                WHEN NOT has_pages THEN 'skipped'
                WHEN outcome IN ('object', 'list', 'empty') THEN 'loaded'
                ELSE coalesce(outcome, 'no_result') END AS stage
    FROM ({DISTINCT_DOCUMENTS})
    LEFT JOIN classified USING (request_id, file_url)
    LEFT JOIN extracted USING (request_id, file_url)
"""

INGESTION_FUNNEL = f"""
    SELECT request_id, channel, count(stage) AS n_documents,
           count(*) FILTER (stage = 'unanswered') AS n_unanswered,
           count(*) FILTER (stage = 'failed') AS n_failed,
           count(*) FILTER (stage = 'skipped') AS n_skipped,
           count(*) FILTER (stage = 'no_result') AS n_no_result,
           count(*) FILTER (stage = 'unparseable') AS n_unparseable,
           count(*) FILTER (stage = 'loaded') AS n_loaded
    FROM (SELECT DISTINCT request_id, channel FROM ingest_requests)
    LEFT JOIN ({DOCUMENT_STAGES}) USING (request_id)
    GROUP BY ALL
"""

RETRY_FAILED_DOCUMENTS = f"""
    SELECT file_url, count(DISTINCT requested.request_id) AS n_requests,
           min(received_at) AS first_requested_at, count(DISTINCT parse_id) AS n_failures,
           first(error_message ORDER BY finished_at DESC, parse_id DESC) AS last_error
    FROM ({DISTINCT_DOCUMENTS}) AS requested LEFT JOIN classify_results USING (file_url)
    WHERE file_url NOT IN (SELECT file_url FROM classify_results WHERE error_message IS NULL)
      AND file_url NOT IN (SELECT file_url FROM ai_risk_filings)
    GROUP BY file_url
"""

# The sorted latencies whose percentiles ``approx_ingestion_latency`` estimates.
DAILY_LATENCIES = """
    SELECT timezone('UTC', received_at)::DATE AS request_day, channel,
           list(latency ORDER BY latency) AS latencies
    FROM (
        SELECT received_at, channel,
               (epoch_us(min(finished_at)) - epoch_us(received_at)) / 1e6 AS latency
        FROM extraction_results JOIN ingest_requests USING (request_id)
        GROUP BY request_id, file_url, received_at, channel
    )
    GROUP BY ALL
"""
