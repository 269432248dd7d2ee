"""DuckDB SQL reference queries for the ``queries.streams`` jobs that have no batch equivalent."""

from docfacts.queries.documents_sql import CLASSIFIED_PAGES
from docfacts.queries.knowledge_sql import ARTICLE_CHUNKS, LIVE_FACTS
from docfacts.queries.loading_sql import LATEST_RESULTS

LATEST_FILINGS = f"""
    SELECT file_url, parse_id, finished_at, company_name, ticker, fiscal_year, fiscal_quarter,
           num_ai_risk_mentions, n_mentions AS stored_mentions
    FROM ({LATEST_RESULTS})
"""

REQUEST_LOAD = """
    SELECT time_bucket(INTERVAL 1 HOUR, received_at, 'UTC') AS hour_start, channel,
           count(*) AS n_requests, sum(size)::BIGINT AS n_documents, max(size)::INT AS largest_request
    FROM (SELECT DISTINCT *, coalesce(list_unique(document_urls), 0) AS size FROM ingest_requests)
    GROUP BY ALL
"""

STALLED_DOCUMENTS = f"""
    SELECT DISTINCT parse_id, request_id, file_url, finished_at AS classified_at
    FROM ({CLASSIFIED_PAGES}) AS waiting
    WHERE page_class = 'risk_factors' AND NOT EXISTS (
        FROM extraction_results AS answer
        WHERE answer.request_id = waiting.request_id AND answer.file_url = waiting.file_url
          AND epoch_us(answer.finished_at) - epoch_us(waiting.finished_at) BETWEEN 0 AND 3600000000
    )
"""

KNOWLEDGE_PAGES = f"""
    SELECT url, fetch_id, subject_name, birth_date, n_events, count(chunk_index) AS n_chunks
    FROM ({LIVE_FACTS}) LEFT JOIN ({ARTICLE_CHUNKS}) USING (fetch_id)
    GROUP BY ALL
"""
