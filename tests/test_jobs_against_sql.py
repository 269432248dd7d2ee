"""Compare every job expressible in SQL with its DuckDB reference query over the same tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from docfacts.queries import (
    analyses,
    analyses_sql,
    audits,
    audits_sql,
    documents,
    documents_sql,
    knowledge,
    knowledge_sql,
    loading,
    loading_sql,
    records,
    records_sql,
    streams,
    streams_sql,
)
from tests.support import (
    assert_same_table,
    large_table_paths,
    run_duckdb,
    with_canonical_json,
)

REFERENCE_SQL = {
    documents.distinct_documents: documents_sql.DISTINCT_DOCUMENTS,
    documents.document_scan: documents_sql.DOCUMENT_SCAN,
    documents.source_file_names: documents_sql.SOURCE_FILE_NAMES,
    documents.quarantine_failures: documents_sql.QUARANTINE_FAILURES,
    documents.document_pages: documents_sql.DOCUMENT_PAGES,
    documents.classify_pages: documents_sql.CLASSIFY_PAGES,
    documents.select_class_pages: documents_sql.SELECT_CLASS_PAGES,
    documents.page_ranges: documents_sql.PAGE_RANGES,
    documents.skipped_documents: documents_sql.SKIPPED_DOCUMENTS,
    documents.restrict_pages: documents_sql.RESTRICT_PAGES,
    documents.extract_filings: documents_sql.EXTRACT_FILINGS,
    documents.extract_mentions: documents_sql.EXTRACT_MENTIONS,
    documents.extract_headers_with_cover: documents_sql.EXTRACT_HEADERS_WITH_COVER,
    documents.custom_schema_extraction: documents_sql.CUSTOM_SCHEMA_EXTRACTION,
    records.project_filings: records_sql.PROJECT_FILINGS,
    records.flatten_mentions: records_sql.FLATTEN_MENTIONS,
    records.conform_records: records_sql.CONFORM_RECORDS,
    loading.ingest_documents: loading_sql.INGEST_DOCUMENTS,
    loading.ingest_and_report: loading_sql.INGEST_AND_REPORT,
    loading.ingest_new_documents: loading_sql.INGEST_NEW_DOCUMENTS,
    loading.ingest_service_results: loading_sql.INGEST_SERVICE_RESULTS,
    loading.append_filings: loading_sql.APPEND_FILINGS,
    loading.append_mentions: loading_sql.APPEND_MENTIONS,
    loading.upsert_filings: loading_sql.UPSERT_FILINGS,
    loading.replay_safe_ingestion: loading_sql.REPLAY_SAFE_INGESTION,
    loading.create_tables: loading_sql.TABLE_COLUMNS,
    loading.table_scan: loading_sql.MENTION_TOTALS,
    loading.backfill_mentions: loading_sql.BACKFILL_MENTIONS,
    loading.compact_tables: loading_sql.COMPACT_TABLES,
    loading.outside_warehouse_load: loading_sql.RESULTS_RISK_MATRIX,
    analyses.risk_distribution: analyses_sql.RISK_DISTRIBUTION,
    analyses.operational_risks: analyses_sql.OPERATIONAL_RISKS,
    analyses.risk_evolution: analyses_sql.RISK_EVOLUTION,
    analyses.risk_timeline: analyses_sql.RISK_TIMELINE,
    analyses.risk_profiles: analyses_sql.RISK_PROFILES,
    analyses.company_summary: analyses_sql.COMPANY_SUMMARY,
    analyses.adhoc_sql: analyses_sql.FILINGS_WITH_SECURITY_RISK,
    analyses.export_json_records: analyses_sql.ALL_FILINGS,
    analyses.top_risks_per_company: analyses_sql.TOP_RISKS_PER_COMPANY,
    analyses.emerging_risks: analyses_sql.EMERGING_RISKS,
    analyses.category_trend: analyses_sql.CATEGORY_TREND,
    analyses.risk_statement_changes: analyses_sql.RISK_STATEMENT_CHANGES,
    analyses.shared_risk_language: analyses_sql.SHARED_RISK_LANGUAGE,
    analyses.severity_rollup: analyses_sql.SEVERITY_ROLLUP,
    analyses.company_risk_matrix: analyses_sql.COMPANY_RISK_MATRIX,
    analyses.latest_filing_per_company: analyses_sql.LATEST_FILING_PER_COMPANY,
    analyses.company_identity: analyses_sql.COMPANY_IDENTITY,
    audits.mention_counts: audits_sql.MENTION_COUNTS,
    audits.validate_mentions: audits_sql.VALIDATE_MENTIONS,
    audits.reconcile_tables: audits_sql.RECONCILE_TABLES,
    audits.flag_consistency: audits_sql.FLAG_CONSISTENCY,
    audits.citation_check: audits_sql.CITATION_CHECK,
    audits.classifier_agreement: audits_sql.CLASSIFIER_AGREEMENT,
    audits.ingestion_funnel: audits_sql.INGESTION_FUNNEL,
    audits.retry_failed_documents: audits_sql.RETRY_FAILED_DOCUMENTS,
    knowledge.web_select_pages: knowledge_sql.WEB_SELECT_PAGES,
    knowledge.web_html_to_text: knowledge_sql.WEB_HTML_TO_TEXT,
    knowledge.web_page_links: knowledge_sql.WEB_PAGE_LINKS,
    knowledge.web_extract_facts: knowledge_sql.WEB_EXTRACT_FACTS,
    knowledge.web_key_events: knowledge_sql.WEB_KEY_EVENTS,
    knowledge.crawl_page_type: knowledge_sql.CRAWL_PAGE_TYPE,
    knowledge.resolve_redirects: knowledge_sql.RESOLVE_REDIRECTS,
    knowledge.text_chunks: knowledge_sql.TEXT_CHUNKS,
    knowledge.knowledge_search: knowledge_sql.KNOWLEDGE_SEARCH,
    knowledge.filtered_knowledge_search: knowledge_sql.FILTERED_KNOWLEDGE_SEARCH,
    knowledge.keyword_search: knowledge_sql.KEYWORD_SEARCH,
    streams.stream_ingestion: loading_sql.INGEST_DOCUMENTS,
    streams.stream_file_arrivals: loading_sql.EXTRACTED_MENTION_ROWS,
    streams.stream_latest_filings: streams_sql.LATEST_FILINGS,
    streams.stream_risk_distribution: analyses_sql.RISK_DISTRIBUTION,
    streams.stream_request_load: streams_sql.REQUEST_LOAD,
    streams.stream_stalled_documents: streams_sql.STALLED_DOCUMENTS,
    streams.stream_knowledge_refresh: streams_sql.KNOWLEDGE_PAGES,
    documents.map_documents: documents_sql.WORD_COUNTS,
    records.normalize_payloads: records_sql.NORMALIZED_RECORDS,
    records.mentions_json: records_sql.MENTION_LISTS,
    analyses.json_records: analyses_sql.MENTION_RECORDS,
    knowledge.build_knowledge_base: knowledge_sql.CHUNKS_WITH_FACTS,
}

ORDERED_JOBS = {
    analyses.risk_distribution,
    analyses.operational_risks,
    analyses.risk_evolution,
    analyses.risk_timeline,
    analyses.risk_profiles,
    analyses.company_summary,
    loading.ingest_and_report,
}

# Columns that the reference SQL cannot reproduce; other tests cover them.
UNCHECKED_COLUMNS = {
    documents.map_documents: "error_message",
    knowledge.build_knowledge_base: "embedding",
}

# JSON string columns, compared by parsed value.
JSON_COLUMNS = {
    records.normalize_payloads: "record_json",
    records.mentions_json: "ai_risk_mentions",
    analyses.json_records: "record_json",
}


def run_both(spark, job, data_dir):
    return job(spark, data_dir).toArrow(), run_duckdb(REFERENCE_SQL[job], data_dir)


def assert_results_match(job, actual, expected):
    if job in UNCHECKED_COLUMNS:
        actual = actual.drop_columns(UNCHECKED_COLUMNS[job])
    if job in JSON_COLUMNS:
        actual, expected = (
            with_canonical_json(t, JSON_COLUMNS[job]) for t in (actual, expected)
        )
    assert_same_table(actual, expected, ordered=job in ORDERED_JOBS)


@pytest.fixture(scope="module", params=["sample", "odd_rows_on_large_table_paths"])
def runs(request, spark, data_root, odd_dir):
    """Return a completed future per selected job. Jobs run concurrently because a single job leaves cores idle."""
    is_sample = request.param == "sample"
    data_dir = f"{data_root}/sf0.01" if is_sample else odd_dir
    tests = [item for item in request.session.items if item.module is request.module]
    selected_jobs = {test.callspec.params["job"] for test in tests}
    with (
        nullcontext() if is_sample else large_table_paths(spark),
        ThreadPoolExecutor(4) as batch_pool,
        ThreadPoolExecutor(1) as stream_pool,
    ):
        pools = {
            job: stream_pool if job.__module__ == streams.__name__ else batch_pool
            for job in selected_jobs
        }
        return {
            job: pools[job].submit(run_both, spark, job, data_dir)
            for job in REFERENCE_SQL
            if job in pools
        }


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, job):
    actual, expected = runs[job].result()
    assert len(expected) > 0
    assert_results_match(job, actual, expected)
