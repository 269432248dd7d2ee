"""Tests for ingestion into the filings and mentions tables: quarantine, reruns and failure recovery."""

import json

import pytest

from docfacts.operators.audits import reconcile_mention_counts
from docfacts.operators.tracking import documents_to_retry
from docfacts.plans import ingestion
from docfacts.plans.database import FilingsDatabase
from docfacts.plans.quarantine import validate_requested_documents
from docfacts.presets.ai_risk import AI_RISK_RULES
from docfacts.sources.stores import FetcherStore, TableStore
from docfacts.sources.tables import Table
from tests.odd_tables import make_classification, make_request
from tests.support import bag, failing_once, make_df, make_input_df

EXTRACTOR = ingestion.RuleExtractor(AI_RISK_RULES)

CONTENTS = {
    "x/two.txt": b"Acme (ACM); Form 10-K; Filed 2026-01-02; FY2025\nAI risk. AI outages are a threat.",
    "x/zero.txt": b"We use AI. There is risk.",
    "x/calm.txt": b"Nothing to report.",
    "x/latin.txt": b"caf\xe9",
    "x/null.txt": None,
}
URLS = [*CONTENTS, "x/two.txt", "x/dead.txt", None]
FAILURES = [
    ("x/dead.txt", "not_found"),
    ("x/latin.txt", "not_utf8"),
    ("x/null.txt", "no_content"),
]


@pytest.fixture
def database(spark, tmp_path):
    return FilingsDatabase.create(spark, str(tmp_path))


@pytest.fixture
def store(spark):
    return TableStore(
        make_df(spark, "file_url STRING, content BINARY", CONTENTS.items())
    )


def get_database_state(database):
    reconciled_df = reconcile_mention_counts(
        database.filings.read(), database.mentions.read()
    )
    return bag(reconciled_df, "file_url", "filing_rows", "mention_rows", "table_status")


def test_reruns_append_rows_and_quarantine_failures_once(database, store):
    for run_count in (1, 2):
        ingestion.ingest_urls(database, URLS, store, EXTRACTOR)
        assert get_database_state(database) == [
            ("x/two.txt", run_count, 2 * run_count, "consistent"),
            ("x/zero.txt", run_count, 0, "consistent"),
        ]
        assert bag(database.quarantine.read(), "file_url", "reason") == FAILURES
    mentions_by_file = dict(
        bag(database.filings.read(), "source_file", "ai_risk_mentions")
    )
    assert mentions_by_file["zero.txt"] == "[]"
    assert json.loads(mentions_by_file["two.txt"])[0] == {
        "risk_category": None,
        "risk_description": "AI risk.",
        "severity_indicator": None,
        "citation": "p. 1",
    }


def test_incremental_ingestion_fetches_each_url_once(spark, database):
    fetch_count = spark.sparkContext.accumulator(0)

    def fetch(url):
        fetch_count.add(1)
        return b"AI risk"

    for urls, expected_count in [("aab", 2), ("abc", 3), ("abc", 3)]:
        batch_df = make_df(spark, "file_url STRING", urls)
        ingestion.ingest_new_urls(database, batch_df, FetcherStore(fetch), EXTRACTOR)
        assert fetch_count.value == expected_count
    assert get_database_state(database) == [(url, 1, 1, "consistent") for url in "abc"]


def test_write_error_fails_job_and_next_run_recovers(database, store):
    with failing_once("ai_risks"), pytest.raises(OSError):
        ingestion.ingest_urls(database, ["x/two.txt"], store, EXTRACTOR)
    assert get_database_state(database) == [("x/two.txt", 1, 0, "missing")]
    ingestion.ingest_urls(
        FilingsDatabase(database.spark, database.location), [], store, EXTRACTOR
    )
    assert get_database_state(database) == [("x/two.txt", 1, 2, "consistent")]


def test_returns_valid_documents_and_quarantines_invalid(spark, database, store):
    requests_df = make_input_df(
        spark,
        "ingest_requests",
        [make_request(1, URLS)] * 2 + [make_request(2, ["x/dead.txt"])],
    )
    valid_df = validate_requested_documents(requests_df, store, database.quarantine)
    assert bag(valid_df, "file_url") == [
        ("x/calm.txt",),
        ("x/two.txt",),
        ("x/zero.txt",),
    ]
    assert bag(database.quarantine.read(), "file_url", "reason") == bag(
        FAILURES + FAILURES[:1]
    )


def test_ingests_retry_batch(spark, database, store):
    retry_df = documents_to_retry(
        make_input_df(
            spark, "ingest_requests", [make_request(1, ["x/two.txt", "x/zero.txt"])]
        ),
        make_input_df(
            spark, "classify_results", [make_classification("c", "x/zero.txt", [])]
        ),
        database.filings.read(),
    )
    ingestion.ingest_urls(database, retry_df, store, EXTRACTOR)
    assert get_database_state(database) == [("x/two.txt", 1, 2, "consistent")]
