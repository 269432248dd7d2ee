"""Streaming tests with manually defined micro-batches and mid-batch failures."""

import itertools
import os
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException

from docfacts.plans.database import VERSIONED_FILINGS, FilingsDatabase
from docfacts.plans.ingestion import RuleExtractor
from docfacts.plans.knowledge_base import KnowledgeBase
from docfacts.presets.ai_risk import AI_RISK_RULES
from docfacts.session import ROCKSDB_STATE_STORE_CONFIG
from docfacts.sources import tables
from docfacts.sources.inputs import INPUT_SCHEMAS
from docfacts.sources.stores import TableStore, watch_folder
from docfacts.sources.tables import Table
from docfacts.streaming import loaders, summaries
from docfacts.streaming.runner import read_inbox
from docfacts.streaming.stalls import StallMonitor
from tests.odd_tables import (
    SITE,
    make_article_html,
    make_classification,
    make_extraction,
    fetch,
    make_request,
)
from tests.support import timestamp_at, bag, failing_once, make_df, make_input_df

RULE_EXTRACTOR = RuleExtractor(AI_RISK_RULES)


class FileStreamSource:
    """A file stream source for one input table, where each write becomes one micro-batch."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.name = name
        self.folder = folder / name
        self.numbers = itertools.count()
        self.folder.mkdir()

    def deliver(self, *rows):
        if rows:
            batch_df = make_input_df(self.spark, self.name, rows).coalesce(1)
            batch_df.write.parquet(f"{self.folder}/{next(self.numbers)}")
        return read_inbox(
            self.spark, str(self.folder), INPUT_SCHEMAS[self.name], files_per_batch=1
        )


def crash_and_resume(table_name, start_query):
    """Inject a write failure on the given table, then restart the query and run it to completion."""
    with failing_once(table_name), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "tables")


@pytest.mark.parametrize("crash_at", ["ai_risks", "quarantine"])
def test_each_requested_url_is_loaded_once(
    spark, tmp_path, location, progress, crash_at
):
    database = FilingsDatabase.create(spark, location)
    source = FileStreamSource(spark, tmp_path, "ingest_requests")
    store = TableStore(
        make_df(
            spark,
            "file_url STRING, content BINARY",
            [(url, b"AI risk") for url in "ab"],
        )
    )
    source.deliver(make_request(1, ["a", "dead"]))
    stream_df = source.deliver(
        make_request(2, ["a", "b", "dead"]), make_request(3, None)
    )
    crash_and_resume(
        crash_at,
        lambda: loaders.serve_requests(
            stream_df, database, store, RULE_EXTRACTOR, progress
        ),
    )
    for table in (database.filings, database.mentions):
        assert bag(table.read(), "file_url") == [("a",), ("b",)]
    assert bag(database.quarantine.read(), "file_url", "reason") == [
        ("dead", "not_found")
    ]


def test_ingests_landing_folder_files_exactly_once(spark, tmp_path, location, progress):
    database = FilingsDatabase.create(spark, location)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def start_query():
        return loaders.ingest_arrivals(
            watch_folder(spark, str(landing_dir)), database, RULE_EXTRACTOR, progress
        )

    (landing_dir / "a.txt").write_text("AI risk")
    crash_and_resume("ai_risks", start_query)
    (landing_dir / "b.txt").write_text("AI risk. AI threat.")
    for _ in range(2):
        start_query().awaitTermination()
        assert bag(database.filings.read(), "source_file") == [("a.txt",), ("b.txt",)]
        assert bag(database.mentions.read(), "source_file") == [
            ("a.txt",),
            ("b.txt",),
            ("b.txt",),
        ]


def test_watched_folder_ingests_old_files_and_quarantines_hidden_and_empty_files(
    spark, tmp_path, location, progress
):
    database = FilingsDatabase.create(spark, location)
    landing_dir = tmp_path / "landing zone"
    (landing_dir / ".sub").mkdir(parents=True)
    for names in (
        ["new.txt"],
        ["old.txt", "_x.txt", ".sub/y.txt", "empty.txt", "_SUCCESS"],
        [],
    ):
        for name in names:
            (landing_dir / name).write_text("" if name == "empty.txt" else "AI risk")
        if "old.txt" in names:
            os.utime(landing_dir / "old.txt", (1e9, 1e9))
        loaders.ingest_arrivals(
            watch_folder(spark, str(landing_dir)), database, RULE_EXTRACTOR, progress
        ).awaitTermination()
    assert bag(database.filings.read(), "source_file") == [("new.txt",), ("old.txt",)]
    reasons = [
        (".sub/y.txt", "hidden_name"),
        ("_x.txt", "hidden_name"),
        ("empty.txt", "empty_file"),
    ]
    assert bag(database.quarantine.read(), "file_url", "reason") == [
        (f"file:{landing_dir}/{n}", r) for n, r in reasons
    ]


def test_inbox_reads_late_arriving_file_with_old_mtime(
    spark, tmp_path, location, progress
):
    database = FilingsDatabase.create(spark, location)
    source = FileStreamSource(spark, tmp_path, "filing_files")
    for url in ("new", "old"):
        stream_df = source.deliver((url, timestamp_at(0), None, b"AI risk"))
        for path in source.folder.rglob("*") if url == "old" else []:
            os.utime(path, (1e9, 1e9))
        loaders.ingest_arrivals(
            stream_df, database, RULE_EXTRACTOR, progress
        ).awaitTermination()
    assert bag(database.filings.read(), "file_url") == [("new",), ("old",)]


def test_stream_compacts_tables_and_recovers_from_compaction_failure(
    spark, tmp_path, location, progress, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_FRAGMENTS", 1)
    database = FilingsDatabase.create(spark, location)
    source = FileStreamSource(spark, tmp_path, "filing_files")

    def start_query():
        return loaders.ingest_arrivals(
            source.deliver(), database, RULE_EXTRACTOR, progress
        )

    for url in "ab":
        source.deliver((url, timestamp_at(0), None, b"AI risk"))
    with patch.object(database.quarantine, "compact", side_effect=OSError):
        with pytest.raises(StreamingQueryException):
            start_query().awaitTermination()
    start_query().awaitTermination()
    assert [len(table.loads()) for table in database.tables] == [1, 1, 1]
    for table in (database.filings, database.mentions):
        assert bag(table.read(), "file_url") == [("a",), ("b",)]


def test_late_arriving_older_result_does_not_overwrite_latest(
    spark, tmp_path, location, progress
):
    database = FilingsDatabase.create(spark, location, VERSIONED_FILINGS)
    source = FileStreamSource(spark, tmp_path, "extraction_results")

    def start_query():
        return loaders.keep_latest_filings(source.deliver(), database, progress)

    source.deliver(
        make_extraction("a1", "a", 3, minute=1), make_extraction("b2", "b", 1, minute=2)
    )
    start_query().awaitTermination()
    source.deliver(
        make_extraction("a2", "a", 1, minute=2), make_extraction("b1", "b", 3, minute=1)
    )
    source.deliver(
        make_extraction("a3", "a", "{cut", minute=3),
        make_extraction("b2", "b", 1, minute=2),
    )
    crash_and_resume("ai_risks", start_query)
    for table in (database.filings, database.mentions):
        assert bag(table.read(), "company_name") == [("a2",), ("b2",)]
    assert bag(database.quarantine.read(), "parse_id") == [("a3",)]


@pytest.mark.parametrize("crash_at", ["chunks", "versions"])
def test_updated_and_deleted_pages_leave_no_stale_rows(
    spark, tmp_path, location, progress, crash_at
):
    knowledge_base = KnowledgeBase(spark, location)
    source = FileStreamSource(spark, tmp_path, "crawled_pages")

    def start_query():
        return loaders.refresh_knowledge(source.deliver(), knowledge_base, progress)

    source.deliver(
        *(
            fetch(i, f"/{i}", 1, html=make_article_html("Old", n_words=300))
            for i in (1, 2)
        )
    )
    start_query().awaitTermination()
    source.deliver(
        fetch(3, "/1", 5, html=make_article_html("New")), fetch(4, "/2", 5, 404)
    )
    source.deliver(
        fetch(5, "/1", 9, 503), fetch(6, "/2", 3, html=make_article_html("Late"))
    )
    crash_and_resume(crash_at, start_query)
    assert bag(knowledge_base.facts.read(), "fetch_id", "subject_name") == [(3, "New")]
    assert bag(knowledge_base.events.read(), "event_text") == [("Later",), ("met New",)]
    assert bag(knowledge_base.chunks.read(), "url", "chunk_text") == [
        (f"{SITE}/1", "word word word")
    ]


def test_replayed_batch_is_not_double_counted(spark, tmp_path, location, progress):
    source = FileStreamSource(spark, tmp_path, "ai_risks")
    for companies, expected in [(["A", "A", None], (3, 1)), (["A", "B", None], (6, 2))]:
        source.deliver(
            *({"risk_category": "", "company_name": name} for name in companies), {}
        )
        crash_and_resume(
            "risk_distribution",
            lambda: summaries.track_risk_distribution(
                source.deliver(), location, progress
            ),
        )
        assert bag(Table(spark, location, "risk_distribution").read()) == [
            ("", *expected)
        ]


def test_late_request_updates_hourly_aggregate(spark, tmp_path, location, progress):
    source = FileStreamSource(spark, tmp_path, "ingest_requests")
    minutes_per_year = 365 * 24 * 60

    def start_query():
        return summaries.track_request_load(source.deliver(), location, progress)

    source.deliver(
        make_request(1, ["a", "a", None], 10), make_request(2, None, minutes_per_year)
    )
    start_query().awaitTermination()
    source.deliver(
        make_request(1, ["a", "a", None], 10), make_request(3, ["a", "b"], 59)
    )
    crash_and_resume("request_load", start_query)
    assert bag(Table(spark, location, "request_load").read()) == [
        (timestamp_at(0), "http", 2, 3, 2),
        (timestamp_at(minutes_per_year), "http", 1, 0, 0),
    ]


def test_request_load_uses_rocksdb_state_store_in_unconfigured_session(
    spark, tmp_path, location, progress
):
    session = spark.newSession()
    for key in ROCKSDB_STATE_STORE_CONFIG:
        session.conf.unset(key)
    source = FileStreamSource(session, tmp_path, "ingest_requests")
    for request_id in (2, 3):
        stream_df = source.deliver(
            make_request(1, ["a"], 10), make_request(request_id, ["a", "b"], 20)
        )
        summaries.track_request_load(stream_df, location, progress).awaitTermination()
    assert bag(Table(session, location, "request_load").read()) == [
        (timestamp_at(0), "http", 3, 5, 2)
    ]
    state_file_suffixes = {path.suffix for path in Path(progress, "state").rglob("*")}
    assert ".changelog" in state_file_suffixes and ".delta" not in state_file_suffixes
    assert not ROCKSDB_STATE_STORE_CONFIG.keys() & session.conf.getAll.keys()


def test_small_request_state_keeps_manifest_disk_usage_low(
    spark, tmp_path, location, progress
):
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    manifest_glob = "StateStoreId*/*/MANIFEST-*"
    existing_manifests = set(local_dir.glob(manifest_glob))
    stream_df = FileStreamSource(spark, tmp_path, "ingest_requests").deliver(
        make_request(1, ["a"], 10)
    )
    query = summaries.track_request_load(
        stream_df, location, progress, every="1 second"
    )
    try:
        query.processAllAvailable()
        disk_usage = [
            path.stat().st_blocks * 512
            for path in set(local_dir.glob(manifest_glob)) - existing_manifests
        ]
    finally:
        query.stop()
    assert disk_usage and max(disk_usage) < 2**20


def test_stall_monitor_handles_out_of_order_events(spark, tmp_path, location, progress):
    monitor = StallMonitor(spark, location)
    classifications, extractions = (
        FileStreamSource(spark, tmp_path, f"{n}_results")
        for n in ("classify", "extraction")
    )

    def start_query():
        return monitor.watch(classifications.deliver(), extractions.deliver(), progress)

    def get_stalled_urls(**kwargs):
        return [url for (url,) in bag(monitor.stalled(**kwargs), "file_url")]

    extraction_minutes = {
        "at_once": 30,
        "on_time": 90,
        "too_late": 90.001,
        "too_soon": 29.999,
    }
    classifications.deliver(
        *(make_classification(url, url, [1], 30) for url in extraction_minutes)
    )
    extractions.deliver(
        *(
            make_extraction(f"e{minute}", "answer_first", 0, minute)
            for minute in (1, 31, 100)
        )
    )
    start_query().awaitTermination()
    assert get_stalled_urls(as_of=timestamp_at(90)) == []
    assert get_stalled_urls(as_of=timestamp_at(91)) == list(extraction_minutes)

    classifications.deliver(
        *(
            make_classification(url, url, [1], 30)
            for url in ("answer_first", "too_late")
        )
    )
    extractions.deliver(
        *(
            make_extraction(url, url, None, minute)
            for url, minute in extraction_minutes.items()
        )
    )
    crash_and_resume("extraction_waits", start_query)
    assert get_stalled_urls() == ["too_late", "too_soon"]
