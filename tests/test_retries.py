"""Tests for retries using stub plugins that simulate failures. No external service is called."""

from collections import Counter
from urllib.error import HTTPError

from pyspark.sql import functions as F

from docfacts.operators import plugins
from docfacts.operators.plugins import Model
from docfacts.operators.retries import Retries, ServiceError
from docfacts.plans.calls import run_page_prompts
from docfacts.plans.database import FilingsDatabase
from docfacts.plans.ingestion import RuleExtractor, ingest_new_urls
from docfacts.presets.ai_risk import AI_RISK_RULES
from docfacts.sources.stores import FetcherStore
from docfacts.sources.tables import Table
from tests.support import bag, make_df, tuples

NO_WAIT_RETRIES = Retries(first_wait=0)


def test_transient_failure_is_retried_and_skipped_document_is_not_refetched(
    spark, tmp_path
):
    attempts_by_url = Counter()
    call_count = spark.sparkContext.accumulator(0)

    def fetch(url):
        call_count.add(1)
        attempts_by_url[url] += 1
        if url == "flaky" and attempts_by_url[url] <= 2:
            raise HTTPError(url, 429, "slow down", None, None)
        return b"AI risk" if url == "flaky" else b"nothing of interest"

    database = FilingsDatabase.create(spark, str(tmp_path))
    urls_df = make_df(spark, "file_url STRING", zip(["flaky", "dull"]))
    for _ in range(2):
        ingest_new_urls(
            database,
            urls_df,
            FetcherStore(fetch, retries=NO_WAIT_RETRIES),
            RuleExtractor(AI_RISK_RULES),
        )
    assert tuples(database.filings.read(), "file_url") == [("flaky",)]
    assert tuples(database.skipped.read(), "file_url") == [("dull",)]
    assert database.quarantine.read().isEmpty() and call_count.value == 4


def test_records_attempt_count_and_outcome_for_each_prompt(spark, tmp_path):
    statuses_by_url = {
        "late": [503, None, 200],
        "refused": [429, 403, 200],
        "down": [500, 500, None, 200],
    }

    def respond(url):
        if (status := statuses_by_url[url].pop(0)) != 200:
            raise ServiceError(status) if status else TimeoutError()
        return "fine"

    pages_df = make_df(
        spark, "file_url STRING, page_number INT", [(url, 1) for url in statuses_by_url]
    )
    assert bag(
        run_page_prompts(
            pages_df,
            F.col("file_url"),
            Model.of(respond, NO_WAIT_RETRIES),
            str(tmp_path),
        )
    ) == [
        ("down", 1, 3, "exhausted", None, None),
        ("late", 1, 3, "answered", 200, "fine"),
        ("refused", 1, 2, "rejected", 403, None),
    ]
    quarantine_df = Table(spark, str(tmp_path), "quarantine").read()
    assert bag(quarantine_df, "file_url", "reason") == [
        ("down", "exhausted"),
        ("refused", "rejected"),
    ]


def test_retries_entire_batch_with_exponential_backoff(monkeypatch):
    delays, batches = [], []
    monkeypatch.setattr(plugins.time, "sleep", delays.append)

    def predictor(batch):
        batches.append(batch)
        raise ConnectionError()

    results = plugins._predict(
        predictor, ["a", "b"], Retries(attempts=4, first_wait=0.5)
    )
    assert delays == [0.5, 1, 2] and batches == [["a", "b"]] * 4
    assert [result[2:4] for result in results] == [(4, "exhausted")] * 2
