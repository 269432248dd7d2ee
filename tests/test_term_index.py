"""Test that lexicons too large to inline in the query plan give the same results via a join."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from docfacts.operators import lexicons
from docfacts.queries import audits, documents, loading, streams
from tests.support import bag, make_df, make_input_df
from tests.test_jobs_against_sql import assert_results_match, run_both

PAGES_SCHEMA = "file_url STRING, page_number INT, page_text STRING"


@pytest.fixture
def always_joined(monkeypatch):
    monkeypatch.setattr(lexicons, "MAX_INLINE_TERMS", 0)


def assert_all_results_match(spark, jobs, data_dir):
    with ThreadPoolExecutor(4) as pool:
        for job, results in zip(
            jobs, pool.map(lambda job: run_both(spark, job, data_dir), jobs)
        ):
            assert_results_match(job, *results)


def test_term_join_matches_regex_search(spark, always_joined, at_scale):
    terms = [
        "a",
        "A b",
        "a  b",
        "ab",
        "a b a b",
        "a b a.",
        "(a)",
        ".",
        "é",
        "1+",
        "\\E",
        "😀",
        " ",
        "%s",
        "",
    ]
    fragments = [*"aAbB  .()éÉ1_+\n😀", "\\E", "%s", "a b "]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(1500)]
    rules = lexicons.Rules.from_tables(
        make_input_df(
            spark, "page_class_specs", [(term, "", [term]) for term in terms]
        ),
        make_input_df(
            spark,
            "lexicon_terms",
            [(term_id, term, term, None) for term_id, term in enumerate(terms)],
        ),
    )
    expected = [
        (page_number, term)
        for page_number, text in enumerate(texts)
        for term in filter(None, terms)
        if re.search(rf"(?ai)(?<![a-z0-9]){re.escape(term)}(?![a-z0-9])", text)
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(None, page_number, text) for page_number, text in enumerate(texts)],
    )
    assert bag(
        lexicons.classify_pages(pages_df, rules), "page_number", "page_class"
    ) == bag(expected)


def test_large_lexicon_is_not_inlined(spark):
    terms_df = spark.range(300_000).selectExpr(
        "id term_id", "string(id % 3) lexicon", "'word ' || id term", "'' label"
    )
    classes_df = make_input_df(
        spark, "page_class_specs", [("one", "", ["1"]), ("both", "", ["1", "2"])]
    )
    rules = lexicons.Rules.from_tables(classes_df, terms_df)
    assert not rules.terms
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            ("a", 1, "Word 299999, word 7"),
            ("a", 2, "word 300001 sword 1"),
            ("a", 3, "word 4"),
        ],
    )
    actual = bag(lexicons.classify_pages(pages_df, rules), "page_number", "page_class")
    assert actual == [(1, "both"), (1, "one"), (3, "one")]


def test_lexicon_jobs_match_sql_on_edge_cases(spark, odd_dir, always_joined):
    jobs = [
        loading.ingest_documents,
        documents.classify_pages,
        documents.select_class_pages,
        documents.extract_mentions,
        documents.extract_headers_with_cover,
        documents.custom_schema_extraction,
        audits.classifier_agreement,
    ]
    assert_all_results_match(spark, jobs, odd_dir)


def test_lexicon_jobs_match_sql_on_sample_data(spark, data_root, always_joined):
    jobs = [
        documents.classify_pages,
        documents.extract_filings,
        documents.extract_mentions,
    ]
    assert_all_results_match(spark, jobs, f"{data_root}/sf0.01")


def test_stream_joins_terms_per_micro_batch(spark, odd_dir, always_joined):
    assert_all_results_match(spark, [streams.stream_file_arrivals], odd_dir)
