"""Tests for the standard analyses on five synthetic filings, both query entry points, and approximate queries."""

import json
import math
import random

import pytest
from pyspark.errors import AnalysisException

from docfacts.operators import rewording, sketches, trends
from docfacts.plans import reporting
from docfacts.queries import analyses, analyses_sql, audits, audits_sql
from tests.support import bag, make_input_df, run_duckdb, tuples

FILING_FIELDS = (
    "source_file company_name ticker fiscal_year fiscal_quarter num_ai_risk_mentions"
    " ai_investment_mentioned ai_competition_mentioned regulatory_ai_risk"
).split()
FILINGS = {
    row[0]: dict(zip(FILING_FIELDS, row))
    for row in [
        ("a-q1", "Acme", "ACM", "2025", "Q1", 3, True, False, True),
        ("a-k", "Acme", "ACM", "2025", None, 1, False, True, False),
        ("b-q1", "Bolt", "BLT", "2025", "Q1", 4, None, None, None),
        ("b-k", "Bolt", "BLT.B", "2024", None, 1, True, False, False),
        ("c-q2", "Core", "COR", "2024", "Q2", None, False, False, False),
    ]
}
MENTIONS = [
    FILINGS[source_file]
    | {"risk_category": category, "risk_description": description, "citation": citation}
    for source_file, category, description, citation in [
        ("a-q1", "Operational", "AI outage", "p. 4"),
        ("a-q1", "Operational", "AI errors", "p. 5"),
        ("a-q1", "Regulatory", "AI rules", "p. 6"),
        ("a-k", "Competitive", "AI rivals", "p. 9"),
        ("b-q1", "operational", "lower-case label", "p. 2"),
        ("b-q1", None, "no label", "p. 3"),
        ("b-k", "Operational", "Coût IA", "p. 7"),
    ]
]
EXPECTED = {
    "risk-distribution": [
        ("Operational", 3, 2),
        ("Competitive", 1, 1),
        ("Regulatory", 1, 1),
        ("operational", 1, 1),
    ],
    "operational-risks": [
        ("Acme", "ACM", "AI errors", "p. 5", 9),
        ("Bolt", "BLT.B", "Coût IA", "p. 7", 7),
    ],
    "risk-evolution": [
        ("Acme", "ACM", "2025", "Q1", "Operational", "AI errors", "p. 5"),
        ("Acme", "ACM", "2025", "Q1", "Operational", "AI outage", "p. 4"),
        ("Acme", "ACM", "2025", "Q1", "Regulatory", "AI rules", "p. 6"),
        ("Acme", "ACM", "2025", None, "Competitive", "AI rivals", "p. 9"),
        ("Bolt", "BLT", "2025", "Q1", "operational", "lower-case label", "p. 2"),
        ("Bolt", "BLT", "2025", "Q1", None, "no label", "p. 3"),
    ],
    "risk-timeline": [
        ("2024", "Q2", 1, None, None, 0),
        ("2024", None, 1, 1, 1.0, 0),
        ("2025", "Q1", 2, 7, 3.5, 1),
        ("2025", None, 1, 1, 1.0, 0),
    ],
    "risk-profiles": [
        ("Acme", "ACM", "Operational", 2),
        ("Acme", "ACM", "Competitive", 1),
        ("Acme", "ACM", "Regulatory", 1),
        ("Bolt", "BLT", "operational", 1),
        ("Bolt", "BLT.B", "Operational", 1),
    ],
    "company-summary": [
        ("Bolt", "BLT", 1, 4.0, 0, 0, 0),
        ("Acme", "ACM", 2, 2.0, 1, 1, 1),
        ("Bolt", "BLT.B", 1, 1.0, 0, 0, 1),
        ("Core", "COR", 1, None, 0, 0, 0),
    ],
}


@pytest.fixture
def tables(spark):
    return make_input_df(spark, "ai_risk_filings", FILINGS.values()), make_input_df(
        spark, "ai_risks", MENTIONS
    )


@pytest.mark.parametrize("name", reporting.ANALYSES)
def test_analysis_returns_expected_rows_in_order(tables, name):
    assert tuples(reporting.run_analysis(name, *tables)) == EXPECTED[name]


def test_named_analyses_return_json_records(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    with pytest.warns(UserWarning, match="no-such-query"):
        rows = (
            analyses.run_named_analysis(spark, data_dir)
            .orderBy("row_position")
            .collect()
        )
    for query_choice, name in (
        {n: n for n in EXPECTED} | {"no-such-query": "risk-distribution"}
    ).items():
        expected = run_duckdb(
            getattr(analyses_sql, name.upper().replace("-", "_")), data_dir
        ).to_pylist()
        actual = [row for row in rows if row.query_choice == query_choice]
        for position, (row, expected_record) in enumerate(
            zip(actual, expected, strict=True), start=1
        ):
            record = json.loads(row.record_json)
            assert list(record) == list(expected_record) and record == pytest.approx(
                expected_record
            )
            assert row[1:4] == (position, name, next(iter(expected_record.values())))


def test_sql_is_case_insensitive_for_identifiers_but_not_values(tables):
    query = "SELECT Citation FROM AI_RISKS WHERE RISK_CATEGORY = :wanted"
    assert tuples(reporting.run_sql(query, *tables, {"wanted": "operational"})) == [
        ("p. 2",)
    ]
    with pytest.raises(AnalysisException):
        reporting.run_sql("SELECT no_such_column FROM ai_risk_filings", *tables)
    cte_query = "WITH braces AS (SELECT '{x}' AS text FROM AI_RISKS) SELECT DISTINCT text FROM braces ORDER BY 1;"
    assert tuples(reporting.run_sql(cte_query, *tables)) == [("{x}",)]
    assert not tables[0].sparkSession.catalog.tableExists("ai_risks")


def test_rollup_of_empty_table_returns_grand_total(spark):
    assert tuples(trends.severity_rollup(make_input_df(spark, "ai_risks", []))) == [
        (0, None, None, None, 0, 0)
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = {
        row[:4]: row[4:]
        for row in tuples(run_duckdb(analyses_sql.EXACT_DISTINCT_COUNTS, data_dir))
    }
    estimates = {
        row[:4]: row[4:]
        for row in tuples(analyses.approx_risk_distribution(spark, data_dir))
    }
    assert estimates == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
    }


def test_merges_sketches_from_separate_runs(spark):
    rows = [
        {"risk_category": "c", "company_name": "", "fiscal_year": year}
        for year in ("2024", None)
    ]
    sketches_df = sketches.summarize_mentions(make_input_df(spark, "ai_risks", rows))
    assert bag(sketches.estimate_distribution(sketches_df.union(sketches_df))) == [
        ("c", False, "2024", 2, 1, 0),
        ("c", False, None, 2, 1, 0),
        ("c", True, None, 4, 1, 0),
    ]


def test_latency_percentile_rank_error_is_within_half_a_percent(
    spark, data_root, odd_dir
):
    for data_dir in (f"{data_root}/sf0.1", odd_dir):
        exact = bag(run_duckdb(audits_sql.DAILY_LATENCIES, data_dir))
        estimates = bag(audits.approx_ingestion_latency(spark, data_dir))
        for (*key, latencies), estimate in zip(exact, estimates, strict=True):
            day, channel, n, *percentiles, max_latency = estimate
            assert (day, channel, n, max_latency) == (
                *key,
                len(latencies),
                latencies[-1],
            )
            for q, value in zip((0.5, 0.9, 0.99), percentiles):
                min_rank = math.floor((q - 0.005) * n)
                max_rank = math.ceil((q + 0.005) * n) + 1
                assert (
                    latencies[max(min_rank, 1) - 1]
                    <= value
                    <= latencies[min(max_rank, n) - 1]
                )


def assert_all_rewordings_found(matches, candidates):
    assert candidates and set(matches) <= set(candidates)
    assert sorted(row[:2] for row in matches) == sorted({row[:2] for row in candidates})


def test_finds_rewordings_in_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    candidates = tuples(run_duckdb(analyses_sql.REWORDING_CANDIDATES, data_dir))
    assert_all_rewordings_found(
        tuples(analyses.reworded_risks(spark, data_dir)), candidates
    )


@pytest.mark.parametrize("carried_tokens", [rewording.MAX_CARRIED_TOKENS, 6])
def test_finds_rewordings_in_skewed_buckets(
    spark, odd_dir, at_scale, monkeypatch, carried_tokens
):
    monkeypatch.setattr(rewording, "MAX_CARRIED_TOKENS", carried_tokens)
    monkeypatch.setattr(rewording, "BLOCK_SIZE", 7)
    rng = random.Random(0)
    texts = [
        ", ".join(rng.choices("abcdefghijklmnÉé", k=rng.randint(0, 16)))
        for _ in range(600)
    ]
    rows = [
        {
            "company_name": rng.choice(["hot", "hot", "hot", "other", None]),
            "fiscal_year": rng.choice(["2023", "2024", "2025"]),
            "risk_description": text,
        }
        for text in [*texts, *texts[:50], None, "…"]
    ]
    mentions_df = make_input_df(spark, "ai_risks", rows)
    candidates = tuples(
        run_duckdb(
            analyses_sql.REWORDING_CANDIDATES, odd_dir, ai_risks=mentions_df.toArrow()
        )
    )
    assert any(similarity == 0.7 for *_, similarity in candidates)
    assert_all_rewordings_found(
        tuples(rewording.match_rewordings(mentions_df)), candidates
    )
