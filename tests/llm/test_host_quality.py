import numpy as np
import pyarrow as pa
import pytest

from docfacts.llm import queries
from docfacts.llm.host_quality import (
    domain,
    drop_low_quality_documents,
    fit_beta_prior,
    evaluate_document_quality,
)
from docfacts.llm.queries_sql import TEXT_STATISTICS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    fuzzed_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    bag,
    evaluate_expression,
    make_df,
    run_duckdb,
    tuples,
)

SCHEMA = "doc_id long, text string, source string"


def test_job_matches_reference_sql(spark, data_root):
    expected = run_duckdb(TEXT_STATISTICS, f"{data_root}/sf0.01")
    actual = queries.host_quality(spark, f"{data_root}/sf0.01").toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    assert all(
        is_kept != base_failed
        for is_kept, base_failed in tuples(actual, "kept", "base_failed")
    )


def test_edge_case_text_statistics_match_reference_sql(spark, data_root):
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts(200),
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx \nx",
    ]
    texts += [random_text(0, 100_000), "spam and eggs " * 50_000]
    docs_df = make_df(
        spark, SCHEMA, [(doc_id, text, "host") for doc_id, text in enumerate(texts)]
    )
    expected = run_duckdb(
        TEXT_STATISTICS, f"{data_root}/sf0.001", documents=docs_df.toArrow()
    )
    assert_same_table(
        evaluate_document_quality(with_conflicting_columns(docs_df))
        .toArrow()
        .select(expected.column_names),
        expected,
    )


def test_host_verdict_depends_on_failure_rate_and_sample_size(spark, at_scale):
    menu_text = random_text(0).replace(" ", " | ")
    host_counts = {f"good{n}.test": (36, 4) for n in range(30)}
    host_counts |= {
        "farm.test": (10, 190),
        "mixed.test": (110, 90),
        "unlucky.test": (1, 1),
        None: (10, 190),
    }
    rows = [
        (doc_type, text, host)
        for host, (n_clean, n_short) in host_counts.items()
        for doc_type, text in [
            *[(0, random_text(1))] * n_clean,
            *[(1, "buy now")] * n_short,
            (2, menu_text),
        ]
    ]
    actual = evaluate_document_quality(make_df(spark, SCHEMA, rows)).toArrow()
    assert len(actual) == len(rows)

    verdicts = dict(tuples(actual, "host", "host_verdict"))
    retained = {
        (host, doc_type)
        for host, doc_type, is_kept in tuples(actual, "host", "doc_id", "kept")
        if is_kept
    }
    expected = {
        "good0.test": ("trusted", [0, 2]),
        "unlucky.test": ("trusted", [0, 2]),
        "mixed.test": ("suspect", [0]),
        "farm.test": ("blocked", []),
        None: (None, [0, 2]),
    }
    for host, (verdict, doc_types) in expected.items():
        assert (
            verdicts[host],
            [doc_type for doc_type in range(3) if (host, doc_type) in retained],
        ) == (verdict, doc_types), host


def test_fit_beta_prior_recovers_parameters_across_host_sizes(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 20_000)
    host_counts = pa.table(
        {
            "n_docs": doc_counts,
            "n_failed": rng.binomial(doc_counts, rng.beta(6, 24, len(doc_counts))),
        }
    )
    assert fit_beta_prior(spark.createDataFrame(host_counts)) == pytest.approx(
        (0.2, 30), rel=0.1
    )


def test_extracts_normalized_domain(spark):
    sources = ["HTTPS://user@WWW.Site.test:80/a?b", "site.test/path", "src1", " ", None]
    assert evaluate_expression(spark, domain, sources) == [
        "site.test",
        "site.test",
        "src1",
        None,
        None,
    ]


def test_quality_filter_preserves_columns_and_duplicate_rows(spark):
    rows = [
        (1, random_text(1), "a"),
        (1, random_text(1), "a"),
        (2, random_text(2), None),
        (3, None, "a"),
        (None, "", "a"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    assert bag(drop_low_quality_documents(docs_df)) == bag(tuples(docs_df)[:3])
    assert drop_low_quality_documents(docs_df).columns == docs_df.columns
    assert drop_low_quality_documents(make_df(spark, SCHEMA, [])).isEmpty()


def test_keeps_clean_row_sharing_id_with_low_quality_row(spark, at_scale):
    clean_rows = [
        (1, random_text(1), "a"),
        (None, random_text(2), "a"),
        (None, random_text(3), None),
    ]
    low_quality_rows = [
        (1, "buy now", "a"),
        (None, None, "a"),
        (None, "spam " * 100, None),
    ]
    assert bag(
        drop_low_quality_documents(
            make_df(spark, SCHEMA, clean_rows + low_quality_rows)
        )
    ) == bag(clean_rows)
