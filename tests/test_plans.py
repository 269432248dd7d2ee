"""Tests for physical plan properties that determine how the jobs perform on large tables."""

import re

import pytest

from docfacts.operators.analyses import risk_evolution
from docfacts.operators.batches import requested_urls
from docfacts.plans.database import MENTIONS
from docfacts.plans.ingestion import RuleExtractor
from docfacts.presets.ai_risk import AI_RISK_RULES
from docfacts.queries import analyses, audits, knowledge, records
from docfacts.sources.inputs import read_input, read_repartitioned
from docfacts.sources.pdf import read_simple_pdf
from docfacts.sources.stores import TableStore
from docfacts.sources.tables import Table
from tests.support import configured, physical_plan


def test_risk_distribution_prunes_columns_and_pushes_down_filter(spark, odd_dir):
    plan = physical_plan(analyses.risk_distribution(spark, odd_dir))
    assert "ReadSchema: struct<company_name:string,risk_category:string>" in plan
    assert "PushedFilters: [IsNotNull(risk_category)]" in plan


def test_merged_table_supports_predicate_pushdown(spark, odd_dir, tmp_path):
    table = Table.create(spark, str(tmp_path), MENTIONS)
    df = read_input(spark, odd_dir, "ai_risks")
    table.append(df)
    table.merge(df, df)
    assert "EqualTo(fiscal_year,2025)" in physical_plan(risk_evolution(table.read()))


@pytest.mark.parametrize(
    "job", [analyses.operational_risks, analyses.top_risks_per_company]
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, job):
    plan = physical_plan(job(spark, odd_dir))
    assert re.search(
        r"Exchange hashpartitioning\(company_name.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_rule_extraction_avoids_shuffles_and_python_udfs(spark, odd_dir):
    plan = physical_plan(
        RuleExtractor(AI_RISK_RULES)(read_input(spark, odd_dir, "filing_files"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count(r"\P{Alnum}") == 2


def test_ingestion_scans_content_once_and_calls_pdf_reader_once(spark, odd_dir):
    store = TableStore(read_input(spark, odd_dir, "filing_files"))
    fetched_df = store.fetch(
        requested_urls(read_input(spark, odd_dir, "ingest_requests"))
    )
    plan = physical_plan(RuleExtractor(AI_RISK_RULES, read_simple_pdf)(fetched_df))
    assert plan.count("content:binary") == 1 and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "job", [records.flatten_mentions, records.conform_records, audits.ingestion_funnel]
)
def test_payloads_are_parsed_once_in_jvm(spark, odd_dir, job):
    plan = physical_plan(job(spark, odd_dir))
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_exact_search_shuffles_only_candidates(spark, odd_dir):
    plan = physical_plan(knowledge.knowledge_search(spark, odd_dir))
    assert "Join" not in plan and "Exchange" not in plan.partition("MapInArrow")[2]


def test_table_with_enough_files_is_not_repartitioned(spark, odd_dir, tmp_path):
    df = read_input(spark, odd_dir, "ai_risks")
    df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/ai_risks.parquet"
    )
    assert "Exchange" not in physical_plan(
        read_repartitioned(spark, str(tmp_path), "ai_risks")
    )


def test_small_fetch_prunes_files_without_requested_urls(spark, at_scale, tmp_path):
    files_df = spark.range(0, 4000, 1, 40).selectExpr(
        "md5(string(id)) AS file_url", "binary(string(id)) AS content"
    )
    files_df.write.parquet(str(tmp_path / "store"))
    urls_df = spark.range(95, 105).selectExpr("md5(string(id)) AS file_url")
    store = TableStore(spark.read.parquet(str(tmp_path / "store")))
    assert sorted(int(row.content) for row in store.fetch(urls_df).collect()) == list(
        range(95, 105)
    )
    scan = (
        store._pruned(urls_df)._jdf.queryExecution().sparkPlan().collectLeaves().head()
    )
    assert scan.selectedPartitions().totalNumberOfFiles() == 2


@pytest.fixture
def measured_broadcasts_only(spark):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


def get_exchange_columns(df):
    """Return the names of the columns output by any Exchange node in the physical plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    columns = set()
    while stack:
        node = stack.pop()
        columns.update(
            node.schema().fieldNames() if "Exchange" in node.nodeName() else ()
        )
        stack += (node.children().apply(i) for i in range(node.children().size()))
    return columns
