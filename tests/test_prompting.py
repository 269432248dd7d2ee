"""Tests for the LLM jobs using stub models. All prompts and responses are synthetic."""

import json
import re

from pyspark import TaskContext

from docfacts.operators import prompting
from docfacts.operators.lexicons import PageClass
from docfacts.operators.pages import parse_documents
from docfacts.operators.plugins import Model
from docfacts.plans.database import FilingsDatabase
from docfacts.plans.ingestion import ModelExtractor, ingest_files
from docfacts.queries import learning
from docfacts.schemas import FILING_SCHEMA
from docfacts.sources.tables import Table
from tests.support import bag, make_df, physical_plan, run_duckdb, tuples


def test_prompt_lists_class_descriptions_and_responses_are_validated(spark):
    responses = {
        "fenced": '```json\n{"page_classes": ["b", "invented", "a", "a"]}\n```',
        "listed": '[{"page_classes": []}]',
        "chatty": "It is about apples, I think.",
        "scalar": "42",
        "introduced": 'Here it is:\n```\n{"page_classes": ["a"]}\n```\nAnything else?',
        "error": '{"error": "rate limit"}',
        "misnamed": '{"classes": ["a"]}',
        "mistyped": '{"page_classes": "a"}',
    }

    def respond(prompt):
        assert "- a: About apples.\n- b: About boats." in prompt
        return responses[prompt.split("\n")[-2]]

    rows = [(text, 1, text) for text in [*responses, "raises"]]
    pages_df = make_df(
        spark, "file_url STRING, page_number INT, page_text STRING", rows
    )
    classes = [PageClass("a", "About apples."), PageClass("b", "About boats.")]
    outcomes_df = prompting.classify_with_model(pages_df, classes, Model.of(respond))
    assert bag(outcomes_df, "file_url", "page_classes", "reason") == [
        ("chatty", None, "unparseable"),
        ("error", None, "off_schema"),
        ("fenced", ["a", "b"], None),
        ("introduced", ["a"], None),
        ("listed", [], None),
        ("misnamed", None, "off_schema"),
        ("mistyped", None, "off_schema"),
        ("raises", None, "model_failed"),
        ("scalar", None, "unparseable"),
    ]


def test_long_documents_are_chunked_across_prompts_without_truncation(spark):
    sentences = [f"AI risk number {i}." for i in range(120)]
    pages = [
        " ".join(sentences[:90]),
        "A (A); Form 10-K; Filed d; FY2025\nWe invest in AI.",
        *sentences[90:],
    ]
    contents = [("long", "\f".join(pages).encode()), ("bad", None)]
    files_df = make_df(spark, "file_url STRING, content BINARY", contents)
    call_count = spark.sparkContext.accumulator(0)

    def respond(prompt):
        call_count.add(1)
        text = prompt.partition("<document>\n")[2].removesuffix("\n</document>")
        assert len(text) <= 400
        mentions = [
            {"risk_description": sentence, "citation": f"p. {page_number}"}
            for page_number, page in re.findall(r"\[Page (\d+)\]([^\[]*)", text)
            for sentence in re.findall(r"AI risk number \d+\.", page)
        ]
        facts = {
            "ticker": "A" if "(A)" in text else None,
            "ai_investment_mentioned": "invest" in text,
        }
        return json.dumps(
            {
                "ai_risk_mentions": mentions,
                "num_ai_risk_mentions": len(mentions),
                **facts,
            }
        )

    outcomes_df = prompting.extract_filings_with_model(
        parse_documents(files_df), Model.of(respond), max_chars=400
    )
    failed_record, record = sorted(outcomes_df.collect(), key=lambda row: row.file_url)
    assert (failed_record.reason, record.reason) == ("no_content", None)
    assert [m.risk_description for m in record.ai_risk_mentions] == sentences
    assert [m.citation for m in record.ai_risk_mentions] == ["p. 1"] * 90 + [
        f"p. {i}" for i in range(3, 33)
    ]
    assert (
        record.ticker,
        record.num_ai_risk_mentions,
        record.ai_investment_mentioned,
    ) == ("A", 120, True)
    assert 7 <= call_count.value <= 12


def test_model_extraction_uses_only_classified_pages_and_populates_both_tables(
    spark, odd_dir
):
    def respond(prompt):
        markers = [line for line in prompt.split("\n") if line.startswith("[Page")]
        return json.dumps(
            {"company_name": "".join(markers), "ai_risk_mentions": [{}, {}]}
        )

    stored_df = learning.model_extract_filings(spark, odd_dir, Model.of(respond))
    assert bag(stored_df, "file_url", "company_name", "stored_mentions") == [
        ("a/x", "[Page 1]", 2),
        ("b/x", "[Page 1]", 2),
    ]


def test_model_extractor_classifies_pages_before_extraction(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def respond(prompt):
        call_count.add(1)
        instruction, _, text = prompt.partition("<document>")
        assert "garbled" not in text
        if "- wanted: About pears." in instruction:
            return json.dumps({"page_classes": ["wanted"] if "pears" in text else []})
        if "busy" in text:
            return '{"error": "rate limit"}'
        return json.dumps(
            {"company_name": " ".join(text.split()[:-1]), "ai_risk_mentions": [{}]}
        )

    contents = {
        "a": b"plums\fpears",
        "b": b"plums",
        "c": b"pears\fgarbled",
        "d": None,
        "e": b"busy pears",
    }
    database = FilingsDatabase.create(spark, str(tmp_path))
    extractor = ModelExtractor(Model.of(respond), PageClass("wanted", "About pears."))
    ingest_files(
        database,
        make_df(spark, "file_url STRING, content BINARY", contents.items()),
        extractor,
    )
    assert tuples(database.mentions.read(), "file_url", "company_name") == [
        ("a", "[Page 2] pears")
    ]
    failures = bag(database.quarantine.read(), "file_url", "reason")
    assert failures == [("c", "model_failed"), ("d", "no_content"), ("e", "off_schema")]
    assert tuples(database.skipped.read(), "file_url", "reason") == [
        ("b", "no_risk_page")
    ]
    assert call_count.value == 8


def test_long_filing_prompts_are_distributed_across_partitions(spark):
    def respond(prompt):
        return json.dumps(
            {"ai_risk_mentions": [{"citation": TaskContext.get().partitionId()}]}
        )

    files_df = make_df(
        spark, "file_url STRING, content BINARY", [("long", b"A sentence. " * 2000)]
    )
    [record] = prompting.extract_filings_with_model(
        parse_documents(files_df), Model.of(respond), 400
    ).collect()
    assert len({mention.citation for mention in record.ai_risk_mentions}) >= 4


def test_classification_prompts_with_all_classes_and_quarantines_unreadable_files(
    spark, data_root, tmp_path, monkeypatch
):
    def respond(prompt):
        return json.dumps(
            {
                "page_classes": re.findall(
                    r"(?m)^- (\w+): ", prompt.partition("<document>")[0]
                )
            }
        )

    monkeypatch.setattr(learning, "new_folder", lambda *_: str(tmp_path))
    data_dir = f"{data_root}/sf0.01"
    classified_df = learning.model_classify_pages(spark, data_dir, Model.of(respond))
    assert set(tuples(classified_df, "page_class")) == set(
        tuples(run_duckdb("FROM page_class_specs", data_dir), "page_class")
    )
    reasons = set(tuples(Table(spark, str(tmp_path), "quarantine").read(), "reason"))
    assert reasons >= {("no_content",), ("not_utf8",)}


def test_responses_are_merged_per_field_in_part_order(spark):
    responses = [
        (
            "a",
            2,
            {
                "ticker": "LATE",
                "ai_risk_mentions": [{"citation": "2"}],
                "num_ai_risk_mentions": 1,
            },
        ),
        ("a", 0, {"ai_risk_mentions": [{"citation": "0"}], "ai_risk_mentioned": False}),
        (
            "a",
            1,
            {
                "ticker": "SOON",
                "ai_risk_mentions": [],
                "ai_risk_mentioned": True,
                "num_ai_risk_mentions": 2,
            },
        ),
        *[("b", part, {"num_ai_risk_mentions": 2**31 - 1}) for part in range(2)],
        *[("c", 0, {"ticker": "C"}), ("c", 1, {"error": "rate limit"})],
    ]
    parts_df = make_df(
        spark,
        "url STRING, part INT, text STRING",
        [(*key, json.dumps(payload)) for *key, payload in responses],
    )
    merged_df = prompting.prompt_and_merge(
        parts_df,
        ["url"],
        "",
        FILING_SCHEMA,
        Model.of(lambda prompt: prompt.split("\n")[-2]),
    )
    columns = (
        "url",
        "ticker",
        "ai_risk_mentions.citation",
        "ai_risk_mentioned",
        "num_ai_risk_mentions",
        "reason",
    )
    assert bag(merged_df.select(*columns)) == [
        ("a", "SOON", ["0", "2"], True, 3, None),
        ("b", None, [], None, None, None),
        ("c", None, None, None, None, "off_schema"),
    ]
    assert "collect_list" not in physical_plan(merged_df.drop("ai_risk_mentions"))
