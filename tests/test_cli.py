import json
import sys
from types import SimpleNamespace

import pytest

from docfacts.cli import main
from docfacts.functions.formats import PNG_SIGNATURE
from docfacts.sources.tables import Table


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_ingest_maintain_and_query(run, tmp_path):
    database_dir = tmp_path / "database"
    urls_file = tmp_path / "urls.txt"
    (tmp_path / "a.txt").write_text(
        "Acme (ACM); Form 10-K; Filed d; FY2025\nAI outages are a risk."
    )
    urls_file.write_text("a.txt\n\nmissing.txt\n")
    for options, n_loaded in [([], 1), (["--new-only"], 0), ([], 1)]:
        output = run("ingest", database_dir, urls_file, "--folder", tmp_path, *options)
        assert (
            output == f"{n_loaded} filings loaded; 1 documents are in the quarantine\n"
        )
    assert (
        run("sql", database_dir, "SELECT count(*) AS N FROM ai_risks") == '[{"n":2}]\n'
    )
    assert (
        run("compact", database_dir, "ai_risk_filings").count("/ai_risk_filings/load=")
        == 2
    )
    run("maintain", database_dir)
    assert json.loads(run("analyze", database_dir)) == [
        {"risk_category": "Operational", "total_mentions": 1, "companies_mentioning": 1}
    ]


def test_loads_model_plugins_by_name(run, tmp_path, monkeypatch):
    # Stub models that return synthetic responses.
    plugins = SimpleNamespace(
        ocr=lambda content: ["Scanned Ltd."],
        model=lambda prompt: json.dumps(
            {"page_classes": ["risk_factors"], "company_name": prompt.split("\n")[-3]}
        ),
    )
    monkeypatch.setitem(sys.modules, "plug_ins", plugins)
    (tmp_path / "a.png").write_bytes(PNG_SIGNATURE)
    (tmp_path / "urls.txt").write_text("a.png")
    options = "--folder", tmp_path, "--model", "plug_ins:model", "--ocr", "plug_ins:ocr"
    run("ingest", tmp_path / "database", tmp_path / "urls.txt", *options)
    output = run(
        "sql", tmp_path / "database", "SELECT company_name FROM ai_risk_filings"
    )
    assert json.loads(output) == [{"company_name": "Scanned Ltd."}]
    with pytest.raises(SystemExit, match="needs --model"):
        run("run", "model_extract_facts", tmp_path)


def test_refresh_populates_knowledge_base(run, spark, odd_dir, tmp_path):
    run(
        "refresh", tmp_path, f"{odd_dir}/crawled_pages.parquet", "--page-type", "places"
    )
    assert [
        row.subject_name
        for row in Table(spark, str(tmp_path), "facts").read().collect()
    ] == ["P"]


def test_run_writes_builtin_job_output_to_directory(run, spark, odd_dir, tmp_path):
    run("run", "source_file_names", odd_dir, "--output", tmp_path / "names")
    assert spark.read.json(str(tmp_path / "names")).count() == 6
