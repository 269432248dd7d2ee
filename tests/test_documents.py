"""Tests for stores, readers, plugins and rule-based extraction on small synthetic documents."""

import io
from datetime import date
from decimal import Decimal
from urllib.error import HTTPError

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from docfacts.functions.formats import PNG_SIGNATURE
from docfacts.operators import extraction, lexicons
from docfacts.operators.pages import explode_pages, parse_documents
from docfacts.operators.plugins import Model, apply_model, map_documents
from docfacts.operators.records import mention_rows
from docfacts.plans.scans import ocr_scans
from docfacts.presets.ai_risk import AI_RISK_RULES
from docfacts.presets.key_figures import extract_key_figures
from docfacts.schemas import HEADER_FIELDS, MENTION_SCHEMA
from docfacts.sources import stores
from docfacts.sources.pdf import read_simple_pdf
from docfacts.sources.tables import Table
from tests.pdfs import build_pdf, build_content_stream
from tests.support import bag, make_df, tuples


def files(spark, **contents):
    return make_df(spark, "file_url STRING, content BINARY", contents.items())


def documents(spark, **texts):
    return parse_documents(
        files(spark, **{url: text.encode() for url, text in texts.items()})
    )


def test_explode_pages_preserves_page_numbers_and_text(spark):
    pages_df = explode_pages(
        documents(spark, a="\ufeffone\r\n\f \t\r\n\f\f\v\f five \f", empty="")
    )
    assert tuples(pages_df) == [
        ("a", 1, "\ufeffone\r\n"),
        ("a", 4, "\v"),
        ("a", 5, " five "),
    ]


def test_selects_reader_by_file_content(spark):
    files_df = files(
        spark,
        text=b"plain",
        pdf=build_pdf(build_content_stream("typed")),
        scan=build_pdf(b"/Image Do"),
        cut=b"%PDF-1.4 cut",
        png=PNG_SIGNATURE,
        latin=b"caf\xe9",
        nothing=None,
    )

    def parse_with(**readers):
        parsed_df = parse_documents(files_df, **readers)
        reason_or_text = F.coalesce("reason", F.array_join("pages.page_text", "|"))
        return [value for (value,) in tuples(parsed_df.select(reason_or_text))]

    errors = ["not_utf8", "no_content"]
    assert parse_with() == [
        "plain",
        "not_utf8",
        "not_utf8",
        "%PDF-1.4 cut",
        "not_utf8",
        *errors,
    ]
    assert parse_with(pdf_reader=read_simple_pdf) == [
        "plain",
        "typed",
        "",
        "unreadable_pdf",
        "not_utf8",
        *errors,
    ]
    ocr = Model.of(lambda content: ["seen"])
    assert parse_with(pdf_reader=read_simple_pdf, ocr=ocr) == [
        "plain",
        "typed",
        "seen",
        "seen",
        "seen",
        *errors,
    ]


def test_ocr_fills_only_pages_without_text(spark):
    pdfs_df = files(
        spark,
        mixed=build_pdf(
            build_content_stream("cover"), b"", build_content_stream("end")
        ),
        glyphs=build_pdf(b"<0024002C> Tj"),
    )
    ocr = Model.of(
        lambda content: ["one", "two", "three"] if b"cover" in content else ["AI"]
    )
    pages = bag(explode_pages(parse_documents(pdfs_df, read_simple_pdf, ocr)))
    assert pages == [
        ("glyphs", 1, "AI"),
        ("mixed", 1, "cover"),
        ("mixed", 2, "two"),
        ("mixed", 3, "end"),
    ]
    assert ("glyphs", "unreadable_pdf") in tuples(
        parse_documents(pdfs_df, read_simple_pdf), "file_url", "reason"
    )


def test_unreadable_scan_is_quarantined(spark, tmp_path):
    ocr = Model.of(lambda content: [None, content[8:].decode()])
    scans_df = files(
        spark,
        good=PNG_SIGNATURE + b"ok",
        bad=PNG_SIGNATURE + b"\xff",
        text=b"not a scan",
    )
    assert tuples(ocr_scans(scans_df, ocr, str(tmp_path))) == [("good", 2, "ok")]
    quarantine_df = Table(spark, str(tmp_path), "quarantine").read()
    assert tuples(quarantine_df, "file_url", "reason") == [("bad", "unreadable_scan")]


def test_stores_return_identical_results(spark, tmp_path):
    contents = {"s://a b.pdf?x=1": b"one", "s://sub/é.gz": b"\xff", "s://empty": b""}
    (tmp_path / "store" / "sub").mkdir(parents=True)
    (tmp_path / "outside").write_bytes(b"not in the store")
    for url, content in contents.items():
        (tmp_path / "store" / url[4:]).write_bytes(content)
    missing_urls = ["", "s://nope", "s://sub", "s://../outside", "empty"]
    urls_df = make_df(
        spark,
        "file_url STRING",
        [(url,) for url in [*contents, *contents, *missing_urls, None]],
    )
    expected = [(u, c, None) for u, c in contents.items()] + [
        (u, None, "not_found") for u in missing_urls
    ]
    for store in (
        stores.TableStore(files(spark, **contents, unrequested=b"x")),
        stores.folder_store(str(tmp_path / "store"), "s://"),
    ):
        assert bag(store.fetch(urls_df), "file_url", "content", "reason") == bag(
            expected
        )
    assert bag(stores.read_folder(spark, str(tmp_path / "store")), "content") == bag(
        [(b"one",), (b"\xff",)]
    )


def test_folder_store_accepts_relative_path_and_rejects_missing_directory(
    tmp_path, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    (tmp_path / "a").write_bytes(b"x")
    assert stores.folder_store(".").fetcher("a") == b"x"
    with pytest.raises(NotADirectoryError):
        stores.folder_store("misspelt")


def test_fetcher_store_deduplicates_urls_and_captures_errors(spark):
    call_count = spark.sparkContext.accumulator(0)

    def fetch(url):
        call_count.add(1)
        return {"a": b"x"}[url]

    fetched_df = stores.FetcherStore(fetch).fetch(
        make_df(spark, "file_url STRING", "aab")
    )
    assert bag(fetched_df) == [
        ("a", b"x", None, None),
        ("b", None, "fetch_failed", "KeyError: 'b'"),
    ]
    assert call_count.value == 2


def test_web_fetcher(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url.endswith("gone"):
            raise HTTPError(request.full_url, 404, "", None, None)
        return io.BytesIO(request.get_header("Accept").encode())

    monkeypatch.setattr(stores, "urlopen", fake_urlopen)
    fetch = stores.web_fetcher({"Accept": "text/plain"})
    assert fetch("https://example.org/a") == b"text/plain"
    with pytest.raises(FileNotFoundError):
        fetch("https://example.org/gone")
    with pytest.raises(ValueError):
        fetch("file:///etc/hosts")


def test_apply_model_loads_once_per_task_and_isolates_row_errors(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model(device):
        load_count.add(1)
        return lambda batch: [
            "unfit" if n == 5 else 60 // n for n in batch if device == "cpu"
        ]

    df = make_df(
        spark, "n INT", [(1,), (None,), (0,), (2,), (5,), (3,), (None,)]
    ).coalesce(1)
    results = tuples(
        apply_model(df, F.col("n"), Model(load_model, batch_size=3), "int")
    )
    assert [output for _, output, _ in results] == [60, None, None, 30, None, 20, None]
    assert [n for n, _, error in results if error] == [0, 5]
    assert load_count.value == 1


def test_apply_model_fills_batches_from_sparse_inputs(spark):
    df = spark.range(0, 1000, 1, 1)
    echo_model = Model(
        lambda device: lambda batch: [[n, len(batch)] for n in batch], batch_size=20
    )
    result_df = apply_model(
        df, F.when(F.col("id") % 5 == 2, F.col("id")), echo_model, "array<int>"
    )
    assert tuples(result_df) == [
        (n, [n, 20] if n % 5 == 2 else None, None) for n in range(1000)
    ]


def test_model_load_error_fails_job(spark):
    with pytest.raises(PySparkException, match="ZeroDivisionError"):
        apply_model(
            spark.range(1), F.col("id"), Model(lambda device: 1 / 0), "int"
        ).collect()


def test_map_documents_skips_none_results_and_captures_errors(spark):
    def get_size(file):
        return {"size": len(file["content"])} if file["content"] != b"" else None

    mapped_df = map_documents(
        files(spark, a=b"xy", b=b"", c=None), get_size, "size INT"
    )
    assert tuples(mapped_df, "file_url", "failed", "size") == [
        ("a", False, 2),
        ("c", True, None),
    ]
    assert [bool(message) for (message,) in tuples(mapped_df, "error_message")] == [
        False,
        True,
    ]


def test_extracts_mention_sentences_from_risk_pages(spark):
    text = (
        "AI strategy, but no r-word.\f"
        "AI outages are a minor risk!\tLawsuits and bias: a severe AI-related threat. It is said risk.\f"
        "We invest in AI.\rv1.2 of the AI is a risk\nv1.2 of the AI is a risk"
    )
    filings_df = extraction.extract_filings(
        documents(spark, a=text, none="AI\frisk"), AI_RISK_RULES
    )
    assert tuples(mention_rows(filings_df), "mention_index", *MENTION_SCHEMA.names) == [
        (0, "Operational", "AI outages are a minor risk!", "Low", "p. 2"),
        (
            1,
            "Ethical",
            "Lawsuits and bias: a severe AI-related threat.",
            "High",
            "p. 2",
        ),
        (2, None, "v1.2 of the AI is a risk", None, "p. 3"),
        (3, None, "v1.2 of the AI is a risk", None, "p. 3"),
    ]
    flag_columns = [
        "ai_strategy_mentioned",
        "ai_investment_mentioned",
        "regulatory_ai_risk",
    ]
    assert tuples(filings_df, "file_url", *flag_columns) == [("a", False, True, False)]


def test_extracts_first_fully_matching_header_line(spark):
    invalid_headers = [
        "A (X); Form 10-K; Filed d; FY25",
        "A (X); Form 10-K; Filed d; FY2025 Q5",
        "A (X); Form 10-K; Filed d; FY2025 ",
        "see; A (X); Form 10-K; Filed d; FY2025",
        "A (); Form 10-K; Filed d; FY2025",
    ]
    header = " B (Overseas) Co. (B.X); Form 10-Q/A; Filed May 2, 2025; FY2025 Q1"
    text = "\r\n".join(
        [
            *invalid_headers,
            "AI risk\f" + header,
            "C (C); Form 8-K; Filed d; FY2020",
            "AI risk",
        ]
    )
    filings_df = extraction.extract_filings(documents(spark, a=text), AI_RISK_RULES)
    assert tuples(filings_df, *HEADER_FIELDS) == [
        (" B (Overseas) Co.", "B.X", "10-Q/A", "May 2, 2025", "2025", "Q1")
    ]


def test_reads_cover_page_only_when_requested(spark):
    documents_df = documents(spark, a="A (X); Form 10-K; Filed d; FY2025\fAI risk")
    for context_pages, expected in [((), None), ([1], "A")]:
        assert (
            extraction.extract_filings(documents_df, AI_RISK_RULES, context_pages)
            .first()
            .company_name
            == expected
        )


def test_custom_extraction_uses_selected_pages_and_isolates_errors(spark):
    def get_page_numbers(pages):
        assert "poison" not in pages[0]["page_text"]
        return {"numbers": [page["page_number"] for page in pages]}

    df = documents(spark, a="AI risk\fother\fAI threat", b="poison AI risk", c="other")
    result_df = extraction.extract_custom(
        df, AI_RISK_RULES, ["risk_factors"], "numbers ARRAY<INT>", get_page_numbers
    )
    assert tuples(result_df, "file_url", "numbers", "reason") == [
        ("a", [1, 3], None),
        ("b", None, "extractor_failed"),
    ]


def test_extracts_key_figures_and_counts_invalid_fields():
    valid_text = "x\rPeriod end: 2024-02-29\nEmployees:  1,200 \nEmployees: 5\nTotal revenue: -1,0.5\n Auditor: X"
    invalid_text = f"Period end: 2025-02-29\nEmployees: {2**63}\nTotal revenue: {10**16}\nAuditor: \nAuditor: X"
    assert extract_key_figures([{"page_text": valid_text}]) == {
        "period_end": date(2024, 2, 29),
        "employees": 1200,
        "total_revenue": Decimal("-10.5"),
        "unfit_fields": 0,
    }
    assert extract_key_figures([{"page_text": invalid_text}])["unfit_fields"] == 4


def test_classify_pages_scales_to_many_terms_and_classes(spark):
    classes_df = spark.range(21_000).selectExpr(
        "string(id) page_class", "'' description", "array(string(id)) lexicons"
    )
    terms_df = spark.range(25_000).selectExpr(
        "id term_id", "string(id % 21000) lexicon", "'word ' || id term", "'' label"
    )
    rules = lexicons.Rules.from_tables(classes_df, terms_df)
    pages_df = explode_pages(
        parse_documents(
            files(spark, a=b"Word 24999, word 7\fword 25000 sword 1\fword 20999")
        )
    )
    actual = bag(lexicons.classify_pages(pages_df, rules), "page_number", "page_class")
    assert actual == [(1, "3999"), (1, "7"), (3, "20999")]
