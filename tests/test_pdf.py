import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docfacts.queries import (
    analyses_sql,
    documents,
    documents_sql,
    loading,
    loading_sql,
)
from docfacts.sources.pdf import read_simple_pdf
from tests.pdfs import build_pdf, build_content_stream
from tests.support import assert_same_table, bag, run_duckdb, tuples


@pytest.mark.parametrize("compress", [False, True])
def test_page_text_round_trips(compress):
    pages = [
        ["Café (€5) \\ – “x”", "", "endstream endobj 9 0 obj % startxref 1"],
        [],
        ["last ) ("],
    ]
    content = build_pdf(
        *(build_content_stream(*lines) for lines in pages), compress=compress
    )
    assert read_simple_pdf(content + b" \r\n") == [
        "\n".join(lines) or None for lines in pages
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 1000])
def test_string_syntax_and_text_operators(piece_bytes, monkeypatch):
    monkeypatch.setattr("docfacts.sources.pdf.PIECE_BYTES", piece_bytes)
    content_stream = (
        b"(a (nested) \\101\\0601\\t\\q\\\nb) Tj % (comment) Tj\n"
        b"/Span << /Alt (not shown) >> BDC [(ker) -20 (ned)] TJ <48 69> ' 1 2 (x\r\ny) \""
    )
    for compress in (False, True):
        assert read_simple_pdf(build_pdf(content_stream, compress=compress)) == [
            "a (nested) A01\tqb\nkerned\nHi\nx\ny"
        ]


# These files are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        build_pdf(build_content_stream("a"))[:-10],
        build_pdf(build_content_stream("a")).replace(b"xref\n0", b"oops\n0"),
        build_pdf(build_content_stream("a"), compress=True).replace(b"x\x9c", b"xx"),
        build_pdf(build_content_stream("a"), compress=True).replace(
            b"FlateDecode", b"JBIG2Decode"
        ),
        build_pdf(build_content_stream("a"), b"(never closed Tj"),
        b"%PDF-1.4\n%%EOF",
    ],
    ids=["cut", "table", "stream", "filter", "string", "hollow"],
)
def test_rejects_corrupt_files(content):
    with pytest.raises((ValueError, zlib.error)):
        read_simple_pdf(content)


def extract_sample_pages(content):
    """Extract the text of each page of a sample PDF using regexes instead of the xref table."""

    def extract_page_text(page_id):
        stream_id = re.search(rb"\n%s 0 obj\n[^\n]*/Contents (\d+)" % page_id, content)[
            1
        ]
        header = re.search(
            rb"\n%s 0 obj\n<< /Length (\d+)([^\n]*)\nstream\n" % stream_id, content
        )
        data = content[header.end() :][: int(header[1])]
        lines = re.findall(
            rb"(?m)^\((.*)\) Tj",
            zlib.decompress(data) if b"Flate" in header[2] else data,
        )
        return re.sub(rb"\\(.)", rb"\1", b"\n".join(lines)).decode("cp1252")

    return list(
        map(
            extract_page_text,
            re.findall(rb"(\d+) 0 R", re.search(rb"/Kids \[.*\]", content)[0]),
        )
    )


def load_complete_pdfs(data_dir):
    files = tuples(
        pq.read_table(f"{data_dir}/filing_files.parquet"), "file_url", "content"
    )
    return {
        url: extract_sample_pages(content)
        for url, content in files
        if content
        and content.startswith(b"%PDF-")
        and content.rstrip().endswith(b"%%EOF")
    }


def test_sample_pdfs(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = [
        (url, page_number, text)
        for url, pages in load_complete_pdfs(data_dir).items()
        for page_number, text in enumerate(pages, start=1)
        if text
    ]
    assert expected and bag(documents.pdf_pages(spark, data_dir)) == bag(expected)


def test_pdf_ingestion_matches_plain_text_ingestion(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    files = pq.read_table(f"{data_dir}/filing_files.parquet")
    pdfs = load_complete_pdfs(data_dir)
    contents = [
        "\f".join(pdfs[url]).encode() if url in pdfs else content
        for url, content in tuples(files, "file_url", "content")
    ]
    text_files = files.drop_columns("content").append_column(
        "content", pa.array(contents)
    )
    distribution_query = f"""
        WITH ai_risks AS (
            FROM ({loading_sql.EXTRACTED_MENTION_ROWS})
            SEMI JOIN ({documents_sql.DISTINCT_DOCUMENTS}) USING (file_url)
        )
        {analyses_sql.RISK_DISTRIBUTION}
    """
    for job, query in [
        (loading.ingest_mixed_formats, loading_sql.INGEST_DOCUMENTS),
        (loading.ingest_end_to_end, distribution_query),
    ]:
        expected = run_duckdb(query, data_dir, filing_files=text_files)
        assert_same_table(job(spark, data_dir).toArrow(), expected)
