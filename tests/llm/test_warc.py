import gzip
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from docfacts.llm import queries
from docfacts.llm.queries_sql import ARCHIVED_PAYLOADS
from docfacts.llm.warc import (
    describe_records,
    build_page_chunks,
    read_chunks,
    write_archives,
)
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import (
    assert_same_table,
    timestamp_at,
    bag,
    make_df,
    run_duckdb,
    tuples,
)

SCHEMA = "page_id long, url string, html string"


def test_job_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = run_duckdb(
        ARCHIVED_PAYLOADS, data_dir, pages=pq.read_table(f"{data_dir}/pages.parquet")
    )
    assert_same_table(
        queries.warc_round_trip(spark, data_dir)
        .toArrow()
        .select(expected.column_names),
        expected,
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_edge_case_pages_match_reference_sql(
    spark, data_root, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("at_scale")
    # Synthetic payload and URL that mimic WARC headers.
    spoofed = (
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "http://a.test/ x\r\nWARC-Type: revisit",
    )
    payloads = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "y" * 128,
        spoofed[0],
        random_text(0, 3000),
    ] * 2 + ["hot" * 50] * 40
    rows = [
        (50 - n, [None, spoofed[1], "http://b.test/é"][n % 3], html)
        for n, html in enumerate(payloads)
    ]
    pages_df = make_df(spark, SCHEMA, [*rows, *rows[-2:], (None, None, "hot" * 50)])
    archive_dir = str(tmp_path / "an archive")
    write_archives(
        build_page_chunks(with_conflicting_columns(pages_df), chunk_bytes=64),
        archive_dir,
    )
    expected = run_duckdb(
        ARCHIVED_PAYLOADS, f"{data_root}/sf0.001", pages=pages_df.toArrow()
    )
    actual = describe_records(read_chunks(spark, archive_dir, chunk_bytes=33)).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)


def test_large_payload_streams_in_chunks_with_running_digests(spark, tmp_path):
    payload = random_text(0, 400_000).encode()
    pages_df = make_df(spark, SCHEMA, [(1, "http://a.test/", payload.decode())])
    write_archives(build_page_chunks(pages_df), str(tmp_path / "first"))
    write_archives(
        read_chunks(spark, str(tmp_path / "first"), 70_000), str(tmp_path / "copy")
    )
    chunks = read_chunks(spark, str(tmp_path / "copy")).collect()
    assert [(chunk.chunk_no, chunk.is_last) for chunk in chunks] == [
        (0, False),
        (1, False),
        (2, True),
    ]
    assert b"".join(chunk.data for chunk in chunks) == payload
    for chunk in chunks:
        assert (
            chunk.digest_so_far
            == hashlib.sha256(payload[: chunk.bytes_so_far]).hexdigest()
        )


def test_each_record_is_an_indexed_gzip_member(spark, tmp_path):
    pages_df = make_df(
        spark, SCHEMA, [(n, f"http://a.test/{n}", "p" * 100) for n in (1, 2)]
    ).coalesce(1)
    write_archives(build_page_chunks(pages_df, timestamp_at(0)), str(tmp_path / "out"))
    payloads_by_type = {}
    for record_id, file_name, offset, size in tuples(
        pq.read_table(tmp_path / "out" / "_index")
    ):
        record = gzip.decompress(
            (tmp_path / "out" / file_name).read_bytes()[offset : offset + size]
        ).decode()
        header, block = record.removesuffix("\r\n\r\n").split("\r\n\r\n", 1)
        fields = dict(
            line.split(": ", 1)
            for line in header.removeprefix("WARC/1.1\r\n").split("\r\n")
        )
        assert (fields["WARC-Record-ID"], fields["WARC-Date"]) == (
            record_id,
            "2026-04-01T00:00:00Z",
        )
        assert int(fields["Content-Length"]) == len(block)
        payloads_by_type[fields["WARC-Type"]] = block.split("\r\n\r\n")[1]
    assert payloads_by_type == {"response": "p" * 100, "revisit": ""}


def test_reads_third_party_archives_and_reports_corrupt_files(spark, tmp_path):
    # Synthetic archives, two of which are deliberately corrupted.
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(record)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:30]
    )
    (tmp_path / "junk.warc").write_bytes(b"not an archive")
    records_df = describe_records(read_chunks(spark, str(tmp_path)))
    results_df = records_df.selectExpr(
        "record_type", "payload_bytes", "substring_index(error, ':', 1)"
    )
    assert bag(results_df) == bag(
        [
            *[("resource", 5, None)] * 2,
            (None, None, "EOFError"),
            (None, None, "ValueError"),
        ]
    )


def test_write_fails_on_missing_chunks_and_empty_input_yields_no_records(
    spark, tmp_path
):
    chunks_df = build_page_chunks(
        make_df(spark, SCHEMA, [(1, None, "abcdef")]), chunk_bytes=2
    )
    with pytest.raises(PythonException, match="out of order"):
        write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path / "gap"))
    write_archives(
        build_page_chunks(make_df(spark, SCHEMA, [])), str(tmp_path / "none")
    )
    assert describe_records(read_chunks(spark, str(tmp_path / "none"))).isEmpty()
