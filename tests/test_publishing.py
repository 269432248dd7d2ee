from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from docfacts.plans import maintenance
from docfacts.plans.database import FilingsDatabase
from docfacts.plans.publishing import publish
from docfacts.queries.common import create_seeded_database
from docfacts.sources import copying, files
from tests.support import assert_same_table, make_df

TOTALS_QUERY = """
    SELECT file_url, fiscal_year, count(*) FILTER (is_filing) AS filing_rows,
           count(*) FILTER (is_filing IS NULL) AS mention_rows,
           sum(num_ai_risk_mentions)::BIGINT AS reported_mentions,
           coalesce(sum(length(risk_description)), 0)::BIGINT AS description_chars
    FROM (SELECT *, true AS is_filing FROM ai_risk_filings UNION ALL BY NAME FROM ai_risks)
    GROUP BY ALL
"""

# Synthetic test data: a duplicate row, an all-null row and a row with empty strings.
EDGE_CASE_ROWS = [
    {"file_url": "a", "fiscal_year": "2025", "company_name": "é😀"},
    {"file_url": "a", "fiscal_year": "2025", "company_name": "é😀"},
    {},
    {"file_url": "", "fiscal_year": ""},
]


@pytest.fixture
def database(spark, tmp_path):
    return FilingsDatabase.create(spark, str(tmp_path / "a data+base %41 #é"))


def append_to_both_tables(database, rows):
    tables = database.filings, database.mentions
    database.import_rows(
        *(
            make_df(database.spark, table.schema, rows).repartition(2)
            for table in tables
        )
    )


def assert_published(database, location):
    for table in (database.filings, database.mentions):
        table_dir = location / table.name
        assert_same_table(pq.read_table(table_dir), table.read().toArrow())
        assert (table_dir / "_SUCCESS").exists()


def read_parquet_bytes(directory):
    return {path.name: path.read_bytes() for path in Path(directory).glob("*.parquet")}


def test_publish_does_not_overwrite_unrelated_directory(spark, odd_dir, tmp_path):
    (tmp_path / "ai_risks").mkdir()
    with pytest.raises(FileExistsError):
        publish(create_seeded_database(spark, odd_dir), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["ai_risks"]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_publish_copies_single_load_table_without_rewriting(database, tmp_path, rows):
    location = tmp_path / "for read+ers %41 #é"
    append_to_both_tables(database, rows)
    for apply_change in (
        lambda: None,
        lambda: maintenance.deduplicate_tables(database),
        lambda: None,
    ):
        apply_change()
        with patch.object(
            DataFrameWriter, "parquet", side_effect=AssertionError("rows written again")
        ):
            publish(database, str(location))
        assert_published(database, location)
        for table in (database.filings, database.mentions):
            assert read_parquet_bytes(location / table.name) == read_parquet_bytes(
                table.loads()[0].path
            )
    assert not list((location / "_drafts").iterdir())


def test_publish_handles_tables_with_zero_or_multiple_loads(database, tmp_path):
    publish(database, str(tmp_path))
    assert_published(database, tmp_path)
    append_to_both_tables(database, EDGE_CASE_ROWS)
    append_to_both_tables(database, EDGE_CASE_ROWS)
    publish(database, str(tmp_path))
    assert_published(database, tmp_path)


def test_publish_excludes_tombstones_when_only_load_is_a_merge(
    spark, database, tmp_path
):
    df = make_df(spark, database.filings.schema, EDGE_CASE_ROWS)
    Path(database.filings.append(df).path, "_SUCCESS").unlink()
    database.filings.merge(df, df)
    publish(database, str(tmp_path))
    assert_published(database, tmp_path)


def test_publish_falls_back_to_rewrite_when_tasks_cannot_access_file(
    database, tmp_path
):
    append_to_both_tables(database, EDGE_CASE_ROWS)
    arrow_uri = files.arrow_uri
    with patch.object(
        files, "arrow_uri", lambda uri: arrow_uri(uri).replace("part-00000", "absent")
    ):
        publish(database, str(tmp_path))
    assert_published(database, tmp_path)
    assert (
        read_parquet_bytes(tmp_path / "ai_risks")
        .keys()
        .isdisjoint(read_parquet_bytes(database.mentions.loads()[0].path))
    )


def test_publish_falls_back_to_spark_writer_for_unsupported_scheme(database, tmp_path):
    append_to_both_tables(database, EDGE_CASE_ROWS)
    with patch.object(copying, "_SCHEMES", ()):
        publish(database, str(tmp_path))
    assert_published(database, tmp_path)
    assert not list((tmp_path / "_drafts").iterdir())
