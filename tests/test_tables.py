import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from docfacts.sources import files, scratch
from docfacts.sources.json_records import (
    print_json_array,
    read_json_records,
    write_json_records,
)
from docfacts.sources.tables import Table, TableNotFoundError, TableSpec
from tests.support import bag, make_df

TABLE_SPEC = TableSpec(
    "notes", "key STRING, value INT", merge_key=("key",), sort_by=("value",)
)


@pytest.fixture
def table(spark, tmp_path):
    return Table.create(spark, str(tmp_path / "a database"), TABLE_SPEC)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, TABLE_SPEC.schema, values)


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert table.read().count() == 0


def test_missing_table_raises_error(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        Table(spark, str(tmp_path), "notes")


def test_create_preserves_existing_rows_and_schema(spark, tmp_path, table, rows):
    values = [("", 1), ("", 1), (None, None)]
    table.append(rows(*values))
    reopened_table = Table.create(
        spark, str(tmp_path / "a database"), TableSpec("NOTES", "other INT")
    )
    assert bag(reopened_table.read()) == bag(values)


def test_append_is_idempotent_per_run_id(table, rows):
    assert table.append(rows(("a", 1)), "nightly") == table.append(
        rows(("a", 2)), "nightly"
    )
    assert bag(table.read()) == [("a", 1)]
    with pytest.raises(ValueError):
        table.append(rows(), "../elsewhere")


def test_writer_skips_directory_listing_after_first_write(table, rows):
    table.append(rows(("a", 0)))
    with patch.object(files, "list_names", wraps=files.list_names) as list_names_spy:
        table.rewrite(rows(("a", 1)))
        table.append(rows(("b", 2)))
        assert bag(table.read()) == bag(rows(("a", 1), ("b", 2)))
    assert not list_names_spy.called


def test_interleaved_commits_are_visible_to_both_writers(spark, tmp_path, table, rows):
    other_writer = Table(spark, str(tmp_path / "a database"), TABLE_SPEC.name)
    loads = [
        writer.append(rows(("a", n)), f"run-{n}")
        for n, writer in enumerate([table, other_writer] * 2)
    ]
    assert [load.number for load in loads] == [1, 2, 3, 4]
    assert table.append(rows(("a", 9)), "run-3") == loads[3]
    assert table.loads() == other_writer.loads() == loads


def test_merge_upserts_and_deletes_rows(table, rows):
    table.append(rows(("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)))
    snapshot_df = table.read()
    table.merge(rows(("a", 5), ("d", 6)), rows(("a", 0), ("b", 0), ("d", 0), (None, 0)))
    table.append(rows(("b", 7)))
    last_merge_load = table.merge(rows(("d", 8)), rows(("d", 0)))
    expected = [("a", 5), ("b", 7), ("c", 3), ("d", 8)]
    assert bag(table.read()) == expected
    compacted_load = table.compact()
    assert bag(table.read()) == expected
    assert all(compacted_load.run_id in path for path in table.read().inputFiles())
    assert snapshot_df.count() == 5
    load_dirs = set(map(str, Path(table.path).glob("load=*")))
    assert set(table.unused_folders()) == load_dirs - {
        compacted_load.path,
        last_merge_load.path,
    }


def test_read_ignores_failed_and_uncommitted_writes(table, rows):
    table.append(rows(("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.rewrite(
            rows(("b", 2)).withColumn("value", F.raise_error("disk full")), "retried"
        )
    Path(table.rewrite(rows(("c", 3))).path, "_SUCCESS").unlink()
    assert bag(table.read()) == [("a", 1)]
    table.rewrite(rows(("b", 2)), "retried")
    assert bag(table.read()) == [("b", 2)]


def test_staged_data_is_written_to_scratch_root_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            scratch.get_scratch_root(spark).removeprefix("file:")
        )
    assert not path.parent.exists()


def test_json_round_trip_preserves_nulls_and_special_characters(spark, tmp_path, rows):
    values = [(None, None), ("", 0), ('"\\\r\n é😀\x00', 1)]
    write_json_records(rows(*values).toDF("KEY", "value"), str(tmp_path / "out"))
    assert any(
        '{"key":null,"value":null}' in f.read_text()
        for f in tmp_path.glob("out/part-*")
    )
    assert bag(
        read_json_records(spark, str(tmp_path / "out"), TABLE_SPEC.schema)
    ) == bag(values)


def test_print_json_array_outputs_all_rows(spark, rows, capsys):
    print_json_array(rows(("a", None)))
    assert capsys.readouterr().out == '[{"key":"a","value":null}]\n'
    print_json_array(spark.range(25_000))
    assert json.loads(capsys.readouterr().out) == [{"id": n} for n in range(25_000)]
