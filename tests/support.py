"""Shared helpers for building test data and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docfacts.operators import joins
from docfacts.session import configured
from docfacts.sources.inputs import INPUT_SCHEMAS
from docfacts.sources.tables import Table


@contextmanager
def large_table_paths(spark):
    """Force the large-table code paths by disabling broadcast joins and lowering the hot-key threshold."""
    with (
        patch.multiple(joins, MIN_HOT_ROWS=1, MAX_BROADCAST_BYTES=-1),
        configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


@contextmanager
def failing_once(table_name):
    """Make the next write to the named table raise an ``OSError``."""
    original_write = Table._write
    pending_failures = [table_name]

    def flaky_write(table, *args):
        if table.name in pending_failures:
            raise OSError(f"cannot write {pending_failures.pop()}")
        return original_write(table, *args)

    with patch.object(Table, "_write", flaky_write):
        yield
    assert not pending_failures


def run_duckdb(query, data_dir, **overrides):
    """Run a DuckDB query over the input tables, optionally overriding some with Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS.keys() - overrides.keys():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in overrides.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def make_df(spark, schema, rows):
    """Create a small DataFrame from tuples or dicts. Missing dict keys become nulls."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_input_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, INPUT_SCHEMAS[table_name], rows)


def evaluate_expression(spark, column_fn, values, data_type="string"):
    """Apply a Column-to-Column function to the values and return the results as a list."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(df["value"])).toArrow()[0].to_pylist()


def timestamp_at(minutes):
    """Return the timestamp ``minutes`` after 2026-04-01 00:00 UTC."""
    return datetime(2026, 4, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def tuples(rows, *columns):
    """Collect a DataFrame or Arrow table as tuples of Python values, preserving row order."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def bag(rows, *columns):
    """Return a DataFrame, Arrow table or list of tuples as sorted tuples for order-insensitive comparison."""

    def sort_key(row):
        return [
            f"{value:.6f}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(
        rows if isinstance(rows, list) else tuples(rows, *columns), key=sort_key
    )


def with_canonical_json(table, column):
    """Return the table with a JSON column normalized so that equal values compare equal as strings."""
    json_strings = [
        t and json.dumps(json.loads(t), sort_keys=True)
        for t in table[column].to_pylist()
    ]
    return table.set_column(
        table.column_names.index(column), column, pa.array(json_strings, pa.string())
    )


def assert_same_table(actual, expected, ordered=False):
    """Assert that two Arrow tables have the same columns, types and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    collect_rows = tuples if ordered else bag
    for actual_row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def physical_plan(rows):
    """Return the DataFrame's physical plan as a string."""
    with configured(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return rows._jdf.queryExecution().executedPlan().toString()


def load_unit_vectors(data_dir, table_name):
    """Load a table's valid embeddings, L2-normalized and keyed by the ID in its first column."""
    rows = tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))
    vectors = {row[0]: np.array(row[-1] or [], float) for row in rows}
    valid_vectors = {
        key: v
        for key, v in vectors.items()
        if len(v) == 64 and np.isfinite(v).all() and v.any()
    }
    return {
        key: vector / np.linalg.norm(vector) for key, vector in valid_vectors.items()
    }
