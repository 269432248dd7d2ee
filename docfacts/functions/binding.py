"""Bind values in expressions, so that each is built, sent or computed only once."""

import json
import zlib
from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` bound to a lambda variable instead of being repeated."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def large_literal(value: list | dict, data_type: str) -> Column:
    """A large constant, passed to the JVM in one piece; ``lit`` would send it item by item."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def hashed_lookup(table: dict[str, object], key: Column, value_type: str) -> Column:
    """The value of a key in a constant table, or null. A plain map would be searched from end to end."""
    buckets = [{} for _ in range(len(table) + 1)]
    for name, value in table.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    bucket = (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
    return F.try_element_at(
        large_literal(buckets, f"array<map<string, {value_type}>>")[bucket], key
    )


def built_once(build: Callable) -> Callable:
    """Remember the expressions that a function builds from hashable arguments.

    A large expression takes thousands of calls into the JVM, which a stream would otherwise repeat
    for every micro-batch.
    """
    remembered = lru_cache(maxsize=32)(lambda context, *arguments: build(*arguments))
    return wraps(build)(
        lambda *arguments: remembered(SparkContext.getOrCreate(), *arguments)
    )


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but later filters on the column cannot compute it a second time.

    Catalyst pushes a filter below a projection by copying the projected expression into it. The
    output of a generator stops that, while filters on other columns still reach the scan.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
