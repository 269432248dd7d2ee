"""Join helpers for skewed keys and for inputs of very different sizes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from docfacts.functions.binding import large_literal
from docfacts.operators.partitions import is_small, shuffle_partitions

# Keys with at most this many rows are never salted, regardless of their share of the table.
MIN_HOT_ROWS = 10_000

# Maximum measured size of a key table that can be broadcast.
MAX_BROADCAST_BYTES = 256 * 2**20

_ROW_OVERHEAD_BYTES = 64


def fits_broadcast(keys_df: DataFrame) -> bool:
    """Return whether a key table is small enough to broadcast. Runs a Spark job to measure it."""
    row_string = F.concat_ws(
        "", *(F.col(name).cast("string") for name in keys_df.columns)
    )
    row_bytes = F.octet_length(row_string) + _ROW_OVERHEAD_BYTES
    return (keys_df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to a table of distinct keys, shuffling only if the keys cannot be broadcast."""
    return broadcast_lookup_join(df, keys_df, keys_df.columns, "left_semi")


def broadcast_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, but measure the lookup and broadcast it if it fits, to avoid shuffling wide rows."""
    if is_small(df):
        return df.join(lookup, keys, how)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    return lookup_join(df, lookup, keys, how)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    *,
    n_rows: int | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    If either side is small enough to broadcast, skew does not matter. Otherwise, rows are counted
    per key to detect hot keys. Each hot key is salted in proportion to its row count, and only the
    lookup rows for those keys are replicated. ``n_rows`` is an optional upper bound on the row count;
    detection is skipped if it is too low for any key to be hot.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would show the repeated lookup rows")
    is_small_input = is_small(df) if n_rows is None else n_rows <= MIN_HOT_ROWS
    if (
        is_small_input
        or is_small(lookup)
        or not (hot_key_salts := _compute_hot_key_salts(df, keys))
    ):
        return df.join(lookup, keys, how)

    salts_by_hash = large_literal(
        hot_key_salts, "array<struct<_hash: bigint, _salts: int>>"
    )
    hot_keys = F.broadcast(df.sparkSession.tvf.inline(salts_by_hash))
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("_hash", F.xxhash64(*keys)).join(
            hot_keys, "_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_hash", "_salts")

    # Align the join key types so that equal keys hash to the same value on both sides.
    lookup = lookup.withColumns(
        {key: F.col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    # The partition ID spreads duplicate rows across salts, and the non-key columns spread rows from
    # the same partition. Both are stable across task retries.
    hash_cols = [
        f"`{f.name}`"
        for f in df.schema
        if f.name not in keys and _has_deterministic_hash(f.dataType)
    ]
    salt_hash = F.hash(*keys, *hash_cols).cast("long") + F.spark_partition_id()
    left = with_salt(
        df, F.when(n_salts > 1, F.pmod(salt_hash, n_salts)).otherwise(0).cast("int")
    )
    right = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _has_deterministic_hash(data_type: DataType) -> bool:
    """Return whether values of this type hash consistently when recomputed.

    Arrays and floating-point types are excluded because aggregates can produce them nondeterministically.
    """
    if isinstance(data_type, StructType):
        return all(_has_deterministic_hash(field.dataType) for field in data_type)
    return isinstance(
        data_type, IntegralType | StringType | BinaryType | DateType | TimestampType
    )


def _compute_hot_key_salts(df: DataFrame, keys: list[str]) -> list[dict]:
    """Return the hash and salt count of each key that exceeds a quarter of an average partition.

    The number of hot keys is at most four times the number of shuffle partitions.
    """
    max_hot_keys = 4 * shuffle_partitions(df)
    # The rollup adds a grand total row with a null hash.
    counts = df.select(F.xxhash64(*keys).alias("hash")).rollup("hash").count()
    candidates = counts.filter(F.col("count") > MIN_HOT_ROWS).orderBy(F.desc("count"))
    top_counts = dict(candidates.take(max_hot_keys + 1))
    threshold = top_counts.pop(None, 0) / max_hot_keys
    return [
        {"_hash": key, "_salts": math.ceil(n / threshold)}
        for key, n in top_counts.items()
        if n > threshold
    ]


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: list[str]
) -> DataFrame:
    """Prefilter a table before joining it to a batch, so unmatched rows are scanned but not shuffled.

    The result contains every existing row whose key is in the batch, and may contain others.
    """
    return (
        existing
        if is_small(existing)
        else semi_join_keys(existing, batch.select(*keys).distinct())
    )


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``existing``."""
    existing_keys = prefilter_by_batch_keys(existing.select(*keys), batch, keys)
    return batch.join(existing_keys.distinct(), keys, "left_anti")


def filter_new_or_updated_rows(
    batch: DataFrame, existing: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the rows of ``batch`` with a new key or a greater ``order_by`` value than the existing row.

    Both inputs must have at most one row per key.
    """
    version = F.struct(*order_by)
    existing_versions = prefilter_by_batch_keys(
        existing.select(*keys, version.alias("_stored")), batch, keys
    )
    is_newer = F.col("_stored").isNull() | (version > F.col("_stored"))
    return (
        batch.join(existing_versions, keys, "left")
        .filter(is_newer)
        .select(*batch.columns)
    )


def with_row_counts(
    df: DataFrame, children: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a ``name`` column with the number of ``children`` rows matching each row's key, or 0 if none."""
    counts = children.groupBy(key).agg(F.count("*").alias(name))
    joined = lookup_join(df, counts, [key])
    return joined.select(*df.columns, F.coalesce(name, F.lit(0)).alias(name))
