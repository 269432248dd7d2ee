"""Deduplicate, rank and number rows without moving an entire group or result into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfacts.functions.binding import large_literal
from docfacts.sources.scratch import checkpoint


def ascending(*col_names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in col_names]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values."""
    return _one_per_key(df, keys, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the smallest ``order_by`` values."""
    return _one_per_key(df, keys, order_by, F.min_by)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Each input partition is limited to ``k`` rows per group before the final ranking. Spark does this
    automatically up to ``windowGroupLimitThreshold``; for a larger ``k`` it is done explicitly.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def take_top_k(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(df.withColumn("_part", F.spark_partition_id()), *keys, "_part")
    return take_top_k(df.drop("_part"), *keys)


def sort_with_skew(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort on skewed keys, breaking ties by partition ID so equal keys can span several partitions."""
    with_partition_id = df.withColumn("_part", F.spark_partition_id())
    return with_partition_id.orderBy(*order_by, "_part").drop("_part")


def with_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers to a sorted DataFrame.

    Rows are numbered within each partition and then offset. Only one summary row per partition is
    collected to the driver.
    """
    numbered = checkpoint(
        sorted_df.withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        numbered.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_row_number = 1
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += n_rows
    offset = F.get(large_literal(offsets, "array<bigint>"), F.col("_part"))
    return numbered.select(
        (F.col("_id") + offset).alias(output_col), *sorted_df.columns
    )
