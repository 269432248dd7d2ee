"""Backfill, deduplicate, compact and inspect stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.operators.joins import semi_join_keys
from docfacts.operators.records import (
    mention_rows,
    salvage_records,
    with_listed_mentions,
)
from docfacts.plans.database import FILINGS, FilingsDatabase
from docfacts.plans.parallel import run_concurrently
from docfacts.sources.scratch import staged
from docfacts.sources.tables import TableWrite, Table


def backfill_mentions(database: FilingsDatabase) -> TableWrite:
    """Append mentions that are listed in filing rows but missing from the mentions table. Idempotent.

    If loads of the same file have conflicting versions of a mention, each version is appended once.
    """
    database.finish_interrupted()
    key_cols = ["file_url", "mention_index"]
    filings = database.filings.read()
    # Detect missing mentions by index alone, so only the affected files' mention arrays are exploded.
    expected_keys = (
        with_listed_mentions(filings)
        .filter(F.col("listed_mentions") > 0)
        .groupBy("file_url")
        .agg((F.max("listed_mentions") - 1).alias("last"))
        .select(
            "file_url", F.explode(F.sequence(F.lit(0), "last")).alias("mention_index")
        )
    )
    existing_keys = database.mentions.read().select(*key_cols).distinct()
    with staged(
        expected_keys.join(existing_keys, key_cols, "left_anti")
    ) as missing_keys:
        affected_filings = semi_join_keys(
            filings, missing_keys.select("file_url").distinct()
        )
        candidate_mentions = mention_rows(salvage_records(affected_filings))
        return database.mentions.append(
            semi_join_keys(candidate_mentions, missing_keys).distinct()
        )


def deduplicate_tables(database: FilingsDatabase) -> None:
    """Rewrite the filings and mentions tables to remove exact duplicate rows.

    Each table keeps its old rows until its rewrite completes, so an interruption causes no data loss.
    """

    def deduplicate(table: Table) -> None:
        table.rewrite(table.read().distinct())

    database.finish_interrupted()
    run_concurrently(
        database.spark,
        *(partial(deduplicate, t) for t in (database.filings, database.mentions))
    )


def compact(spark: SparkSession, location: str, table_name: str) -> list[str]:
    """Compact a table's writes into one and return the directories it no longer references."""
    table = Table(spark, location, table_name)
    if table.name == FILINGS.name:
        FilingsDatabase(spark, location).finish_interrupted()
    table.compact()
    return table.unused_folders()


def describe_table(table: Table) -> DataFrame:
    """Return one row per column: ``(table_name, column_name, data_type, row_count)``."""
    df = table.read()
    column_structs = (
        F.struct(F.lit(name).alias("column_name"), F.lit(data_type).alias("data_type"))
        for name, data_type in df.dtypes
    )
    return df.agg(F.count("*").alias("row_count")).select(
        F.lit(table.name).alias("table_name"),
        F.inline(F.array(*column_structs)),
        "row_count",
    )


def compare_row_counts(previous_df: DataFrame, table: Table) -> DataFrame:
    """Return previous and current row counts, and the current distinct file count, per fiscal year."""
    current_df = table.read().select(
        "fiscal_year", "file_url", F.lit(True).alias("is_present")
    )
    return (
        current_df.unionByName(
            previous_df.select("fiscal_year"), allowMissingColumns=True
        )
        .groupBy(F.lit(table.name).alias("table_name"), "fiscal_year")
        .agg(
            F.count_if(F.col("is_present").isNull()).alias("rows_before"),
            F.count("is_present").alias("rows_after"),
            F.count_distinct("file_url").alias("n_files"),
        )
    )
