"""Publish table snapshots as plain Parquet directories for readers that do not use this library."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.plans.database import FilingsDatabase
from docfacts.plans.parallel import run_concurrently
from docfacts.sources import files
from docfacts.sources.copying import try_copy
from docfacts.sources.tables import Table, new_run_id

# Only directories containing this marker file may be replaced.
_PUBLISH_MARKER = "_PUBLISHED"


def publish(database: FilingsDatabase, location: str) -> None:
    """Publish current snapshots to ``<location>/ai_risk_filings`` and ``<location>/ai_risks``.

    Both are written to staging directories and renamed into place, so readers never see a partial
    write. Previous snapshots are kept under ``_earlier`` for rollback. Raises ``FileExistsError``
    if a target directory exists without the publish marker.

    If a table consists of a single write, e.g. after compaction, its files are copied directly.
    Otherwise it is read and rewritten, which applies its merges and compacts small files.
    """
    spark, run_id = database.spark, new_run_id()
    tables = database.filings, database.mentions
    for table in tables:
        if files.exists(
            spark, target := f"{location}/{table.name}"
        ) and not files.exists(spark, f"{target}/{_PUBLISH_MARKER}"):
            raise FileExistsError(f"{target} is no earlier publication")

    def get_staging_dir(table: Table) -> str:
        return f"{location}/_drafts/{table.name}-{run_id}"

    def stage_snapshot(table: Table) -> None:
        if (data_files := table.plain_files()) and try_copy(
            spark, data_files, get_staging_dir(table)
        ):
            files.write_text(spark, f"{get_staging_dir(table)}/_SUCCESS", "")
        else:
            table.read().write.parquet(get_staging_dir(table))
        files.write_text(spark, f"{get_staging_dir(table)}/{_PUBLISH_MARKER}", "")

    database.finish_interrupted()
    run_concurrently(spark, *(partial(stage_snapshot, table) for table in tables))
    for table in tables:
        if files.exists(spark, target := f"{location}/{table.name}"):
            files.make_folder(spark, f"{location}/_earlier")
            files.move(spark, target, f"{location}/_earlier/{table.name}-{run_id}")
        files.move(spark, get_staging_dir(table), target)


def control_totals(filings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Total each table's rows, reported mentions and description length by file and fiscal year."""
    filing_rows = filings.select(
        "file_url",
        "fiscal_year",
        "num_ai_risk_mentions",
        F.lit(True).alias("is_filing"),
    )
    mention_rows = mentions.select(
        "file_url", "fiscal_year", F.length("risk_description").alias("n_chars")
    )
    return (
        filing_rows.unionByName(mention_rows, allowMissingColumns=True)
        .groupBy("file_url", "fiscal_year")
        .agg(
            F.count("is_filing").alias("filing_rows"),
            F.count_if(F.col("is_filing").isNull()).alias("mention_rows"),
            F.sum("num_ai_risk_mentions").alias("reported_mentions"),
            F.coalesce(F.sum("n_chars"), F.lit(0)).alias("description_chars"),
        )
    )
