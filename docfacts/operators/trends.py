"""Analyze risk disclosure distributions and trends by year, category and company.

Year comparisons only include rows whose ``fiscal_year`` is exactly four digits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfacts.functions.dates import format_year_label, year_number
from docfacts.functions.text import normalized, null_if_empty
from docfacts.operators.joins import lookup_join


def _filter_dated_mentions(mentions: DataFrame, *required_cols: str) -> DataFrame:
    """Add a numeric ``year`` and drop mentions where it or any of ``required_cols`` is null."""
    dated_mentions = mentions.withColumn("year", year_number(F.col("fiscal_year")))
    for name in (*required_cols, "year"):
        dated_mentions = dated_mentions.filter(F.col(name).isNotNull())
    return dated_mentions


def category_trend(mentions: DataFrame) -> DataFrame:
    """Compute each category's share of yearly mentions and its year-over-year growth."""
    dated_mentions = _filter_dated_mentions(mentions, "risk_category")
    category_counts = dated_mentions.groupBy("year", "risk_category").agg(
        F.count("*").alias("mentions"),
        F.count_distinct("company_name").alias("companies"),
    )
    yearly_totals = dated_mentions.groupBy("year").agg(F.count("*").alias("year_total"))
    previous_year_window = (
        Window.partitionBy("risk_category").orderBy("year").rangeBetween(-1, -1)
    )
    previous_mentions = F.sum("mentions").over(previous_year_window)
    return lookup_join(category_counts, yearly_totals, ["year"]).select(
        format_year_label(F.col("year")).alias("fiscal_year"),
        "risk_category",
        "mentions",
        "companies",
        (F.col("mentions") / F.col("year_total")).alias("share_of_year"),
        F.coalesce(previous_mentions, F.lit(0)).alias("previous_mentions"),
        (F.col("mentions") / previous_mentions - 1).alias("growth"),
    )


def emerging_risks(mentions: DataFrame, year: int = 2025) -> DataFrame:
    """Return the categories that each company mentions for the first time in ``year``.

    ``earlier_years`` counts the company's prior years, to distinguish new risks from new companies.
    """
    dated_mentions = _filter_dated_mentions(mentions, "company_name", "risk_category")
    key_cols = ["company_name", "risk_category"]
    prior_categories = (
        dated_mentions.filter(F.col("year") < year).select(*key_cols, "year").distinct()
    )
    year_counts = prior_categories.groupBy("company_name").agg(
        F.count_distinct("year").alias("earlier_years")
    )
    new_categories = (
        dated_mentions.filter(F.col("fiscal_year") == f"{year:04d}")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("mentions"),
            F.count_distinct("file_url").alias("n_files"),
        )
        .join(prior_categories, key_cols, "left_anti")
    )
    return lookup_join(new_categories, year_counts, ["company_name"]).fillna(
        0, "earlier_years"
    )


def statement_changes(mentions: DataFrame) -> DataFrame:
    """Count the distinct statements each company added, kept and dropped year over year.

    Matching ignores differences in case and whitespace. Both years must have statements.
    """
    description = F.col("risk_description")
    years = F.col("years")
    # Shuffle hashes instead of the full text. Each collected set holds at most 10,000 years.
    digest = F.unhex(F.sha2(normalized(description), 256))
    statement_years = (
        _filter_dated_mentions(mentions, "company_name")
        .filter(description.rlike(r"\S"))
        .groupBy("company_name", digest)
        .agg(F.collect_set("year").alias("years"))
    )
    affected_years = F.array_union(years, F.transform(years, lambda year: year + 1))
    in_current = F.array_contains(years, F.col("year"))
    in_previous = F.array_contains(years, F.col("year") - 1)
    return (
        statement_years.select(
            "company_name", years, F.explode(affected_years).alias("year")
        )
        .groupBy("company_name", F.col("year").alias("fiscal_year"))
        .agg(
            F.count_if(in_current & ~in_previous).alias("n_added"),
            F.count_if(in_current & in_previous).alias("n_kept"),
            F.count_if(~in_current & in_previous).alias("n_dropped"),
        )
        .filter(
            (F.col("n_kept") > 0) | ((F.col("n_added") > 0) & (F.col("n_dropped") > 0))
        )
        .withColumn("fiscal_year", format_year_label(F.col("fiscal_year")))
    )


def shared_statements(mentions: DataFrame, min_companies: int = 3) -> DataFrame:
    """Find statements shared by at least ``min_companies`` companies, normalizing case and whitespace."""
    description = F.col("risk_description")
    company = F.col("company_name")
    year = year_number(F.col("fiscal_year"))
    return (
        mentions.filter(description.rlike(r"\S") & company.rlike(r"\S"))
        .groupBy(normalized(description).alias("risk_statement"))
        .agg(
            F.count_distinct(normalized(company)).alias("companies"),
            F.count("*").alias("mentions"),
            format_year_label(F.min(year)).alias("first_year"),
            format_year_label(F.max(year)).alias("last_year"),
        )
        .filter(F.col("companies") >= min_companies)
    )


def severity_rollup(mentions: DataFrame) -> DataFrame:
    """Count mentions and companies by year, category and severity, with subtotals.

    ``detail_level`` is the number of grouping columns, from 3 down to 0 for the grand total.
    """
    rollup_cols = ["fiscal_year", "risk_category", "severity"]
    severity = F.coalesce(
        null_if_empty(F.lower(F.trim("severity_indicator"))), F.lit("unstated")
    )
    # Pre-aggregate so the rollup does not replicate every mention once per level.
    counts = (
        mentions.withColumn("severity", severity)
        .groupBy(*rollup_cols, "company_name")
        .count()
    )
    # A zero-count row ensures a grand total even for empty input.
    zero_count_row = mentions.sparkSession.range(0, 1, 1, 1).toDF("count")
    detail_level = len(rollup_cols) - sum(
        F.grouping(name).cast("int") for name in rollup_cols
    )
    return (
        counts.unionByName(zero_count_row, allowMissingColumns=True)
        .rollup(*rollup_cols)
        .agg(
            detail_level.alias("detail_level"),
            F.sum("count").alias("mentions"),
            F.count_distinct("company_name").alias("companies"),
        )
        .filter((F.col("mentions") > 0) | (F.col("detail_level") == 0))
        .select("detail_level", *rollup_cols, "mentions", "companies")
    )
