"""Data quality checks for the stored tables: constraint validation and cross-table reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.operators.records import with_listed_mentions
from docfacts.schemas import (
    FILING_SCHEMA,
    MENTION_SCHEMA,
    MENTION_COLUMN_LENGTHS,
    MENTION_ROW_SCHEMA,
    RISK_CATEGORIES,
    required_fields,
)


def profile_mentions(mentions: DataFrame) -> DataFrame:
    """Compute control totals per fiscal year for validating a copy of the table."""
    return mentions.groupBy("fiscal_year").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("file_url").alias("n_files"),
        F.count_if(F.col("risk_description").isNull()).alias("null_descriptions"),
        F.coalesce(F.sum(F.length("risk_description")), F.lit(0)).alias(
            "description_chars"
        ),
    )


def compare_mention_counts(filings: DataFrame) -> DataFrame:
    """Compare each filing row's reported mention count with the number of mentions it lists."""
    reported_count = F.col("num_ai_risk_mentions")
    listed_count = F.col("listed_mentions")
    status = (
        F.when(reported_count == listed_count, "match")
        .when(reported_count > listed_count, "over")
        .when(reported_count < listed_count, "under")
        .otherwise("unknown")
    )
    return with_listed_mentions(filings).select(
        "file_url",
        "company_name",
        reported_count.alias("reported_mentions"),
        listed_count,
        status.alias("count_status"),
    )


def find_mention_violations(mentions: DataFrame) -> DataFrame:
    """Return one row per violation: a missing required value, an overlong value or an unknown category."""

    def build_check(col_name: str, violation: str, condition: Column) -> Column:
        details = F.struct(
            F.lit(col_name).alias("column_name"),
            F.lit(violation).alias("violation"),
            F.length(col_name).alias("value_length"),
        )
        return F.when(condition, details)

    def is_too_long(col_name: str, limit: int) -> Column:
        # Byte length is O(1), so checking it first avoids counting characters for most values.
        return (F.octet_length(col_name) > limit) & (F.length(col_name) > limit)

    required_cols = {*required_fields(FILING_SCHEMA), *required_fields(MENTION_SCHEMA)}
    checks = [
        *(
            build_check(c, "missing", F.col(c).isNull())
            for c in MENTION_ROW_SCHEMA.names
            if c in required_cols
        ),
        *(
            build_check(c, "too_long", is_too_long(c, limit))
            for c, limit in MENTION_COLUMN_LENGTHS.items()
        ),
        build_check(
            "risk_category",
            "unknown_category",
            ~F.col("risk_category").isin(*RISK_CATEGORIES),
        ),
    ]
    return (
        mentions.select(
            "file_url", "mention_index", F.explode(F.array(*checks)).alias("finding")
        )
        .filter(F.col("finding").isNotNull())
        .select("file_url", "mention_index", "finding.*")
    )


def reconcile_mention_counts(filings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Reconcile each document's row count in the mentions table with the mentions its filing rows list."""
    listed_count = F.col("listed_mentions")
    stored_count = F.col("mention_rows")
    expected_counts = (
        with_listed_mentions(filings)
        .groupBy("file_url")
        .agg(
            F.count("*").alias("filing_rows"),
            F.when(F.count(listed_count) == F.count("*"), F.sum(listed_count)).alias(
                "listed_mentions"
            ),
        )
    )
    actual_counts = mentions.groupBy("file_url").agg(F.count("*").alias("mention_rows"))
    status = (
        F.when(F.col("filing_rows") == 0, "orphan")
        .when(listed_count.isNull(), "unknown")
        .when(stored_count < listed_count, "missing")
        .when(stored_count > listed_count, "surplus")
        .otherwise("consistent")
    )
    return (
        expected_counts.join(actual_counts, "file_url", "full")
        .fillna(0, ["filing_rows", "mention_rows"])
        .select(
            "file_url",
            "filing_rows",
            stored_count,
            listed_count,
            status.alias("table_status"),
        )
    )


def find_inconsistent_flags(filings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the filing rows whose flag contradicts the stored mentions, per document and flag."""
    category = F.col("risk_category")
    flag_conditions = {
        "ai_risk_mentioned": F.lit(True),
        "regulatory_ai_risk": category == "Regulatory",
        "ai_competition_mentioned": category == "Competitive",
    }
    derived_flags = mentions.groupBy("file_url").agg(
        *(
            F.bool_or(condition).alias(f"supports_{flag}")
            for flag, condition in flag_conditions.items()
        )
    )
    # Three nullable flags give at most 27 groups per document, however many times it was loaded.
    reported_flags = filings.groupBy("file_url", *flag_conditions).count()
    comparisons = (
        F.struct(
            F.lit(flag).alias("flag_name"),
            F.col(flag).alias("reported"),
            F.coalesce(f"supports_{flag}", F.lit(False)).alias("supported"),
        )
        for flag in flag_conditions
    )
    return (
        reported_flags.join(derived_flags, "file_url", "left")
        .select("file_url", "count", F.inline(F.array(*comparisons)))
        .filter(F.col("reported") != F.col("supported"))
        .groupBy("file_url", "flag_name", "reported")
        .agg(F.sum("count").alias("filing_rows"))
    )
