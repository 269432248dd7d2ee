"""Standard analyses of the filings and mentions tables.

Values are compared exactly as stored, duplicate rows are counted, and nulls sort last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.operators.ranking import ascending, sort_with_skew, top_per_group


def risk_distribution(mentions: DataFrame) -> DataFrame:
    """Count mentions and distinct companies per category, sorted by descending mention count."""
    return (
        mentions.filter(F.col("risk_category").isNotNull())
        .groupBy("risk_category")
        .agg(
            F.count("*").alias("total_mentions"),
            F.count_distinct("company_name").alias("companies_mentioning"),
        )
        .orderBy(F.desc("total_mentions"), "risk_category")
    )


def longest_descriptions(mentions: DataFrame, k: int = 3) -> DataFrame:
    """Return each company's top ``k`` mentions by description length. Ties never add extra rows."""
    with_length = mentions.withColumn(
        "description_length", F.length("risk_description").cast("long")
    )
    order_by = [
        F.desc_nulls_last("description_length"),
        *ascending("risk_description", "citation", "ticker", "risk_category"),
    ]
    return top_per_group(
        with_length, ["company_name"], order_by, k, "risk_rank"
    ).select(
        "company_name",
        "risk_rank",
        "ticker",
        "risk_category",
        "risk_description",
        "citation",
        "description_length",
    )


def operational_risks(mentions: DataFrame, category: str = "Operational") -> DataFrame:
    """Return each company's longest description in ``category``, sorted by company."""
    longest = longest_descriptions(
        mentions.filter(F.col("risk_category") == category), k=1
    )
    return longest.drop("risk_rank", "risk_category").orderBy(
        *ascending("company_name")
    )


def risk_evolution(mentions: DataFrame, fiscal_year: str = "2025") -> DataFrame:
    """Return all mentions in ``fiscal_year``, sorted by company and quarter."""
    detail_cols = ["risk_category", "risk_description", "citation"]
    year_mentions = mentions.filter(F.col("fiscal_year") == str(fiscal_year)).select(
        "company_name", "ticker", "fiscal_year", "fiscal_quarter", *detail_cols
    )
    return sort_with_skew(
        year_mentions,
        ascending("company_name", "fiscal_quarter", "ticker", *detail_cols),
    )


def risk_timeline(filings: DataFrame) -> DataFrame:
    """Aggregate filings, reported mentions and regulatory risk per fiscal period, in chronological order.

    ``num_filings`` counts distinct file names while the other metrics cover all rows, so the mean
    can differ from the total divided by ``num_filings``.
    """
    return (
        filings.groupBy("fiscal_year", "fiscal_quarter")
        .agg(
            F.count_distinct("source_file").alias("num_filings"),
            F.sum("num_ai_risk_mentions").alias("total_risk_mentions"),
            F.avg("num_ai_risk_mentions").alias("avg_risk_mentions_per_filing"),
            F.count_if("regulatory_ai_risk").alias("filings_with_regulatory_risk"),
        )
        .orderBy(*ascending("fiscal_year", "fiscal_quarter"))
    )


def risk_profiles(mentions: DataFrame) -> DataFrame:
    """Count mentions per company and category, sorted by company and descending frequency."""
    return (
        mentions.filter(F.col("risk_category").isNotNull())
        .groupBy("company_name", "ticker", "risk_category")
        .agg(F.count("*").alias("frequency"))
        .orderBy(
            *ascending("company_name"),
            F.desc("frequency"),
            *ascending("ticker", "risk_category")
        )
    )


def company_summary(filings: DataFrame) -> DataFrame:
    """Aggregate filing counts, mean reported mentions and flag counts per company, highest mean first."""
    return (
        filings.groupBy("company_name", "ticker")
        .agg(
            F.count("*").alias("total_filings"),
            F.avg("num_ai_risk_mentions").alias("avg_risk_mentions"),
            F.count_if("regulatory_ai_risk").alias("filings_with_regulatory_risk"),
            F.count_if("ai_competition_mentioned").alias(
                "filings_mentioning_competition"
            ),
            F.count_if("ai_investment_mentioned").alias(
                "filings_mentioning_investment"
            ),
        )
        .orderBy(
            F.desc_nulls_last("avg_risk_mentions"), *ascending("company_name", "ticker")
        )
    )
