"""Approximate distinct counts using compact HyperLogLog sketches that can be stored and merged later."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _hll_sketch(column_name: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name)),
        _HLL_LG_CONFIG_K,
    )


def summarize_mentions(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions into one mergeable summary per category and fiscal year."""
    return (
        mentions.filter(F.col("risk_category").isNotNull())
        .groupBy("risk_category", "fiscal_year")
        .agg(
            F.count("*").alias("mentions"),
            _hll_sketch("company_name").alias("companies"),
            _hll_sketch("risk_description").alias("descriptions"),
        )
    )


def estimate_distribution(summaries: DataFrame) -> DataFrame:
    """Merge summaries into per-year and all-years estimates. A year may have multiple summaries."""
    group_keys = ["risk_category", "fiscal_year"]
    merged_df = summaries.groupingSets([group_keys, group_keys[:1]], *group_keys).agg(
        (F.grouping("fiscal_year") == 1).alias("all_years"),
        F.sum("mentions").alias("total_mentions"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("approx_companies"),
        F.hll_sketch_estimate(F.hll_union_agg("descriptions")).alias(
            "approx_descriptions"
        ),
    )
    return merged_df.select(
        "risk_category",
        "all_years",
        "fiscal_year",
        "total_mentions",
        "approx_companies",
        "approx_descriptions",
    )
