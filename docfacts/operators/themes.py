"""Cluster risk descriptions into themes that are more granular than the risk categories.

Descriptions are mostly boilerplate around a few words that identify the risk, so clustering the raw text
would group them by sentence template. Terms are therefore weighted by how informative they are about the
category. Boilerplate is spread evenly across categories and gets a weight near zero.
"""

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docfacts.functions.dates import year_number
from docfacts.functions.text import tokens_and_bigrams
from docfacts.operators.clustering import fit_k_means
from docfacts.operators.joins import broadcast_lookup_join, lookup_join
from docfacts.operators.labels import labelled_descriptions
from docfacts.operators.ranking import top_per_group
from docfacts.schemas import RISK_CATEGORIES
from docfacts.sources.scratch import new_folder, materialize

# Pseudocount that smooths each term's category distribution toward the overall distribution.
_PRIOR_DESCRIPTIONS = 20

# Number of top-weighted terms considered when naming a theme.
_NUM_NAME_CANDIDATES = 12


def assign_themes(
    mentions: DataFrame, n_themes: int = 36, n_features: int = 2**14
) -> DataFrame:
    """Return ``(risk_description, theme_id, theme)`` for each distinct description.

    All terms are used, hashed into ``n_features`` buckets. ``theme`` lists the theme's top-weighted terms.
    """
    terms = F.array_distinct(tokens_and_bigrams(F.col("risk_description")))
    descriptions = materialize(
        labelled_descriptions(mentions).withColumns(
            {"text_id": F.monotonically_increasing_id(), "terms": terms}
        ),
        "descriptions",
    )
    terms_df = descriptions.select("text_id", F.explode("terms").alias("term"))
    weights = broadcast_lookup_join(
        terms_df, materialize(_term_weights(descriptions), "weights"), ["term"], "inner"
    )
    features_df = _unit_vectors(weights, n_features)
    if features_df.isEmpty():
        return descriptions.select(
            "risk_description", F.lit(0).alias("theme_id"), F.lit("").alias("theme")
        )
    assignments = (
        fit_k_means(features_df, n_themes, iterations=15)
        .transform(features_df)
        .drop("features")
    )
    assignments = materialize(assignments, "themes")

    term_scores = weights.join(assignments, "text_id").groupBy("cluster_id", "term")
    term_scores = term_scores.agg(
        F.round(F.sum(F.col("weight") / F.col("norm")), 6).alias("load")
    )
    top_terms = top_per_group(
        term_scores,
        ["cluster_id"],
        [F.desc("load"), "term"],
        _NUM_NAME_CANDIDATES,
        "rank",
    )
    candidates = sorted(top_terms.collect(), key=lambda row: row["rank"])
    names = [
        _build_theme_name([row for row in candidates if row.cluster_id == theme])
        for theme in range(n_themes)
    ]
    theme_id = F.coalesce("cluster_id", F.lit(0))
    return descriptions.join(assignments, "text_id", "left").select(
        "risk_description",
        theme_id.alias("theme_id"),
        F.get(F.lit(names), theme_id).alias("theme"),
    )


def _unit_vectors(weights: DataFrame, n_features: int) -> DataFrame:
    """Build each text's L2-normalized sparse ``features`` and original ``norm`` from ``(text_id, term, weight)``."""
    buckets = weights.repartition("text_id").groupBy(
        "text_id", F.pmod(F.hash("term"), F.lit(n_features)).alias("slot")
    )
    texts = (
        buckets.agg(F.max("weight").alias("weight"))
        .groupBy("text_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "weight"))).alias("entries"),
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
        )
    )
    values = F.transform("entries.weight", lambda weight: weight / F.col("norm"))
    vector_struct = F.struct(F.lit(0), F.lit(n_features), "entries.slot", values).cast(
        VectorUDT.sqlType().toNullable()
    )
    # Round-trip through Parquet: structs in the sparse vector storage layout can be read back as VectorUDT.
    spark = weights.sparkSession
    path = new_folder(weights.sparkSession, "features")
    texts.select("text_id", "norm", vector_struct.alias("features")).write.parquet(path)
    schema = (
        StructType()
        .add("text_id", "long")
        .add("norm", "double")
        .add("features", VectorUDT())
    )
    return spark.read.schema(schema).parquet(path)


def _term_weights(descriptions: DataFrame) -> DataFrame:
    """Compute each term's ``weight`` as the KL divergence of its category distribution from the overall one."""
    category_counts = [
        F.count_if(F.col("known_category") == name).alias(name)
        for name in RISK_CATEGORIES
    ]
    overall_counts = np.array(descriptions.agg(*category_counts).first()) + 1.0
    n_labelled = sum(map(F.col, RISK_CATEGORIES))
    # Start from a small epsilon so that terms get equal, non-zero weights when there are no labels.
    weight = F.lit(1e-6)
    for name, prior in zip(
        RISK_CATEGORIES, (overall_counts / overall_counts.sum()).tolist()
    ):
        smoothed_prob = (F.col(name) + _PRIOR_DESCRIPTIONS * prior) / (
            n_labelled + _PRIOR_DESCRIPTIONS
        )
        weight += smoothed_prob * F.log(smoothed_prob / prior)
    terms_df = descriptions.select("known_category", F.explode("terms").alias("term"))
    return (
        terms_df.groupBy("term")
        .agg(*category_counts)
        .select("term", weight.alias("weight"))
    )


def _build_theme_name(top_terms: list[Row]) -> str:
    """Join up to three top-weighted terms into a name, preferring bigrams and skipping terms that repeat a word."""
    candidates = [row.term for row in top_terms if row.load > top_terms[0].load / 2]
    selected_terms: list[str] = []
    for term in sorted(candidates, key=lambda term: -term.count(" ")):
        if set(term.split()).isdisjoint(" ".join(selected_terms).split()):
            selected_terms.append(term)
    return ", ".join(selected_terms[:3])


def theme_trend(mentions: DataFrame, themes: DataFrame) -> DataFrame:
    """Compute mention and company counts, most common category and share of mentions per theme and fiscal year.

    Mentions without a four-digit year are grouped under a null year.
    """
    year = F.col("fiscal_year")
    cleaned_df = mentions.withColumn(
        "fiscal_year", F.when(year_number(year).isNotNull(), year).otherwise("")
    )
    cleaned_df = cleaned_df.filter(F.col("risk_description") != "")
    valid_category = F.when(
        F.col("risk_category").isin(*RISK_CATEGORIES), F.col("risk_category")
    )
    yearly_stats = (
        lookup_join(cleaned_df, themes, ["risk_description"], "inner")
        .groupBy("theme_id", "theme", "fiscal_year")
        .agg(
            F.mode(valid_category, deterministic=True).alias("usual_category"),
            F.count("*").alias("mentions"),
            F.count_distinct("company_name").alias("companies"),
        )
    )
    yearly_totals = cleaned_df.groupBy("fiscal_year").agg(
        F.count("*").alias("year_total")
    )
    shares = yearly_stats.join(yearly_totals, "fiscal_year").select(
        *yearly_stats.columns,
        (F.col("mentions") / F.col("year_total")).alias("share_of_year")
    )
    return shares.withColumn("fiscal_year", F.nullif(year, F.lit("")))
