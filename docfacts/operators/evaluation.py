"""Evaluate classifier and extractor output against the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.operators.answers import class_page_numbers, latest_classifications
from docfacts.operators.joins import semi_join_keys, lookup_join
from docfacts.operators.lexicons import Rules
from docfacts.operators.pages import explode_pages
from docfacts.operators.partitions import shuffle_partitions
from docfacts.operators.records import mention_rows
from docfacts.sources.scratch import materialize

_CITED_PAGE = r"(?i)(?:p\.|page) *([0-9]+)"
_BLOCK_PAGES = 256


def check_citations(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Check whether each mention's description appears verbatim on the page it cites.

    Each mention is first joined to its cited page. The full document is searched only if that page
    does not match, in blocks of pages distributed across tasks.
    """
    description = F.col("risk_description")
    cited_page = F.col("cited_page")
    found_page = F.col("found_page")
    page_number = F.get(
        F.regexp_extract_all("citation", F.lit(_CITED_PAGE), 1), 0
    ).try_cast("int")
    key_cols = "parse_id", "mention_index", "file_url"
    mentions = materialize(
        mention_rows(records, "parse_id").select(
            *key_cols, description, page_number.alias("cited_page")
        ),
        "claims",
    )
    source_docs = semi_join_keys(documents, mentions.select("file_url").distinct())
    pages = materialize(
        explode_pages(source_docs).withColumn(
            "block", F.floor(F.col("page_number") / _BLOCK_PAGES)
        ),
        "pages",
    )

    joined = lookup_join(
        mentions,
        pages.withColumnRenamed("page_number", "cited_page"),
        ["file_url", "cited_page"],
    )
    is_confirmed = (description != "") & F.col("page_text").contains(description)
    checked = materialize(
        joined.select(
            *mentions.columns, F.when(is_confirmed, cited_page).alias("found_page")
        ),
        "claims",
    )
    unconfirmed = (
        checked.filter(found_page.isNull() & (description != ""))
        .select("file_url", description)
        .distinct()
    )
    search_results = materialize(
        _find_first_matching_pages(unconfirmed, pages), "searched"
    )

    verdict = (
        F.when(description.isNull() | (description == ""), "no_description")
        .when(found_page.isNotNull(), "confirmed")
        .when(F.col("has_pages").isNull(), "no_source")
        .when(F.col("first_page").isNotNull(), "elsewhere")
        .otherwise("not_quoted")
    )
    return lookup_join(checked, search_results, unconfirmed.columns).select(
        *key_cols,
        cited_page,
        verdict.alias("verdict"),
        F.coalesce(found_page, "first_page").alias("found_page")
    )


def _find_first_matching_pages(descriptions: DataFrame, pages: DataFrame) -> DataFrame:
    """For each ``(file_url, risk_description)``, find the ``first_page`` containing the description.

    Files without pages are omitted, so ``has_pages`` is true on every returned row.
    """
    pages = semi_join_keys(pages, descriptions.select("file_url").distinct())
    block_key = ["file_url", "block"]
    blocks = pages.groupBy(*block_key).agg(
        F.collect_list(F.struct("page_number", "page_text")).alias("pages")
    )
    candidates = lookup_join(
        descriptions, pages.select(*block_key).distinct(), ["file_url"], "inner"
    )
    matching_pages = F.filter(
        "pages", lambda page: page["page_text"].contains(F.col("risk_description"))
    )
    return (
        candidates.repartition(shuffle_partitions(descriptions), *block_key)
        .join(blocks.hint("merge"), block_key)
        .groupBy(*descriptions.columns)
        .agg(
            F.min(F.array_min(matching_pages["page_number"])).alias("first_page"),
            F.lit(True).alias("has_pages"),
        )
    )


def classifier_agreement(
    pages: DataFrame, classifications: DataFrame, rules: Rules
) -> DataFrame:
    """Compute a per-class confusion matrix of the lexicon rules against the service's latest classifications."""
    class_names = [page_class.name for page_class in rules.classes]
    # Reduce both sides to one entry per class before the join to avoid shuffling page text.
    rule_matches = rules.memberships(F.col("page_text"))
    service_pages = F.array(*map(class_page_numbers, class_names))
    rule_labels = rules.prepare(pages, F.array("page_text")).select(
        "file_url", "page_number", rule_matches.alias("rules")
    )
    service_labels = latest_classifications(classifications).select(
        "file_url", service_pages.cast("array<array<int>>").alias("listed")
    )
    rule_positive = F.col("rule")
    service_positive = F.array_contains(
        F.get("listed", F.col("position")), F.col("page_number")
    )
    counts = (
        rule_labels.join(service_labels, "file_url")
        .select(
            "page_number", "listed", F.posexplode("rules").alias("position", "rule")
        )
        .groupBy("position")
        .agg(
            F.count_if(rule_positive & service_positive).alias("both_pages"),
            F.count_if(rule_positive & ~service_positive).alias("rule_only_pages"),
            F.count_if(~rule_positive & service_positive).alias("service_only_pages"),
            F.count_if(~rule_positive & ~service_positive).alias("neither_pages"),
        )
    )
    classes = pages.sparkSession.tvf.posexplode(
        F.lit(class_names).cast("array<string>")
    )
    true_positives = F.col("both_pages")
    return (
        classes.toDF("position", "page_class")
        .join(counts, "position", "left")
        .drop("position")
        .fillna(0)
        .withColumn(
            "rule_precision",
            F.try_divide(true_positives, true_positives + F.col("rule_only_pages")),
        )
        .withColumn(
            "rule_recall",
            F.try_divide(true_positives, true_positives + F.col("service_only_pages")),
        )
    )
