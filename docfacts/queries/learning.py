"""Jobs that train models on the input tables or run inference with a user-supplied language model."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.operators import crawl, labels, prompting, themes, web
from docfacts.operators.answers import read_classified_pages
from docfacts.operators.batches import requested_urls
from docfacts.operators.clustering import cluster_passages
from docfacts.operators.joins import semi_join_keys
from docfacts.operators.lexicons import read_page_classes
from docfacts.operators.outcomes import filter_failed
from docfacts.operators.pages import explode_pages, parse_documents
from docfacts.operators.plugins import Model
from docfacts.plans import learning
from docfacts.plans.ingestion import ModelExtractor, ingest_files, ingest_urls
from docfacts.plans.quarantine import quarantine_failed_outcomes
from docfacts.presets.ai_risk import AI_RISK_RULES
from docfacts.queries.common import (
    create_empty_database,
    read_store,
    read_text_documents,
    read_stored_filings,
)
from docfacts.schemas import RISK_PAGE_CLASS
from docfacts.sources.inputs import read_input, read_repartitioned
from docfacts.sources.pdf import read_simple_pdf
from docfacts.sources.scratch import checkpoint, new_folder

# Hold out the most recent data from training for model evaluation.
HELD_OUT_FROM = datetime(2025, 7, 1, tzinfo=UTC)
HELD_OUT_YEAR = "2025"


def learn_page_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a risk page classifier on the document service's labels for older files, then score every page."""
    documents = read_text_documents(spark, data_dir).select(
        "file_url", "pages", (F.col("modified_at") >= HELD_OUT_FROM).alias("held_out")
    )
    pages = labels.labelled_pages(
        documents, read_input(spark, data_dir, "classify_results")
    )
    pages = checkpoint(pages)
    model_dir = new_folder(spark, "page-model")
    learning.train_page_model(pages.filter(~F.col("held_out")), model_dir)
    return learning.score_pages(pages, model_dir).select(
        "file_url", "page_number", "held_out", "service_label", "score", "predicted"
    )


def learn_risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on risk descriptions from earlier years, then predict a category for every description."""
    mentions = read_input(spark, data_dir, "ai_risks")
    descriptions = checkpoint(labels.labelled_descriptions(mentions, HELD_OUT_YEAR))
    model_dir = new_folder(spark, "category-model")
    learning.train_category_model(descriptions.filter(~F.col("held_out")), model_dir)
    return learning.propose_categories(descriptions, model_dir)


def passage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the knowledge base passages into 20 topics."""
    return cluster_passages(read_repartitioned(spark, data_dir, "kb_passages"), k=20)


def risk_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify recurring themes in the risk descriptions and return their prevalence by fiscal year."""
    mentions = read_input(spark, data_dir, "ai_risks")
    return themes.theme_trend(mentions, themes.assign_themes(mentions))


def model_classify_pages(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    """Classify every text or PDF page by prompting a language model with the class descriptions."""
    classes = read_page_classes(read_input(spark, data_dir, "page_class_specs"))
    documents = checkpoint(
        parse_documents(
            read_repartitioned(spark, data_dir, "filing_files"), read_simple_pdf
        )
    )
    outcomes = prompting.classify_with_model(
        explode_pages(documents), classes, model
    ).unionByName(
        filter_failed(documents).select("file_url", "reason", "detail"),
        allowMissingColumns=True,
    )
    return quarantine_failed_outcomes(
        outcomes, new_folder(spark, "page-classes")
    ).select("file_url", "page_number", F.explode("page_classes").alias("page_class"))


def model_extract_filings(
    spark: SparkSession, data_dir: str, model: Model
) -> DataFrame:
    """Extract filings from classified risk pages with a language model and load them into new tables."""
    classifications = read_input(spark, data_dir, "classify_results")

    def extract(files: DataFrame) -> DataFrame:
        risk_pages = read_classified_pages(files, classifications, read_simple_pdf)
        return prompting.extract_filings_with_model(checkpoint(risk_pages), model)

    database = create_empty_database(spark)
    ingest_files(database, read_repartitioned(spark, data_dir, "filing_files"), extract)
    return read_stored_filings(database)


def model_ingest_documents(
    spark: SparkSession, data_dir: str, model: Model
) -> DataFrame:
    """Ingest the requested filings, using a language model for both risk page classification and extraction."""
    classes = read_page_classes(read_input(spark, data_dir, "page_class_specs"))
    risk_page_class = next(
        spec for spec in classes + AI_RISK_RULES.classes if spec.name == RISK_PAGE_CLASS
    )
    urls = requested_urls(read_input(spark, data_dir, "ingest_requests"))
    database = create_empty_database(spark)
    extractor = ModelExtractor(model, risk_page_class, read_simple_pdf)
    ingest_urls(database, urls, read_store(spark, data_dir), extractor)
    return read_stored_filings(database)


def model_extract_facts(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    """Extract the birth date, highlights and key events from each live article with a language model."""
    fetches = read_repartitioned(spark, data_dir, "crawled_pages")
    pages = semi_join_keys(
        fetches, crawl.current_versions(fetches).select("fetch_id")
    ).filter(web.is_live())
    outcomes = prompting.extract_biographies_with_model(
        web.read_articles(pages, "body_text"), model
    )
    outcomes = outcomes.withColumnRenamed("url", "file_url")
    return quarantine_failed_outcomes(
        outcomes, new_folder(spark, "biographies")
    ).withColumnRenamed("file_url", "url")
