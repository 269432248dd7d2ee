"""Pipeline that filters, deduplicates and redacts raw documents, then builds a sequence packing plan.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.llm.corpus import read_documents
from docfacts.llm.host_quality import drop_low_quality_documents
from docfacts.llm.near_duplicates import drop_near_duplicates
from docfacts.llm.pii import redact_documents
from docfacts.llm.queries import packing_plan
from docfacts.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the document-level or source-level quality checks."""
    return drop_low_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``. No documents are dropped."""
    redacted = redact_documents(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence of at most 4,096 tokens."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
