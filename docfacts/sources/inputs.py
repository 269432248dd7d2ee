"""Readers for the input tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from docfacts.schemas import FILING_ROW_SCHEMA, MENTION_ROW_SCHEMA
from docfacts.sources import files

INPUT_SCHEMAS = {
    "ingest_requests": (
        "request_id BIGINT, received_at TIMESTAMP, channel STRING, document_urls ARRAY<STRING>"
    ),
    "filing_files": "file_url STRING, modified_at TIMESTAMP, content_type STRING, content BINARY",
    "classify_results": (
        "parse_id STRING, request_id BIGINT, file_url STRING, finished_at TIMESTAMP,"
        " error_message STRING,"
        " page_classes ARRAY<STRUCT<page_class: STRING, page_numbers: ARRAY<INT>>>"
    ),
    "extraction_results": (
        "parse_id STRING, request_id BIGINT, file_url STRING, finished_at TIMESTAMP,"
        " structured_data ARRAY<STRING>"
    ),
    "ai_risk_filings": FILING_ROW_SCHEMA,
    "ai_risks": MENTION_ROW_SCHEMA,
    "page_class_specs": "page_class STRING, description STRING, lexicons ARRAY<STRING>",
    "lexicon_terms": "term_id BIGINT, lexicon STRING, term STRING, label STRING",
    "crawled_pages": (
        "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, redirect_to STRING,"
        " html STRING"
    ),
    "kb_passages": (
        "passage_id BIGINT, page_url STRING, page_type STRING, passage_text STRING,"
        " embedding ARRAY<FLOAT>"
    ),
    "kb_questions": (
        "question_id BIGINT, question STRING, page_type STRING, born_from INT, born_to INT,"
        " embedding ARRAY<FLOAT>"
    ),
    "documents": "doc_id BIGINT, text STRING",
}

# Typical size of a Parquet row group, the smallest unit that a scan task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def _input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(_input_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table that is expensive to process, repartitioning if needed to use all cores."""
    return repartition_if_needed(
        read_input(spark, data_dir, name), _input_path(data_dir, name)
    )


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition the scan of ``path`` only if it has too few files and row groups to use all cores."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    if files.total_bytes(spark, path) >= parallelism * _ROW_GROUP_BYTES:
        return df
    return df.repartition(parallelism)
