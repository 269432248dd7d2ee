"""Corpus table readers and filters, and the text and word definitions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.functions.binding import let
from docfacts.operators.joins import broadcast_lookup_join
from docfacts.sources.inputs import repartition_if_needed

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if needed to use all cores."""
    return repartition_if_needed(
        read_table(spark, data_dir, "documents"), f"{data_dir}/documents.parquet"
    )


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def byte_chunks(data: Column, size: int) -> Column:
    """Split a binary column into ``size``-byte chunks; the last may be shorter. Empty input yields one chunk."""

    def split_into_chunks(binary: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(binary), F.lit(1)), F.lit(size)
        )
        return F.transform(
            starts, lambda start: F.substring(binary, start, F.lit(size))
        )

    return let(data, split_into_chunks)


def exclude_documents(
    docs: DataFrame, rejected: DataFrame, id_col: Column | str = "doc_id"
) -> DataFrame:
    """Drop all rows whose ``id_col`` matches a ``doc_id`` in ``rejected``, using a null-safe anti join."""
    return _filter_by_doc_ids(docs, rejected, id_col, "left_anti")


def keep_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``selected``; the complement of ``exclude_documents``."""
    return _filter_by_doc_ids(docs, selected, "doc_id", "left_semi")


def _filter_by_doc_ids(
    docs: DataFrame, doc_ids: DataFrame, id_col: Column | str, how: str
) -> DataFrame:
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct("doc_id").alias("key")
    keyed_docs = (
        docs.select(id_col, F.struct("*")).toDF("doc_id", "row").select(join_key, "row")
    )
    return broadcast_lookup_join(
        keyed_docs, doc_ids.select(join_key).distinct(), ["key"], how
    ).select("row.*")
