"""Predefined queries over the corpus tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Large outputs are reported as digests. Call the operators directly for the token ids, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.llm import lexicon, packing, pii, warc
from docfacts.llm.batches import ID_TYPE
from docfacts.llm.byte_bpe import load_byte_bpe
from docfacts.llm.corpus import read_documents, read_table
from docfacts.llm.encoding import tokenizer_file
from docfacts.llm.host_quality import evaluate_document_quality
from docfacts.llm.minhash import MinHash
from docfacts.llm.near_duplicates import group_near_duplicates
from docfacts.llm.neighbours import nearest_neighbours
from docfacts.llm.pii_labelers import DETECTORS
from docfacts.llm.token_counts import count_tokens
from docfacts.llm.token_store import read_token_store, write_token_store
from docfacts.sources.scratch import new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
TOKEN_LIMIT = 512


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the rule-based and host-level filters."""
    return evaluate_document_quality(read_documents(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, excluding itself, for each vector with an id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token training sequences and return the position of each document chunk."""
    return packing_plan(read_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, split and pack ``docs``, returning each chunk's token id checksum, sequence and offset."""
    chunks = packing.tokenize_and_split(
        docs, tokenizer_file(WORD_TOKENIZER), end_id=1, capacity=SEQUENCE_TOKENS
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, token count and checksum."""
    folder = new_folder(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        folder,
        tokenizer_file(BYTE_TOKENIZER),
        end_id=2,
    )
    return read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking those that share at least 80% of their word bigrams."""
    return group_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document using a corpus lexicon, then hash the token ids and the decoded text."""
    docs = read_documents(spark, data_dir)
    vocabulary = load_byte_bpe(tokenizer_file(BYTE_TOKENIZER))
    return lexicon.round_trip(
        docs, vocabulary, lexicon.compile_lexicon(docs, vocabulary)
    ).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, and describe the records read back."""
    folder = new_folder(spark, "archives")
    warc.write_archives(
        warc.build_page_chunks(read_table(spark, data_dir, "pages")), folder
    )
    return warc.describe_records(warc.read_chunks(spark, folder))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts and digest, plus all its PII spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        ordered = F.array_sort(spans, lambda a, b: a["detector"] - b["detector"])
        return F.array_join(
            F.transform(
                ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pii.learn_spans(docs, keep_text=False).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS if detector.is_base),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir), load_byte_bpe(tokenizer_file(BYTE_TOKENIZER))
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
