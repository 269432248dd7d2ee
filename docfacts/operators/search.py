"""Exact search over the knowledge base's passages for a batch of questions."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfacts.functions import vectors
from docfacts.functions.binding import with_column_no_pushdown
from docfacts.functions.text import tokens
from docfacts.operators.joins import lookup_join
from docfacts.operators.scoring import Scorer, as_matrix, top_k_passages
from docfacts.sources.scratch import checkpoint

# Scores are rounded to this many decimal places for ranking.
COSINE_DECIMALS = 9
BM25_DECIMALS = 6

# BM25 parameters for term frequency saturation and passage length normalization.
BM25_K1, BM25_B = 1.2, 0.75

# Optional question filters and the passage metadata columns they apply to.
FILTER_COLUMNS = ("page_type", "born_from", "born_to")
METADATA_COLUMNS = ("page_type", "born")

# Rank constant for reciprocal rank fusion (Cormack et al., 2009).
_RRF_RANK_CONSTANT = 60


def filter_valid_embeddings(
    df: DataFrame, dimensions: int = vectors.DIMENSIONS
) -> DataFrame:
    """Keep the rows whose ``embedding`` is a valid, non-zero vector."""
    return df.filter(vectors.is_valid_vector(F.col("embedding"), dimensions))


def vector_search(
    questions: DataFrame,
    passages: DataFrame,
    k: int = 10,
    dimensions: int = vectors.DIMENSIONS,
) -> DataFrame:
    """Return the top ``k`` passages for each question by cosine ``similarity``."""
    return top_k_passages(
        filter_valid_embeddings(questions, dimensions).select(
            "question_id", "embedding"
        ),
        filter_valid_embeddings(passages, dimensions).select(
            "passage_id", "page_url", "embedding"
        ),
        cosines,
        k,
        decimals=COSINE_DECIMALS,
    ).withColumnRenamed("score", "similarity")


def cosines(questions: pa.Table, passages: pa.Table) -> np.ndarray:
    """Compute the pairwise cosine similarity between question and passage embeddings."""

    def normalize_embeddings(table: pa.Table) -> np.ndarray:
        matrix = as_matrix(table["embedding"])
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    return normalize_embeddings(questions) @ normalize_embeddings(passages).T


def filtered_search(
    questions: DataFrame,
    passages: DataFrame,
    facts: DataFrame,
    k: int = 5,
    dimensions: int = vectors.DIMENSIONS,
) -> DataFrame:
    """Return the top ``k`` pages that match each question's page type and birth year filters.

    ``facts`` has one ``(url, subject_name, birth_date)`` row per eligible page. Each page is scored by
    its most similar passage. Filters apply before ranking, so excluded pages do not count toward ``k``.
    """
    pages = checkpoint(
        facts.select(F.col("url").alias("page_url"), "subject_name", "birth_date")
    )
    candidates = lookup_join(
        filter_valid_embeddings(passages, dimensions),
        pages.select("page_url", F.year("birth_date").alias("born")),
        ["page_url"],
        "inner",
    )
    hits = top_k_passages(
        filter_valid_embeddings(questions, dimensions).select(
            "question_id", "embedding", *FILTER_COLUMNS
        ),
        candidates.select("passage_id", "page_url", "embedding", "page_type", "born"),
        make_filtered_scorer(cosines),
        k,
        decimals=COSINE_DECIMALS,
        one_per_page=True,
    )
    return lookup_join(checkpoint(hits), pages, ["page_url"], "inner").select(
        "question_id",
        "hit_rank",
        "page_url",
        "passage_id",
        "subject_name",
        "birth_date",
        F.col("score").alias("similarity"),
    )


def make_filtered_scorer(scorer: Scorer) -> Scorer:
    """Wrap ``scorer`` to exclude passages whose ``page_type`` or ``born`` fails the question's ``FILTER_COLUMNS``."""
    return lambda questions, passages: np.where(
        _filter_mask(questions, passages), scorer(questions, passages), -np.inf
    )


def _filter_mask(questions: pa.Table, passages: pa.Table) -> np.ndarray:
    def to_floats(column: pa.ChunkedArray) -> np.ndarray:
        return column.cast(pa.float64()).to_numpy()

    def is_unset(name: str) -> np.ndarray:
        return questions[name].is_null().to_numpy()[:, None]

    # Nulls become NaN, which fails every comparison below.
    page_types = pc.unique(passages["page_type"])
    question_types, passage_types = (
        to_floats(pc.index_in(t["page_type"], page_types))
        for t in (questions, passages)
    )
    birth_years = to_floats(passages["born"])
    return (
        (is_unset("page_type") | (passage_types == question_types[:, None]))
        & (
            is_unset("born_from")
            | (birth_years >= to_floats(questions["born_from"])[:, None])
        )
        & (
            is_unset("born_to")
            | (birth_years <= to_floats(questions["born_to"])[:, None])
        )
    )


def keyword_search(
    questions: DataFrame, passages: DataFrame, k: int = 10, filtered: bool = False
) -> DataFrame:
    """Return the top ``k`` passages by BM25 ``score`` among those that share a token with each question.

    The first pass computes corpus statistics and the second scores passages. No postings are shuffled,
    so a token found in every passage costs no more than a rare one. If ``filtered``, hits must match
    the question's filters, but the statistics still cover all passages.
    """
    corpus = with_column_no_pushdown(passages, "tokens", tokens(F.col("passage_text")))
    filter_columns, metadata_columns = (
        (FILTER_COLUMNS, METADATA_COLUMNS) if filtered else ((), ())
    )
    corpus = corpus.filter(F.size("tokens") > 0).select(
        "passage_id", "page_url", "tokens", *metadata_columns
    )
    question_tokens = questions.select(
        "question_id",
        *filter_columns,
        F.explode(F.array_distinct(tokens(F.col("question")))).alias("token")
    )
    # Add an empty sentinel token to every passage so that its row holds the corpus-wide statistics.
    passage_tokens = F.explode(F.array_append(F.array_distinct("tokens"), "")).alias(
        "token"
    )
    vocabulary = question_tokens.select(
        F.explode(F.array("token", F.lit(""))).alias("token")
    ).distinct()
    token_stats = checkpoint(
        corpus.select(passage_tokens, F.size("tokens").alias("length"))
        .groupBy("token")
        .agg(F.count("*").alias("holders"), F.avg("length").alias("mean_length"))
        .join(vocabulary, "token", "left_semi")
    )
    _, n_passages, mean_length = token_stats.filter(F.col("token") == "").first() or (
        "",
        0,
        1.0,
    )
    doc_freq = F.col("holders")
    idf = F.log(1 + (n_passages - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    weighted_questions = (
        lookup_join(question_tokens, token_stats, ["token"], "inner")
        .groupBy("question_id", *filter_columns)
        .agg(F.sort_array(F.collect_list(F.struct("token", idf))).alias("terms"))
    )
    bm25 = partial(_bm25, mean_length=mean_length)
    scorer = make_filtered_scorer(bm25) if filtered else bm25
    return top_k_passages(
        weighted_questions, corpus, scorer, k, decimals=BM25_DECIMALS
    ).drop("page_url")


def fuse_rankings(
    keyword_hits: DataFrame, vector_hits: DataFrame, vector_weight: float = 1.0
) -> DataFrame:
    """Merge both result sets, with ``hit_rank`` from reciprocal rank fusion of ``keyword_rank`` and ``vector_rank``."""
    join_keys = ["question_id", "passage_id"]
    rankings = {"keyword_rank": keyword_hits, "vector_rank": vector_hits}
    left, right = (
        hits.select(*join_keys, F.col("hit_rank").alias(name))
        for name, hits in rankings.items()
    )
    keyword_score, vector_score = (
        F.coalesce(1 / (_RRF_RANK_CONSTANT + F.col(name)), F.lit(0.0))
        for name in rankings
    )
    rrf_score = F.round(keyword_score + vector_weight * vector_score, COSINE_DECIMALS)
    window = Window.partitionBy("question_id").orderBy(rrf_score.desc(), "passage_id")
    return left.join(right, join_keys, "full").withColumn(
        "hit_rank", F.row_number().over(window)
    )


def _bm25(questions: pa.Table, passages: pa.Table, mean_length: float) -> np.ndarray:
    question_terms = questions["terms"].combine_chunks()
    passage_tokens = passages["tokens"].combine_chunks()
    terms = question_terms.flatten()
    n_passages = len(passages)
    vocabulary = terms.field("token").unique()

    # Build the batch's postings for the vocabulary, sorted by token and then by passage.
    token_ids = (
        pc.index_in(passage_tokens.flatten(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    posting_keys = (
        token_ids * n_passages + pc.list_parent_indices(passage_tokens).to_numpy()
    )
    posting_keys, term_freqs = np.unique(
        posting_keys[token_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(posting_keys, np.arange(len(vocabulary) + 1) * n_passages)
    passage_indices = posting_keys % n_passages
    relative_lengths = (
        passage_tokens.value_lengths().to_numpy()[passage_indices] / mean_length
    )
    tf_weights = (
        (BM25_K1 + 1)
        * term_freqs
        / (term_freqs + BM25_K1 * (1 - BM25_B + BM25_B * relative_lengths))
    )

    scores = np.zeros((len(questions), n_passages))
    for question_index, token_id, idf in zip(
        pc.list_parent_indices(question_terms).to_numpy(),
        pc.index_in(terms.field("token"), vocabulary).to_numpy(),
        terms.field("rarity").to_numpy(),
    ):
        postings = slice(offsets[token_id], offsets[token_id + 1])
        scores[question_index, passage_indices[postings]] += idf * tf_weights[postings]
    return np.where(scores > 0, scores, -np.inf)
