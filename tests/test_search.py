"""Tests for embeddings, exact search beyond its block size limits, and the approximate nearest neighbor index."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from docfacts.operators import scoring
from docfacts.operators.chunks import embed_chunks, hashing_embedder
from docfacts.operators.plugins import Model
from docfacts.plans.vector_index import VectorIndex
from docfacts.queries import knowledge, knowledge_sql
from docfacts.sources.inputs import read_input
from tests.support import (
    assert_same_table,
    configured,
    make_df,
    physical_plan,
    run_duckdb,
    tuples,
    load_unit_vectors,
)


def test_stored_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    chunks = (
        knowledge.chunk_embeddings(spark, data_dir)
        .orderBy("doc_id", "chunk_index")
        .toArrow()
    )
    columns = ["doc_id", "chunk_index", "chunk_text"]
    assert_same_table(
        chunks.select(columns),
        run_duckdb(knowledge_sql.TEXT_CHUNKS, data_dir).select(columns),
    )
    vectors = np.array(chunks["embedding"].to_pylist())
    doc_ids = chunks["doc_id"].to_numpy()
    assert set(chunks["n_dimensions"].to_pylist()) == {vectors.shape[1]} == {64}
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)

    def mean_cosine(shift, same_document):
        pair_mask = (doc_ids == np.roll(doc_ids, shift)) == same_document
        return (vectors * np.roll(vectors, shift, axis=0)).sum(axis=1)[pair_mask].mean()

    assert mean_cosine(1, True) > mean_cosine(len(vectors) // 2, False) + 0.1


def test_embedding_depends_only_on_text(spark):
    texts = ["Alpha beta.", "😀", "...", "alpha, BETA", "Alpha beta."]
    coalesced_rows = tuples(
        embed_chunks(make_df(spark, "chunk_text STRING", zip(texts)).coalesce(1))
    )
    assert coalesced_rows == tuples(
        embed_chunks(make_df(spark, "chunk_text STRING", zip(texts)))
    )
    assert (
        coalesced_rows[0][1]
        == coalesced_rows[3][1]
        == coalesced_rows[4][1]
        != coalesced_rows[1][1]
    )


def test_custom_embedder_is_used_and_errors_propagate(spark):
    embedder = Model(lambda device: lambda texts: [[1 / len(text)] for text in texts])
    assert tuples(
        embed_chunks(make_df(spark, "chunk_text STRING", [("ab",)]), embedder)
    ) == [("ab", [0.5])]
    with pytest.raises(PySparkException, match="cannot embed"):
        embed_chunks(make_df(spark, "chunk_text STRING", [("",)]), embedder).collect()


@pytest.mark.parametrize("too_many_questions", [False, True])
@pytest.mark.parametrize(
    "name", ["knowledge_search", "filtered_knowledge_search", "keyword_search"]
)
def test_hits_are_independent_of_block_and_batch_size(
    spark, odd_dir, monkeypatch, name, too_many_questions
):
    if too_many_questions:
        monkeypatch.setattr(scoring, "QUESTIONS_PER_BLOCK", 4)
        monkeypatch.setattr(scoring, "PASSAGES_PER_BLOCK", 3)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        hits = getattr(knowledge, name)(spark, odd_dir).toArrow()
    assert_same_table(hits, run_duckdb(getattr(knowledge_sql, name.upper()), odd_dir))


def load_stored_chunks(data_dir):
    """Return the chunks of all live pages joined to their facts, with IDs assigned by URL and chunk index."""
    query = f"""
        SELECT row_number() OVER (ORDER BY url, chunk_index) - 1 AS passage_id, url, chunk_index, subject_name,
               birth_date, chunk_text AS passage_text, string_split(url, '/')[4] AS page_type
        FROM ({knowledge_sql.LIVE_FACTS}) JOIN ({knowledge_sql.ARTICLE_CHUNKS}) USING (fetch_id) ORDER BY 1
    """
    return run_duckdb(query, data_dir)


def test_ask_knowledge_base_returns_top_keyword_hits_with_facts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    chunks = load_stored_chunks(data_dir)
    chunk_rows = tuples(
        chunks, "url", "subject_name", "birth_date", "chunk_index", "passage_text"
    )
    keyword_hits = tuples(
        run_duckdb(knowledge_sql.KEYWORD_SEARCH, data_dir, kb_passages=chunks)
    )
    hits = {hit[:-1] for hit in tuples(knowledge.ask_knowledge_base(spark, data_dir))}
    assert hits >= {
        (qid, rank, *chunk_rows[chunk_id])
        for qid, rank, chunk_id, _ in keyword_hits
        if rank <= 5
    }
    assert len(hits) == 5 * read_input(spark, data_dir, "kb_questions").count()


def test_hybrid_search_filters_ranks_and_fuses(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    embed = hashing_embedder().load("cpu")
    chunks = load_stored_chunks(data_dir)
    chunk_ids = {
        key: chunk_id
        for chunk_id, key in enumerate(tuples(chunks, "url", "chunk_index"))
    }
    vectors = embed(chunks["passage_text"].to_pylist())
    page_types = chunks["page_type"].to_numpy()
    birth_years = np.array(
        [
            birth_date.year if birth_date else np.nan
            for birth_date in chunks["birth_date"].to_pylist()
        ]
    )
    keyword_hits = sorted(
        tuples(run_duckdb(knowledge_sql.KEYWORD_SEARCH, data_dir, kb_passages=chunks))
    )
    hybrid_hits = knowledge.hybrid_knowledge_search(spark, data_dir).collect()
    in_exact_top_k = []

    for question_id, question, page_type, min_year, max_year, _ in tuples(
        read_input(spark, data_dir, "kb_questions")
    ):
        hits = {
            chunk_ids[hit.url, hit.chunk_index]: hit
            for hit in hybrid_hits
            if hit.question_id == question_id
        }
        keyword_ids, vector_ids, fused_ids = (
            [
                chunk_id
                for _, chunk_id in sorted(
                    (hit[rank_col], chunk_id)
                    for chunk_id, hit in hits.items()
                    if hit[rank_col]
                )
            ]
            for rank_col in ("keyword_rank", "vector_rank", "hit_rank")
        )
        eligible = (page_types == page_type) | (page_type is None)
        eligible &= (min_year is None or birth_years >= min_year) & (
            max_year is None or birth_years <= max_year
        )
        cosines = vectors @ embed([question])[0]
        assert all(
            eligible[n] and abs(hit.similarity - cosines[n]) < 1e-6
            for n, hit in hits.items()
        )
        expected_prefix = [
            chunk_id
            for qid, _, chunk_id, _ in keyword_hits
            if qid == question_id and eligible[chunk_id]
        ]
        assert keyword_ids[: len(expected_prefix)] == expected_prefix and len(
            vector_ids
        ) == min(10, eligible.sum())
        in_exact_top_k += [
            cosines[n] >= np.sort(cosines[eligible])[-len(vector_ids)] - 1e-6
            for n in vector_ids
        ]
        rrf_scores = {
            n: round(
                sum(
                    1 / (61 + ranking.index(n))
                    for ranking in (keyword_ids, vector_ids)
                    if n in ranking
                ),
                9,
            )
            for n in hits
        }
        assert fused_ids == sorted(hits, key=lambda n: (-rrf_scores[n], n))
    assert np.mean(in_exact_top_k) >= 0.95


def test_approximate_search_has_high_recall(spark, data_root, odd_dir):
    for data_dir in (f"{data_root}/sf0.01", f"{data_root}/sf0.1", odd_dir):
        exact_hits = sorted(
            tuples(run_duckdb(knowledge_sql.KNOWLEDGE_SEARCH, data_dir))
        )
        hits = sorted(tuples(knowledge.approx_knowledge_search(spark, data_dir)))
        assert [hit[:2] for hit in hits] == [hit[:2] for hit in exact_hits]
        assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
        questions, passages = (
            load_unit_vectors(data_dir, name)
            for name in ("kb_questions", "kb_passages")
        )
        assert all(
            abs(questions[q] @ passages[p] - similarity) < 1e-9
            for q, _, p, similarity in hits
        )
        min_similarity = {
            question_id: similarity for question_id, *_, similarity in exact_hits
        }
        assert (
            np.mean(
                [similarity >= min_similarity[q] - 1e-6 for q, _, _, similarity in hits]
            )
            >= 0.95
        )


def test_reopened_index_pushes_down_cell_filter(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    VectorIndex.build(read_input(spark, data_dir, "kb_passages"), str(tmp_path))
    hits_df = VectorIndex(spark, str(tmp_path)).search(
        read_input(spark, data_dir, "kb_questions").limit(2)
    )
    assert hits_df.count() == 20
    assert "PushedFilters: [In(cell" in physical_plan(hits_df)


def test_index_handles_mostly_duplicate_vectors(spark, tmp_path):
    passages_df = spark.range(900).selectExpr(
        "id AS passage_id",
        "'page' AS page_url",
        "array(1.0F, float(greatest(id - 897, 0))) AS embedding",
    )
    questions_df = make_df(
        spark, "question_id LONG, embedding ARRAY<FLOAT>", [(1, [1.0, 2.0])]
    )
    hits_df = VectorIndex.build(passages_df, str(tmp_path), dimensions=2).search(
        questions_df, k=4
    )
    assert sorted(tuples(hits_df, "hit_rank", "passage_id")) == [
        (1, 899),
        (2, 898),
        (3, 0),
        (4, 1),
    ]
