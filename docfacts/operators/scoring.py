"""Top-k search that scores passages within each partition and shuffles only the local top hits.

Exact search has to score every passage for every question. Computing one score matrix per Arrow batch
avoids materializing the cross join as rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.operators.ranking import earliest_per_key, top_per_group

# Maps questions and passages to a score matrix, with -inf where a passage does not match.
Scorer = Callable[[pa.Table, pa.Table], np.ndarray]

# Maps questions and a passage batch to the (questions, passages) subsets to score together.
BatchPairer = Callable[[pa.Table, pa.Table], Iterable[tuple[pa.Table, pa.Table]]]

# Up to this many questions are sent to every task. Larger sets are searched in blocks of this size.
QUESTIONS_PER_BLOCK = 20_000
PASSAGES_PER_BLOCK = 200_000

# Maximum dimensions of a score matrix held in memory.
_MATRIX_ROWS, _MATRIX_COLUMNS = 256, 10_000

_HIT_COLUMNS = (
    "question_id BIGINT, passage_id BIGINT, page_url STRING, score DOUBLE, cost DOUBLE"
)


def top_k_passages(
    questions: DataFrame,
    passages: DataFrame,
    scorer: Scorer,
    k: int,
    *,
    decimals: int,
    one_per_page: bool = False,
    pairing: BatchPairer | None = None,
) -> DataFrame:
    """Return ``(question_id, hit_rank, passage_id, page_url, score)`` for each question's top ``k`` hits.

    Scores are compared at ``decimals`` places so floating-point noise does not affect ranking, and
    ties go to the lower ``passage_id``. With ``one_per_page``, only each page's best passage is ranked.
    ``pairing`` limits which passages each question is scored against.
    """

    def search_batches(
        question_table: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> pa.Table:
        top_hits = _build_hit_table([], [], [], [], [])
        for batch in _iter_slices(batches, _MATRIX_COLUMNS):
            batch = pa.Table.from_batches([batch])
            if one_per_page:
                batch = batch.sort_by("page_url")
            candidates = [
                _select_batch_candidates(
                    q_slice,
                    p_subset,
                    scorer(q_slice, p_subset),
                    k,
                    decimals,
                    one_per_page,
                )
                for q_subset, p_subset in (
                    pairing(question_table, batch)
                    if pairing
                    else [(question_table, batch)]
                )
                for q_slice in _iter_slices([q_subset], _MATRIX_ROWS)
            ]
            top_hits = _top_k_hits(
                pa.concat_tables([top_hits, *candidates]), k, one_per_page
            )
        return top_hits

    local_questions = questions.limit(QUESTIONS_PER_BLOCK + 1).toArrow()
    if len(local_questions) <= QUESTIONS_PER_BLOCK:
        hits = passages.mapInArrow(
            lambda batches: search_batches(local_questions, batches).to_batches(),
            _HIT_COLUMNS,
        )
    else:
        hits = _cogroup_blocks(questions, passages).applyInArrow(
            lambda q_block, p_block: search_batches(q_block, p_block.to_batches()),
            _HIT_COLUMNS,
        )

    order_by = ["cost", "passage_id"]
    if one_per_page:
        hits = earliest_per_key(hits, ["question_id", "page_url"], order_by)
    return top_per_group(hits, ["question_id"], order_by, k, "hit_rank").select(
        "question_id", "hit_rank", "passage_id", "page_url", "score"
    )


def _cogroup_blocks(questions: DataFrame, passages: DataFrame):
    """Cogroup every question block with every passage block, assigning blocks by a hash of the unique ID."""
    n_blocks = {
        "question_id": max(1, math.ceil(questions.count() / QUESTIONS_PER_BLOCK)),
        "passage_id": max(1, math.ceil(passages.count() / PASSAGES_PER_BLOCK)),
    }

    def group_by_block(df: DataFrame, id_column: str, other_id_column: str):
        return df.select(
            "*",
            F.pmod(F.hash(id_column), F.lit(n_blocks[id_column])).alias(
                f"{id_column}_block"
            ),
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_id_column] - 1))).alias(
                f"{other_id_column}_block"
            ),
        ).groupBy("question_id_block", "passage_id_block")

    return group_by_block(questions, "question_id", "passage_id").cogroup(
        group_by_block(passages, "passage_id", "question_id")
    )


def _iter_slices(batches: Iterable, size: int) -> Iterator:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _build_hit_table(*columns) -> pa.Table:
    names = ["question_id", "passage_id", "page_url", "score", "cost"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64()]
    return pa.table(list(columns), schema=pa.schema(zip(names, types)))


def _select_batch_candidates(
    questions: pa.Table,
    passages: pa.Table,
    scores: np.ndarray,
    k: int,
    decimals: int,
    one_per_page: bool,
) -> pa.Table:
    """Return the pairs that score at least as high as their question's k-th best hit in this batch."""
    costs = 0.0 - scores.round(decimals)
    ranking_costs = costs
    if one_per_page:
        page_ids = (
            passages["page_url"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        ranking_costs = np.minimum.reduceat(
            costs, np.flatnonzero(np.diff(page_ids, prepend=-1)), axis=1
        )
    kth_index = min(k, ranking_costs.shape[1]) - 1
    cutoff = np.partition(ranking_costs, kth_index, axis=1)[:, [kth_index]]
    rows, columns = np.nonzero((costs <= cutoff) & np.isfinite(costs))
    return _build_hit_table(
        questions["question_id"].take(rows),
        passages["passage_id"].take(columns),
        passages["page_url"].take(columns),
        scores[rows, columns],
        costs[rows, columns],
    )


def _top_k_hits(hits: pa.Table, k: int, one_per_page: bool) -> pa.Table:
    ranked_hits = hits.to_pandas().sort_values(["cost", "passage_id"])
    if one_per_page:
        ranked_hits = ranked_hits.drop_duplicates(["question_id", "page_url"])
    return hits.take(ranked_hits.groupby("question_id").head(k).index.to_numpy())


def as_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
