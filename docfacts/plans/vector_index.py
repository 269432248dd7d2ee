"""A persisted inverted file (IVF) index for approximate nearest neighbor search over passages.

Spherical k-means partitions the embeddings of n passages into about sqrt(n) cells. A search
compares each question with the cell centroids, then scans only the passages in the nearest cells.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.functions import vectors
from docfacts.functions.binding import large_literal
from docfacts.operators.clustering import nearest_centre, fit_spherical_k_means
from docfacts.operators.plugins import Model, apply_model
from docfacts.operators.scoring import top_k_passages
from docfacts.operators.search import (
    COSINE_DECIMALS,
    FILTER_COLUMNS,
    METADATA_COLUMNS,
    cosines,
    filter_valid_embeddings,
    make_filtered_scorer,
)
from docfacts.sources.scratch import checkpoint

# Minimum candidate passages per requested hit. Extra cells are probed until this is reached.
_CANDIDATES_PER_HIT = 30

_CELL_SCHEMA = "cell INT, n_passages BIGINT, centre ARRAY<DOUBLE>"
_ENTRY_SCHEMA = "cell INT, passage_id BIGINT, page_url STRING, embedding ARRAY<FLOAT>, page_type STRING, born INT"


def _fit_centroids(passages: DataFrame, dimensions: int) -> np.ndarray:
    """Fit the cell centroids on all passages and return them as unit-length row vectors."""
    n_passages = passages.count()
    if n_passages == 0:
        return np.empty((0, dimensions))
    return fit_spherical_k_means(passages, max(math.isqrt(n_passages), 2))


def _pair_by_cell(
    questions: pa.Table, entries: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """For each cell, yield the questions that probe it and its index entries."""
    cell_lists = questions["cells"].combine_chunks()
    probed_cells = cell_lists.flatten().to_numpy()
    question_indices = pc.list_parent_indices(cell_lists).to_numpy()
    entry_cells = entries["cell"].to_numpy()
    for cell in np.unique(entry_cells):
        yield questions.take(question_indices[probed_cells == cell]), entries.filter(
            entry_cells == cell
        )


class VectorIndex:
    """An IVF index stored in a folder as the Parquet tables ``cells`` and ``entries``."""

    def __init__(
        self, spark: SparkSession, folder: str, dimensions: int = vectors.DIMENSIONS
    ):
        """Open an index written by ``build``."""
        self.dimensions = dimensions
        self.cells = spark.read.schema(_CELL_SCHEMA).parquet(f"{folder}/cells")
        self.entries = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/entries")

    @classmethod
    def build(
        cls, passages: DataFrame, folder: str, dimensions: int = vectors.DIMENSIONS
    ) -> "VectorIndex":
        """Build an index in a new folder from all passages with a valid embedding."""
        valid_df = filter_valid_embeddings(passages, dimensions)
        valid_df = valid_df.select(
            "passage_id",
            "page_url",
            "embedding",
            *(c for c in METADATA_COLUMNS if c in valid_df.columns),
        )
        centroids = _fit_centroids(valid_df, dimensions)
        entries = checkpoint(
            valid_df.withColumn("cell", nearest_centre(F.col("embedding"), centroids))
        )
        # Range-partition by cell so a search can skip files for cells it does not probe. Including
        # passage_id in the partition key lets a skewed cell span several files.
        sorted_entries = entries.repartitionByRange(
            "cell", "passage_id"
        ).sortWithinPartitions("cell")
        sorted_entries.write.parquet(f"{folder}/entries")
        centroid = F.get(
            large_literal(centroids.tolist(), "array<array<double>>"), F.col("cell")
        )
        cells = entries.groupBy("cell").agg(F.count("*").alias("n_passages"))
        cells.withColumn("centre", centroid).write.parquet(f"{folder}/cells")
        return cls(passages.sparkSession, folder, dimensions)

    def search(
        self,
        questions: DataFrame,
        k: int = 10,
        probes: int | None = None,
        filtered: bool = False,
    ) -> DataFrame:
        """Return the top ``k`` hits as ``(question_id, hit_rank, passage_id, page_url, similarity)``.

        Cosine similarities are exact. Increasing ``probes`` improves recall; it defaults to 1.5 times
        the square root of the number of cells. If ``filtered``, hits must match the question's filters.
        """
        columns = "question_id", "embedding", *(FILTER_COLUMNS if filtered else ())
        valid_questions = filter_valid_embeddings(questions, self.dimensions).select(
            *columns
        )
        routed = apply_model(
            valid_questions, F.col("embedding"), self._router(k, probes), "array<int>"
        )
        routed = checkpoint(
            routed.select(*valid_questions.columns, F.col("output").alias("cells"))
        )
        probed_cells = [
            cell for (cell,) in routed.select(F.explode("cells")).distinct().collect()
        ]
        entries = self.entries.filter(F.col("cell").isin(probed_cells))
        scorer = make_filtered_scorer(cosines) if filtered else cosines
        hits = top_k_passages(
            routed, entries, scorer, k, decimals=COSINE_DECIMALS, pairing=_pair_by_cell
        )
        similarity = F.bround("score", COSINE_DECIMALS).alias("similarity")
        return hits.select(
            "question_id", "hit_rank", "passage_id", "page_url", similarity
        )

    def widening_search(self, questions: DataFrame, k: int = 10) -> DataFrame:
        """Repeat a filtered ``search`` with more probes until each question's top ``k`` hits converge.

        No fixed probe count is sufficient for highly selective filters or poorly clustered embeddings.
        """
        n_cells = self.cells.count()
        probes = math.ceil(2 * math.sqrt(n_cells))
        hits = checkpoint(self.search(questions, k, probes, filtered=True))
        converged_hits = []
        while probes < n_cells and not questions.isEmpty():
            probes *= 3
            new_hits = checkpoint(self.search(questions, k, probes, filtered=True))
            overlap_counts = (
                new_hits.join(hits, ["question_id", "passage_id"], "left_semi")
                .groupBy("question_id")
                .count()
            )
            converged_ids = overlap_counts.filter(F.col("count") == k)
            converged_hits.append(
                new_hits.join(converged_ids, "question_id", "left_semi")
            )
            hits, questions = (
                checkpoint(df.join(converged_ids, "question_id", "left_anti"))
                for df in (new_hits, questions)
            )
        return reduce(lambda acc, df: acc.union(df), converged_hits, hits)

    def _router(self, k: int, probes: int | None) -> Model:
        """Build a model that maps a question's embedding to the cells to probe.

        The cells table is small enough to collect to the driver.
        """
        cells = self.cells.collect()
        cell_ids, cell_sizes = (
            np.array([(c.cell, c.n_passages) for c in cells], np.int64).reshape(-1, 2).T
        )
        centroids = np.array([c.centre for c in cells]).reshape(-1, self.dimensions)
        probes = probes or math.ceil(1.5 * math.sqrt(len(cells)))

        def find_nearest_cells(embedding: list[float]) -> list[int]:
            order = np.argsort(-centroids @ embedding, kind="stable")
            min_probes = (
                np.searchsorted(cell_sizes[order].cumsum(), k * _CANDIDATES_PER_HIT) + 1
            )
            return cell_ids[order[: max(probes, min_probes)]].tolist()

        return Model.of(find_nearest_cells)
