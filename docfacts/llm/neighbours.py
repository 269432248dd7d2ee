"""Maximum inner product search using multi-probe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

An extra coordinate gives all vectors the same norm, reducing the problem to nearest-neighbour search
(Bachrach et al., 2014). Each vector is hashed into one bucket per table. A query probes its own buckets
and those of perturbed keys, most likely first. Buckets are partitioned into cells, where vectors are
scored exactly against the queries that probe them. The top results are then merged across tables.

The key length and probe count are calibrated against exact results for a bounded sample of queries, so
recall holds for any data distribution. The more clustered the data, the less of it is scanned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.operators.joins import broadcast_lookup_join
from docfacts.operators.partitions import shuffle_partitions
from docfacts.operators.ranking import top_per_group
from docfacts.sources.scratch import materialize

N_TABLES = 8
TARGET_RECALL = 0.96
CALIBRATION_QUERIES = 200

# A task keeps about this many indexed vector components in memory at a time; queries are streamed.
TILE_COMPONENTS = 2**23

# To limit skew, a cell with more than this multiple of the average query count is split across tasks.
HOT_CELL_FACTOR = 4

_SLOT_WIDTH = 3.0
_BUCKET_ROWS = 16
_MAX_PROBES = 256
_ROWS_HELD = 256


@dataclass(frozen=True)
class HashFamily:
    """LSH tables, each using ``n_functions`` hashes ``floor((dot(a, x) + b) / width)`` with Gaussian ``a``.

    With no hash functions there is a single bucket, and the search is exact.
    """

    n_vectors: int
    dimensions: int
    max_norm: float
    n_tables: int = 1
    n_functions: int = 0
    n_probes: int = 1
    seed: int = 0

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to float64 matrix rows, zero-padded or truncated to the index's dimensions."""
        sizes = vectors.value_lengths().to_numpy()
        dense = np.zeros((len(vectors), sizes.max(initial=self.dimensions)))
        dense[np.arange(dense.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
        return dense[:, : self.dimensions]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each indexed vector in each table."""
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        projections, multipliers = self._project(scaled, extra_coord)
        return (np.floor(projections).astype(np.int64) * multipliers).sum(axis=2)

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most likely to contain a neighbour first.

        Each probe shifts some hash slots by one and is scored by the sum of squared distances to the
        boundaries crossed. Scores are additive, so the best probes can be built one function at a time.
        """
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        projections, multipliers = self._project(
            queries / np.where(norms > 0, norms, 1), np.zeros(len(queries))
        )
        shape = len(queries), self.n_tables, -1
        keys = (np.floor(projections).astype(np.int64) * multipliers).sum(
            axis=2, keepdims=True
        )
        scores = np.zeros(keys.shape)
        for slot_offset, multiplier in zip(
            np.moveaxis(projections % 1, 2, 0), multipliers.T
        ):
            costs = np.stack(
                [0 * slot_offset, slot_offset**2, (1 - slot_offset) ** 2], axis=2
            )
            scores = (scores[:, :, None] + costs[..., None]).reshape(shape)
            keys = (
                keys[:, :, None] + (multiplier[:, None] * [0, -1, 1])[..., None]
            ).reshape(shape)
            top_idx = scores.argsort(axis=2, kind="stable")[..., : self.n_probes]
            scores = np.take_along_axis(scores, top_idx, 2)
            keys = np.take_along_axis(keys, top_idx, 2)
        return keys

    def _project(
        self, vectors: np.ndarray, extra_coord: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        shape = (self.n_tables, self.n_functions)
        directions = rng.normal(size=(*shape, self.dimensions + 1)) / _SLOT_WIDTH
        projections = np.einsum(
            "nd,tfd->ntf", np.column_stack([vectors, extra_coord]), directions
        ) + rng.random(shape)
        return projections, rng.integers(2**63, size=shape)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    calibration_queries: int = CALIBRATION_QUERIES,
    n_tables: int = N_TABLES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` by inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the lower id,
    and a query never matches its own id. Rows with a null id are dropped, as are vectors that are null,
    zero, or contain a null or non-finite component. Shorter vectors are zero-padded. Duplicate ids keep
    only their highest score. Queries with fewer than ``k`` candidates fall back to exact search.
    """
    vectors = _select_valid_vectors(vectors, "vec_id")
    queries = _select_valid_vectors(queries, "query_id")
    norm_sq = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_vectors, dimensions, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(norm_sq))
    ).first()
    exact = HashFamily(n_vectors, dimensions or 1, max_norm or 1.0)
    family = calibrate(
        vectors,
        queries,
        k,
        replace(exact, n_tables=n_tables),
        target_recall,
        calibration_queries,
    )

    results = materialize(_search(vectors, queries, k, family), "neighbours")
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = queries.join(complete_ids, "query_id", "left_anti")
    if incomplete_queries.isEmpty():
        return results
    return results.join(complete_ids, "query_id", "left_semi").union(
        _search(vectors, incomplete_queries, k, exact)
    )


def calibrate(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    family: HashFamily,
    target_recall: float,
    sample_size: int,
) -> HashFamily:
    """Return the family with the longest keys, then the fewest probes, that meets the target recall on a sample."""
    exact = replace(family, n_tables=1)
    sample = materialize(
        queries.orderBy(F.xxhash64("query_id"))
        .limit(sample_size)
        .dropDuplicates(["query_id"]),
        "sample",
    )
    ground_truth = materialize(
        _search(vectors, sample, k, exact).select("query_id", "vec_id"), "truth"
    )
    # Safe to broadcast: the ground truth has at most k rows per sampled query.
    neighbours = (
        vectors.join(F.broadcast(ground_truth), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    if not len(neighbours):
        return exact
    sampled_queries = sample.toArrow().sort_by("query_id")
    query_idx = np.searchsorted(
        sampled_queries["query_id"].to_numpy(), neighbours["query_id"].to_numpy()
    )
    sampled_queries, neighbours = (
        family.matrix(t["vector"].combine_chunks())
        for t in (sampled_queries, neighbours)
    )

    for n_functions in range(int(math.log2(family.n_vectors / _BUCKET_ROWS)), 0, -1):
        candidate = replace(family, n_functions=n_functions, n_probes=_MAX_PROBES)
        probes, buckets = candidate.probes(sampled_queries), candidate.buckets(
            neighbours
        )
        is_hit = np.array(
            [
                (probes[i] == keys[:, None]).any(axis=0)
                for i, keys in zip(query_idx, buckets)
            ]
        )
        recalls = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
        if recalls[-1] >= target_recall:
            return replace(
                candidate, n_probes=int(np.searchsorted(recalls, target_recall)) + 1
            )
    return exact


def _select_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_rows = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long").alias(id_col), F.col("embedding").alias("vector")
    )


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, family: HashFamily
) -> DataFrame:
    """Return the top ``k`` matches in each query's probed buckets, salting skewed cells.

    A cell with too many vectors is split into slices, and one with too many queries into blocks. Each
    slice-block pair forms a *tile*. Any other cell is a single tile, so its vectors are not replicated.
    """
    vectors_per_tile = max(1, TILE_COMPONENTS // family.dimensions)
    n_cells = max(1, math.ceil(2 * family.n_vectors / vectors_per_tile))
    index = _assign_to_cells(
        vectors, lambda rows: family.buckets(family.matrix(rows))[..., None], n_cells
    )
    probes = materialize(
        _assign_to_cells(
            queries, lambda rows: family.probes(family.matrix(rows)), n_cells
        ),
        "visits",
    )
    queries_per_tile = max(
        1.0, HOT_CELL_FACTOR * probes.count() / (n_cells * family.n_tables)
    )

    def count_splits(df: DataFrame, split_size: float, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / split_size).alias(output_col)
        )

    cells = materialize(
        count_splits(index, vectors_per_tile, "slice").join(
            count_splits(probes, queries_per_tile, "block"), "cell"
        ),
        "cells",
    )

    def assign_tiles(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = broadcast_lookup_join(df, cells, ["cell"], "inner").withColumn(
            salt_col, F.pmod(F.xxhash64(id_col), salt_col)
        )
        salted = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return salted.select(
            F.xxhash64(*cells.columns), F.lit(df is probes), id_col, "vector", "keys"
        )

    tiles = assign_tiles(index, "vec_id", "slice", "block").union(
        assign_tiles(probes, "query_id", "block", "slice")
    )
    hits = (
        tiles.toDF("tile", "asks", "id", "vector", "keys")
        .repartition(shuffle_partitions(tiles), "tile")
        .sortWithinPartitions("tile", "asks")
        .mapInArrow(
            lambda batches: _rerank(batches, k, family),
            "query_id long, vec_id long, score double",
        )
    )
    merged = (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_per_group(merged, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_to_cells(df: DataFrame, key_fn, n_cells: int) -> DataFrame:
    """Emit each row once per cell it hashes to, with its ``keys`` in that cell. Each cell belongs to one table."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(i, _ROWS_HELD)
            for batch in batches
            for i in range(0, len(batch), _ROWS_HELD)
        ):
            keys = key_fn(chunk["vector"])
            row_idx, table_idx, _ = np.indices(keys.shape).reshape(3, -1)
            cells = table_idx * n_cells + (keys.ravel() >> 16) % n_cells
            order = np.lexsort((cells, row_idx))
            starts = np.flatnonzero(
                np.diff(row_idx, prepend=-1) | np.diff(cells[order], prepend=-1)
            )
            key_lists = pa.ListArray.from_arrays(
                np.append(starts, keys.size), keys.ravel()[order]
            )
            assigned = chunk.take(row_idx[starts]).append_column(
                "cell", pa.array(cells[order][starts])
            )
            yield assigned.append_column("keys", key_lists)

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    return df.mapInArrow(assign_batches, f"{input_schema}, cell long, keys array<long>")


def _rerank(
    batches: Iterator[pa.RecordBatch], k: int, family: HashFamily
) -> Iterator[pa.RecordBatch]:
    """Index each tile's vectors in memory, then score its queries in batches. Vectors must precede queries."""

    def iter_runs() -> Iterator[tuple]:
        for batch in batches:
            tiles, is_query = (
                batch[name].to_numpy(zero_copy_only=False) for name in ("tile", "asks")
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(tiles) | np.diff(is_query)) + 1, len(batch)]
            ):
                yield (tiles[start], is_query[start]), batch[start:end]

    index_by_tile = {}
    for (tile, is_query), chunks in groupby(iter_runs(), itemgetter(0)):
        if not is_query:
            index_by_tile = {
                tile: _BucketIndex(
                    pa.concat_batches([chunk for _, chunk in chunks]), family
                )
            }
        elif tile in index_by_tile:
            yield from (index_by_tile[tile].best(chunk, k) for _, chunk in chunks)


class _BucketIndex:
    """An in-memory index of one tile's vectors, sorted by bucket key."""

    def __init__(self, batch: pa.RecordBatch, family: HashFamily):
        batch = batch.take(batch["keys"].flatten().to_numpy().argsort())
        self._keys = batch["keys"].flatten().to_numpy()
        self._ids = batch["id"].to_numpy()
        self._family = family
        self._vectors = family.matrix(batch["vector"])
        self._n_repeated_ids = len(batch) - len(np.unique(self._ids))

    def best(self, batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top ``k`` distinct ids from the probed buckets for each query in the batch."""
        queries = self._family.matrix(batch["vector"])
        limit = k + self._n_repeated_ids
        hits = []
        for query_id, query, probes in zip(
            batch["id"].to_numpy(), queries, batch["keys"].to_numpy(False)
        ):
            starts = np.searchsorted(self._keys, probes)
            sizes = np.searchsorted(self._keys, probes, "right") - starts
            row_idx = np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(
                sizes.sum()
            )
            row_idx = row_idx[self._ids[row_idx] != query_id]
            # Unlike a matrix product, einsum sums in a fixed order, so identical vectors tie exactly.
            vec_ids = self._ids[row_idx]
            scores = np.einsum("nd,d->n", self._vectors[row_idx], query)
            if len(row_idx) > limit:
                meets_cutoff = scores >= np.partition(scores, -limit)[-limit]
                vec_ids = vec_ids[meets_cutoff]
                scores = scores[meets_cutoff]
            top_idx = np.lexsort((vec_ids, -scores))[:limit]
            top_idx = top_idx[
                np.sort(np.unique(vec_ids[top_idx], return_index=True)[1])[:k]
            ]
            hits.append(
                (np.full(len(top_idx), query_id), vec_ids[top_idx], scores[top_idx])
            )
        return pa.record_batch(
            list(map(np.concatenate, zip(*hits))), names=["query_id", "vec_id", "score"]
        )
