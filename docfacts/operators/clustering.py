"""Cluster L2-normalized embeddings with k-means."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docfacts.functions import vectors
from docfacts.functions.binding import large_literal
from docfacts.operators.scoring import as_matrix
from docfacts.operators.search import filter_valid_embeddings
from docfacts.sources.scratch import checkpoint

_SEED = 7
_MAX_COSINES_PER_BATCH = 2**23


def fit_k_means(df: DataFrame, k: int, iterations: int) -> KMeansModel:
    """Fit k-means on the ``features`` column of a non-empty DataFrame.

    The model has fewer than ``k`` centroids if there are too few distinct rows.
    """
    estimator = KMeans(
        k=k, maxIter=iterations, tol=1e-2, seed=_SEED, predictionCol="cluster_id"
    )
    return estimator.fit(df.select("features"))


def _with_normalized_features(df: DataFrame) -> DataFrame:
    """Add ``features``: the L2-normalized ``embedding`` as a Spark ML vector."""
    with_vectors = df.withColumn("raw", array_to_vector(F.col("embedding")))
    return (
        Normalizer(inputCol="raw", outputCol="features")
        .transform(with_vectors)
        .drop("raw")
    )


def nearest_centre(embedding: Column, centroids: np.ndarray) -> Column:
    """Return the index of the centroid with the highest cosine similarity. Centroids must be unit vectors."""

    @F.arrow_udf("int")
    def find_nearest(embeddings: pa.Array) -> pa.Array:
        blocks = np.array_split(
            as_matrix(embeddings),
            1 + len(embeddings) * len(centroids) // _MAX_COSINES_PER_BATCH,
        )
        return pa.array(
            np.concatenate([(block @ centroids.T).argmax(axis=1) for block in blocks]),
            pa.int32(),
        )

    return find_nearest(embedding)


def fit_spherical_k_means(df: DataFrame, k: int, iterations: int = 3) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids to the embeddings of a non-empty DataFrame.

    This approximate spherical k-means suits a ``k`` in the thousands, where ``fit_k_means`` is slow.
    Embeddings are deduplicated first, so that duplicates do not take up multiple centroids.
    """
    points = checkpoint(_with_normalized_features(df.select("embedding").distinct()))
    centroid_rows = points.orderBy(F.xxhash64("embedding")).select("features").take(k)
    for _ in range(iterations):
        assignments = points.withColumn(
            "centre", nearest_centre(F.col("embedding"), _normalize_rows(centroid_rows))
        )
        cluster_sums = assignments.groupBy("centre").agg(
            Summarizer.sum(F.col("features")).alias("features")
        )
        centroid_rows = sorted(cluster_sums.collect())
    return _normalize_rows(centroid_rows)


def _normalize_rows(rows: list[Row]) -> np.ndarray:
    matrix = np.array([row.features.toArray() for row in rows])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def cluster_passages(
    passages: DataFrame,
    k: int = 20,
    iterations: int = 30,
    dimensions: int = vectors.DIMENSIONS,
) -> DataFrame:
    """Return each passage's ``cluster_id`` and the ``distance`` from its normalized embedding to the cluster mean."""
    points = _with_normalized_features(filter_valid_embeddings(passages, dimensions))
    points = checkpoint(points.select("passage_id", "features"))
    if points.isEmpty():
        return points.select(
            "passage_id", F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )
    assignments = fit_k_means(points, k, iterations).transform(points)
    # The model's centroids lag one iteration behind its assignments, so recompute the cluster means.
    means = dict(
        assignments.groupBy("cluster_id")
        .agg(Summarizer.mean(F.col("features")))
        .collect()
    )
    centroids = [means[i].tolist() if i in means else None for i in range(k)]
    centroid = F.get(
        large_literal(centroids, "array<array<double>>"), F.col("cluster_id")
    )
    distance = vectors.euclidean_distance(vector_to_array(F.col("features")), centroid)
    return assignments.select("passage_id", "cluster_id", distance.alias("distance"))
