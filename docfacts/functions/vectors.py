"""Vector operations on embeddings stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 64


def is_valid_vector(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Check that the vector is non-zero and has exactly ``dimensions`` finite, non-null values."""
    # Spark orders NaN above infinity, so the upper bound also excludes NaN.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_complete = (F.size(vector) == dimensions) & F.forall(
        vector, lambda value: value.isNotNull()
    )
    return is_complete & (max_abs > 0) & (max_abs < float("inf"))


def euclidean_distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two arrays of doubles."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def cosine(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two valid, non-zero vectors in double precision."""

    def dot(first: Column, second: Column) -> Column:
        products = F.zip_with(first, second, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return dot(left, right) / F.sqrt(dot(left, left) * dot(right, right))
