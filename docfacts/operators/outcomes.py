"""Row-level error handling that records failures without failing the job.

Steps that can fail for a single row return *outcomes*: rows with a ``reason``, which is null on success,
and a ``detail`` such as an error message or the raw payload. Downstream steps pass failed rows through
unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_outcomes(df: DataFrame) -> DataFrame:
    """Add null ``reason`` and ``detail`` columns, unless ``df`` already has a ``reason`` column."""
    null_string = F.lit(None).cast("string")
    return (
        df
        if "reason" in df.columns
        else df.withColumns({"reason": null_string, "detail": null_string})
    )


def filter_succeeded(outcomes: DataFrame) -> DataFrame:
    """Return the successful rows, without the ``reason`` and ``detail`` columns."""
    return outcomes.filter(F.col("reason").isNull()).drop("reason", "detail")


def filter_failed(outcomes: DataFrame) -> DataFrame:
    """Return the rows that have a failure ``reason``."""
    return outcomes.filter(F.col("reason").isNotNull())
