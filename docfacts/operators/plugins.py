"""Run user-supplied Python code, from simple functions to GPU models, inside Spark tasks.

Readers, fetchers, OCR, language and embedding models all use this interface. Only model inputs and
outputs are transferred between the JVM and Python, in Arrow batches. Errors are isolated per input.
"""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from docfacts.operators.retries import Retries, http_status, is_transient

# Final status of an input: success, non-retryable error, or retries exhausted.
ANSWERED = "answered"
REJECTED = "rejected"
EXHAUSTED = "exhausted"

# Takes a batch of inputs and returns one output per input.
Predictor = Callable[[list], Sequence]

# Approximate number of outputs buffered before yielding to Spark. Even a small input, such as a URL,
# can produce a large output.
_MAX_BUFFERED_OUTPUTS = 32


@dataclass(frozen=True)
class Model:
    """A model to run on executors.

    ``load`` is called at most once per task, with ``"cpu"`` or the task's assigned GPU (e.g.
    ``"cuda:0"``), and returns the predictor. The predictor is called with up to ``batch_size`` inputs,
    and transient errors are retried according to ``retries``.
    """

    load: Callable[[str], Predictor]
    batch_size: int = 32
    retries: Retries = Retries()

    @classmethod
    def of(cls, func: Callable[[Any], Any], retries: Retries = Retries()) -> "Model":
        """Wrap a single-input function as a model with a batch size of 1."""
        return cls(
            lambda device: lambda batch: [func(batch[0])], batch_size=1, retries=retries
        )


def apply_model(
    df: DataFrame,
    model_input: Column,
    model: Model,
    output_type: DataType | str,
    account: bool = False,
) -> DataFrame:
    """Run ``model`` and add ``output`` and ``error`` columns. Null inputs are skipped, leaving both null.

    A batch is retried on a transient error; on any other error, its inputs are retried individually.
    Inputs that still raise, or whose output does not match ``output_type``, get an ``error``. Failure
    to load the model fails the job. If ``account`` is true, also add each input's ``attempts``, its
    ``outcome`` and the ``http_status`` of its last error.
    """
    if isinstance(output_type, str):
        output_type = DataType.fromDDL(output_type)
    result_type = StructType().add("output", output_type).add("error", "string")
    result_type.add("attempts", "integer").add("outcome", "string").add(
        "http_status", "integer"
    )
    arrow_type = to_arrow_type(result_type)
    load = model.load
    batch_size = model.batch_size
    retries = model.retries

    def predict_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_predictor = cache(lambda: load(_task_device()))
        for array in _iter_slices(
            arrays, batch_size * math.ceil(_MAX_BUFFERED_OUTPUTS / batch_size)
        ):
            inputs = array.drop_null().to_pylist()
            results = []
            for start in range(0, len(inputs), batch_size):
                results += _predict(
                    get_predictor(), inputs[start : start + batch_size], retries
                )
            valid_mask = array.is_valid().to_numpy(zero_copy_only=False)
            yield _to_arrow(results, arrow_type).take(
                pa.array(valid_mask.cumsum() - 1, mask=~valid_mask)
            )

    # Mark the UDF as nondeterministic so the optimiser never evaluates it twice for the same row.
    predict_udf = F.arrow_udf(predict_batches, result_type).asNondeterministic()
    result_cols = ["_result.*"] if account else ["_result.output", "_result.error"]
    return df.withColumn("_result", predict_udf(model_input)).select(
        *df.columns, *result_cols
    )


def _iter_slices(arrays: Iterator[pa.Array], size: int) -> Iterator[pa.Array]:
    """Split each array into slices with at most ``size`` non-null values."""
    for array in arrays:
        valid_indices = np.flatnonzero(array.is_valid())
        for start, end in pairwise([0, *valid_indices[size::size], len(array)]):
            yield array[start:end]


def _task_device() -> str:
    gpus = TaskContext.get().resources().get("gpu")
    return f"cuda:{gpus.addresses[0]}" if gpus else "cpu"


def _failure_result(error: Exception, attempts: int) -> tuple:
    message = f"{type(error).__name__}: {error}".encode(errors="replace").decode()
    return (
        None,
        message,
        attempts,
        EXHAUSTED if is_transient(error) else REJECTED,
        http_status(error),
    )


def _predict(
    predictor: Predictor, batch: list, retries: Retries, first_attempt: int = 1
) -> list[tuple]:
    """Run the predictor with retries, returning ``(output, error, attempts, outcome, http_status)`` per input."""
    for attempt in count(first_attempt):
        try:
            outputs = zip(batch, predictor(batch), strict=True)
            return [(output, None, attempt, ANSWERED, None) for _, output in outputs]
        except Exception as error:
            if len(batch) > 1 and not is_transient(error):
                return [
                    _predict(predictor, [item], retries, attempt + 1)[0]
                    for item in batch
                ]
            if not is_transient(error) or attempt >= retries.attempts:
                return [_failure_result(error, attempt)] * len(batch)
        time.sleep(retries.wait_after(attempt))


def _to_arrow(results: list[tuple], arrow_type: pa.DataType) -> pa.Array:
    """Convert results to an Arrow array, bisecting on failure to isolate invalid ones and mark them failed."""
    try:
        return pa.array(results, arrow_type)
    except Exception as error:
        if len(results) == 1:
            return pa.array([_failure_result(error, results[0][2])], arrow_type)
        halves = results[: len(results) // 2], results[len(results) // 2 :]
        return pa.concat_arrays([_to_arrow(half, arrow_type) for half in halves])


def map_documents(
    documents: DataFrame, func: Callable[[dict], dict | None], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each row, passed as a dict. It may return a record, return ``None`` or raise.

    The result contains ``file_url``, ``failed``, the fields of ``schema`` and ``error_message``.
    Documents for which ``func`` returns ``None`` are dropped.
    """
    mapped = apply_model(
        documents, F.struct(*documents.columns), Model.of(func), schema
    )
    has_error = F.col("error").isNotNull()
    return mapped.where(has_error | F.col("output").isNotNull()).select(
        "file_url",
        has_error.alias("failed"),
        "output.*",
        F.col("error").alias("error_message"),
    )
