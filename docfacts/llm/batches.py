"""Helpers for processing Arrow batches of text or packed ids inside a Spark task."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from docfacts.session import configured

ID_TYPE = np.dtype("<u4")

# Peak memory is proportional to this slice size or the largest single value, whichever is greater.
SLICE_BYTES = 4 * 2**20

_MAX_BUFFERED_ROWS = 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_flat_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer of a string or binary array and its ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_by_bounds(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the ``parts`` between each pair of consecutive ``bounds``."""
    data, offsets = to_flat_buffer(parts)
    return from_flat_buffer(data, offsets[bounds])


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the cumulative sum of the sizes, with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_slices(
    columns: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of roughly ``slice_bytes`` bytes without splitting individual values."""
    for column in filter(len, columns):
        split_indices = (
            np.flatnonzero(np.diff(to_flat_buffer(column)[1][:-1] // slice_bytes)) + 1
        )
        for start, end in pairwise([0, *split_indices, len(column)]):
            yield column[start:end]


def map_slices(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to size-limited slices of a string or binary column, which must not contain nulls."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_slices(columns, slice_bytes):
            yield func(chunk).cast(arrow_type)

    # Mark the UDF as nondeterministic so the optimiser never evaluates it twice for the same row.
    return F.arrow_udf(run, return_type).asNondeterministic()(values)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, without materializing the full input or output."""
    row_type = pa.struct(list(to_arrow_schema(DataType.fromDDL(schema))))

    def iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_BUFFERED_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _MAX_BUFFERED_ROWS).columns
                    )
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(iter_tuples(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, bytes | str)
            )
            if buffer_size >= SLICE_BYTES or len(buffer) == _MAX_BUFFERED_ROWS:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(run, schema)


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Limit Arrow batches to roughly ``max_bytes`` in this context, unless the session already sets a limit.

    By default a batch can reach 64 MB, and each task holds several off-heap copies of it.
    """
    return configured(
        spark,
        {_BATCH_BYTES_SETTING: spark.conf.get(_BATCH_BYTES_SETTING, str(max_bytes))},
    )


def release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. A reused worker would retain it, even while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that lazily calls ``factory`` once per Python worker and caches the result.

    Later tasks of the same job on that worker reuse the instance. Any state it accumulates must be
    purely a cache: a task that starts on a new worker has to produce the same results.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_instance():
        worker_cache = broadcast.value
        if "instance" not in worker_cache:
            worker_cache["instance"] = pickle.loads(worker_cache["recipe"])()
        return worker_cache["instance"]

    return get_instance
