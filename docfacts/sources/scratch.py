"""Store intermediate results in the cluster's shared scratch directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docfacts.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="docfacts-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/docfacts/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new folder path and delete the folder on exit. The library deletes nothing else."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        filesystem, path = files.resolve_path(spark, folder)
        filesystem.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a new Parquet table in the scratch directory and read it back.

    Unlike a checkpoint, the result is compressed, has size statistics, and supports column pruning.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, purpose)
    rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame as a temporary Parquet table that is deleted on exit.

    Unlike a cache, it survives executor loss, so multiple writes see the same rows even if they
    were produced by a non-deterministic model.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, "staged") as folder:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def bucketed(rows: DataFrame, key: str, n_buckets: int) -> Iterator[DataFrame]:
    """Like ``staged``, but bucketed by ``key`` so that joins on it do not shuffle this side."""
    spark = rows.sparkSession
    table_name = f"docfacts_{uuid.uuid4().hex}"
    with temporary_folder(spark, "bucketed") as folder:
        writer = (
            rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, folder)
        )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
