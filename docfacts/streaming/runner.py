"""Read folders as streams and process each micro-batch with an idempotent job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from docfacts.sources.stores import ANY_FILE_AGE
from docfacts.sources.tables import Table

# Called with a micro-batch and a run ID that is stable across replays of that batch.
BatchJob = Callable[[DataFrame, str], object]

FILES_PER_BATCH = 1_000


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files arriving under a folder. Bursts are processed in batches of bounded size."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .options(**ANY_FILE_AGE)
        .parquet(folder)
    )


def start(
    stream_df: DataFrame,
    job: BatchJob,
    tables: Sequence[Table],
    checkpoint_location: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run the job on each micro-batch, resuming from ``checkpoint_location``.

    The query stops once it has caught up, unless ``trigger_interval`` is set, e.g. to ``"1 minute"``.
    The job's output ``tables`` are compacted when they become fragmented.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. If the checkpoint is deleted, batch IDs restart
        # under a new query ID, so they are not mistaken for replays.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        job(batch_df, f"{query_id}.{batch_id}")
        for table in tables:
            table.compact_if_fragmented()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )
