"""Replay stored tables through a streaming job, to backfill it or to test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docfacts.sources import files
from docfacts.sources.scratch import temporary_folder
from docfacts.streaming.runner import FILES_PER_BATCH, read_inbox

# The delivery partitions released before each run of the job. The job restarts between runs.
DELIVERY_SCHEDULE = ((0, 1), (2,))

_ROWS_PER_FILE = 100_000


class _ReplaySource:
    """A table split into delivery partitions, which are staged until moved to the stream's input folder."""

    def __init__(self, df: DataFrame, folder: str):
        self.spark = df.sparkSession
        self.schema = df.schema
        self.waiting = f"{folder}/waiting"
        self.inbox = f"{folder}/inbox"
        # Round-robin assignment makes rows arrive out of order and spreads duplicates across deliveries.
        n_deliveries = sum(map(len, DELIVERY_SCHEDULE))
        delivery_col = F.pmod(F.monotonically_increasing_id(), F.lit(n_deliveries))
        writer = df.withColumn("delivery", delivery_col).write.partitionBy("delivery")
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(self.waiting)
        files.make_folder(self.spark, self.inbox)
        max_file_count = max(
            1, *(len(self._files(delivery_id)) for delivery_id in range(n_deliveries))
        )
        self.files_per_batch = min(max_file_count, FILES_PER_BATCH)

    def _files(self, delivery_id: int) -> list[str]:
        folder = f"{self.waiting}/delivery={delivery_id}"
        names = (
            files.list_names(self.spark, folder)
            if files.exists(self.spark, folder)
            else []
        )
        return [name for name in names if name.endswith(".parquet")]

    def deliver(self, delivery_ids: tuple[int, ...]) -> DataFrame:
        """Move the given delivery partitions to the input folder and return it as a stream."""
        for delivery_id in filter(self._files, delivery_ids):
            files.move(
                self.spark,
                f"{self.waiting}/delivery={delivery_id}",
                f"{self.inbox}/{delivery_id}",
            )
        return read_inbox(self.spark, self.inbox, self.schema, self.files_per_batch)


def replay(start_job: Callable[..., StreamingQuery], *tables: DataFrame) -> None:
    """Stream every row of the tables through a job, in several batches and with one restart.

    ``start_job`` is called with one stream per table and the keyword argument ``progress``,
    the job's checkpoint location.
    """
    with temporary_folder(tables[0].sparkSession, "replay") as folder:
        sources = [
            _ReplaySource(df, f"{folder}/feed-{index}")
            for index, df in enumerate(tables)
        ]
        for delivery_ids in DELIVERY_SCHEDULE:
            streams = [source.deliver(delivery_ids) for source in sources]
            start_job(*streams, progress=f"{folder}/progress").awaitTermination()
