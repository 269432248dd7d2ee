"""Size estimates from query plan statistics, and repartitioning for small but expensive inputs."""

from pyspark.sql import DataFrame


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if ``source`` is small; otherwise return it unchanged.

    Spark coalesces a small shuffle into one task, which is slow when rows are expensive to process.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if is_small(source) else df
