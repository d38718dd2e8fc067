"""Broadcast and repartitioning decisions based on estimated DataFrame size."""

from pyspark.sql import DataFrame

# Repartitioning pays off between these sizes per core. Larger inputs already have enough splits.
_MIN_BYTES_PER_CORE = 32 * 1024
_MAX_BYTES_PER_CORE = 16 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for file-backed data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a medium-sized input across all cores, since text compresses into few splits but is slow to parse.

    Streaming, very small and large inputs are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or not _MIN_BYTES_PER_CORE
        < estimate_size_bytes(df) // num_cores
        < _MAX_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_cores)
