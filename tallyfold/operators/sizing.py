"""Size estimates based on optimizer statistics. None of these trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark puts the size of ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_parallelism(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    spark = df.sparkSession
    return max(
        spark._jconf.numShufflePartitions(), spark.sparkContext.defaultParallelism
    )


def compute_split_bytes(scan_df: DataFrame, num_tasks: int) -> int:
    """Return the file split size that spreads ``scan_df`` across at least ``num_tasks`` tasks."""
    max_split_bytes = scan_df.sparkSession._jconf.filesMaxPartitionBytes()
    return min(max_split_bytes, estimate_size_bytes(scan_df) // num_tasks + 1)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores before costly work if ``df`` is too small to scan in parallel."""
    spark = df.sparkSession
    is_small = estimate_size_bytes(df) < spark._jconf.filesMaxPartitionBytes()
    return df.repartition(spark.sparkContext.defaultParallelism) if is_small else df
