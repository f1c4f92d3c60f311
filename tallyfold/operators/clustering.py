"""Clusters rows before writing to enable data skipping based on file statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyfold.functions.basics import ColumnOrName

# A single task sorts each file or groups each bucket; this many transactions need about 130 MB.
ROWS_PER_FILE = 500_000
_MIN_FILES = 8
# Spark pads part file numbers to five digits, so more files than this would not list in row order.
_MAX_FILES = 100_000


def estimate_file_count(row_count: int) -> int:
    """Return the target number of output files for ``row_count`` rows."""
    return max(_MIN_FILES, min(_MAX_FILES, math.ceil(row_count / ROWS_PER_FILE)))


def range_partition(
    df: DataFrame, *order_by: ColumnOrName, files: int | None = None
) -> DataFrame:
    """Range-partition ``df`` into ``files`` partitions without sorting within them.

    Boundaries use all ``order_by`` columns, so a hot leading key spans several adjacent files.
    The input partition id acts as a tie-breaker, so even identical rows can be split.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            files or estimate_file_count(df.count()), *order_by, "_origin"
        )
        .drop("_origin")
    )
