"""Finds pairs of rows with matching keys and nearby timestamps using a bucketed self-join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyfold.functions.basics import all_not_null
from tallyfold.functions.dates import period_index
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.sizing import get_shuffle_parallelism
from tallyfold.sources.scratch import materialize


def find_pairs_within_gap(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    block_rows: int = 1000,
) -> DataFrame:
    """Return all pairs of rows with equal, non-null ``keys`` and timestamps at most ``gap`` apart.

    ``df`` must have a unique ``id`` and is scanned more than once. The result has the ``keys`` and
    two structs of ``time_col`` and ``id``, ``earlier`` and ``later``; ties are broken by id.

    Time is bucketed into periods of length ``gap``, and each row is compared only with its own
    bucket and the previous one. All rows in a bucket match, so the cost is proportional to the
    output size. Single-row buckets are filtered out before the join, and large buckets are split
    into blocks of about ``block_rows`` rows, with each pair of blocks joined independently.
    """
    row_period = period_index(time_col, gap)
    bucketed = df.filter(all_not_null(*keys, time_col)).select(
        *keys,
        time_col,
        "id",
        explode(array(row_period - 1, row_period)).alias("_period"),
    )
    # A hash sorts much faster than the keys, and a collision only adds an unmatched row to the join.
    bucketed = bucketed.withColumn("_place", xxhash64(*keys, "_period"))
    bucket_sizes = (
        bucketed.groupBy("_place")
        .agg(count("*").alias("_crowd"))
        .filter(col("_crowd") > 1)
    )
    candidates = materialize(lookup_join(bucketed, materialize(bucket_sizes), "_place"))

    block_count = ceil(col("_crowd") / block_rows)
    join_keys = [*keys, "_period", "_earlier_block", "_later_block"]

    def partition_by_block(side_df: DataFrame, side: str, other_side: str) -> DataFrame:
        blocked = side_df.select(
            *keys,
            "_period",
            struct(time_col, "id").alias(side),
            pmod(xxhash64("id"), block_count).alias(f"_{side}_block"),
            explode(sequence(lit(0), block_count - 1)).alias(f"_{other_side}_block"),
        )
        # Blocks are small but fan out in the join, so Spark must not coalesce their partitions.
        return blocked.repartition(get_shuffle_parallelism(df), *join_keys)

    earlier = partition_by_block(
        candidates.filter(col("_period") == row_period), "earlier", "later"
    )
    later = partition_by_block(candidates, "later", "earlier")
    within_gap = col("later")[time_col] <= col("earlier")[time_col] + gap
    # Force a sort-merge join: with a broadcast join, a single task could produce all the pairs.
    ordered_pairs = (
        earlier.hint("merge")
        .join(later, join_keys)
        .filter(col("earlier") < col("later"))
    )
    return ordered_pairs.filter(within_gap).select(*keys, "earlier", "later")
