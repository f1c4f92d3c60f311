"""Range-partitions rows into contiguous slices of similar size, one per task.

Spark evaluates each window partition in a single task, so a skewed account or a global window
becomes a bottleneck. Slicing splits such groups across tasks. The window is evaluated within each
slice, and a summary of at most two rows per slice supplies the contribution of the other slices.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import le, lt

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyfold.functions.basics import ascending, descending, sort_key
from tallyfold.operators.joins import equi_join
from tallyfold.sources.scratch import materialize

SLICE = "_slice"
TASK = "_task"
_KEY = "_key"

ROWS_PER_SLICE = 2_000_000
# Caps the boundary list and every summary. Beyond this, slices grow and their sorts spill to disk.
MAX_SLICES = 50_000
_SAMPLED_ROWS_PER_SLICE = 100
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Slices:
    """Rows tagged with their ``SLICE`` of the sort order and the ``TASK`` that will process them.

    Every ``partition_by`` argument must be a prefix of ``key``.
    """

    rows: DataFrame
    key: Sequence[str]
    reverse: bool
    boundaries: Sequence[Row]

    def order(self, names: Sequence[str], backwards: bool = False) -> list[Column]:
        """Return sort expressions for ``names`` in slice order, or the opposite if ``backwards``."""
        direction = descending if self.reverse != backwards else ascending
        return [direction(name) for name in names]

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition tagged rows so that partition n holds exactly the rows of task n."""
        return df.repartitionById(len(self.boundaries) + 1, TASK)

    def within(self, partition_by: Sequence[str]) -> WindowSpec:
        """Return a window over the rows of one group within one task."""
        order_cols = self.key[len(partition_by) :]
        return Window.partitionBy(*partition_by, TASK).orderBy(*self.order(order_cols))

    def across(self, partition_by: Sequence[str]) -> WindowSpec:
        """Return a window over the summary rows of one group, ordered by slice."""
        return Window.partitionBy(*partition_by).orderBy(*self.order([SLICE]))

    def summarize(self, partition_by: Sequence[str], *aggregates: Column) -> DataFrame:
        """Aggregate, per slice, the groups that contain a boundary. Only these can span slices."""
        df = self.rows
        if not self.boundaries:
            df = df.limit(0)
        elif partition_by:
            hashes = {
                boundary.prefix_hashes[len(partition_by) - 1]
                for boundary in self.boundaries
            }
            # A SQL string passes a long IN list to the JVM in one call rather than one per value.
            is_split = f"_group IN ({', '.join(map(str, hashes))})"
            df = df.withColumn("_group", xxhash64(sort_key(*partition_by))).filter(
                is_split
            )
        return df.groupBy(SLICE, *partition_by).agg(*aggregates)

    def attach(
        self, df: DataFrame, summary_df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Left join a broadcast summary to ``df``. ``MAX_SLICES`` bounds the broadcast size."""
        join_keys = [SLICE, *partition_by]
        return equi_join(df, broadcast(summary_df), join_keys, "left", match_nulls=True)


def cut(
    df: DataFrame,
    key: Sequence[str],
    *,
    reverse: bool = False,
    keep_ties_together: bool = False,
    rows_per_slice: int | None = None,
) -> Slices:
    """Assign the rows of ``df`` to slices by ``key`` range, treating nulls as the largest values.

    ``df`` is counted and sampled here and read again later, so materialize it first if it costs
    more than a scan. Sampling only affects load balancing, never the results.

    Rows that tie on the full key and are too many for one task get several dedicated tasks. These
    form separate slices, or a single slice if ``keep_ties_together`` is set.
    """
    df = df.withColumn(_KEY, sort_key(*key))
    # Boundary fields are nullable. Casting the key once avoids a cast in every comparison.
    df = df.withColumn(_KEY, col(_KEY).cast(df.schema[_KEY].dataType.toNullable()))
    boundary_counts = Counter(
        _sample_boundaries(df, key, rows_per_slice or ROWS_PER_SLICE)
    )
    # A key sampled as a boundary n times can fill up to n + 1 tasks, requiring n + 2 boundaries.
    hot_key_padding = {
        boundary: 2 for boundary, count in boundary_counts.items() if count > 1
    }
    boundary_counts.update(hot_key_padding)
    boundaries = list(boundary_counts.elements())

    df = _count_boundaries(df, SLICE, boundaries, le)
    if hot_key_padding:
        df = _count_boundaries(df, "_below", boundaries, lt)
        df = _distribute_ties(df.drop(_KEY), keep_ties_together)
    else:
        df = df.drop(_KEY).withColumn(TASK, col(SLICE))
    return Slices(df, key, reverse, boundaries)


def _sample_boundaries(
    df: DataFrame, key: Sequence[str], rows_per_slice: int
) -> list[Row]:
    """Return the ``json`` and ``prefix_hashes`` of evenly spaced keys from a bounded sample.

    JSON lets many boundaries be embedded in the plan as one literal, regardless of their types.
    """
    row_count = df.count()
    if row_count == 0:
        return []
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    slice_count = min(
        MAX_SLICES, max(parallelism, math.ceil(row_count / rows_per_slice))
    )
    sample_size = min(row_count, slice_count * _SAMPLED_ROWS_PER_SLICE)
    stride = math.ceil(sample_size / slice_count)
    prefix_hashes = (xxhash64(sort_key(*key[: i + 1])) for i in range(len(key)))
    return (
        df.select(_KEY)
        .sample(sample_size / row_count, seed=0)
        .repartition(1)
        .sortWithinPartitions(_KEY)
        .filter((monotonically_increasing_id() + 1) % stride == 0)
        .select(to_json(_KEY, _JSON_TIMESTAMP_OPTIONS).alias("json"))
        .withColumn(
            _KEY, from_json("json", df.schema[_KEY].dataType, _JSON_TIMESTAMP_OPTIONS)
        )
        .select("json", f"{_KEY}.*")
        .select("json", struct(*prefix_hashes).alias("prefix_hashes"))
        .take(slice_count - 1)
    )


def _count_boundaries(
    df: DataFrame,
    name: str,
    boundaries: Sequence[Row],
    compare: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add column ``name`` counting the boundaries for which ``compare(boundary, key)`` holds.

    The binary search resolves one bit per projection, which keeps it in whole-stage codegen. Each
    step embeds only the boundaries it can probe.
    """
    array_type = ArrayType(df.schema[_KEY].dataType)
    index = lit(0)
    for power in reversed(range(max(len(boundaries), 1).bit_length())):
        candidates = ",".join(
            row.json for row in boundaries[2**power - 1 :: 2 ** (power + 1)]
        )
        boundary = get(
            from_json(lit(f"[{candidates}]"), array_type, _JSON_TIMESTAMP_OPTIONS),
            index,
        )
        bit = when(compare(boundary, col(_KEY)), 1).otherwise(0)
        df = df.withColumn(name, index * 2 + bit)
        index = col(name)
    return df


def _distribute_ties(df: DataFrame, keep_together: bool) -> DataFrame:
    """Salt rows that equal a repeated boundary across the empty slices between its duplicates."""
    first_empty_slice = col("_below") + 1
    num_empty_slices = col(SLICE) - first_empty_slice

    def assign_tasks(salt: Column) -> DataFrame:
        salted_task = (first_empty_slice + pmod(salt, num_empty_slices)).cast("int")
        return df.withColumn(
            TASK, when(num_empty_slices > 0, salted_task).otherwise(col(SLICE))
        )

    if keep_together:
        df = assign_tasks(xxhash64(*df.columns, spark_partition_id()))
        return df.withColumn(SLICE, least(SLICE, first_empty_slice)).drop("_below")
    # Generated row ids are nondeterministic across reads, so materialize the assignment.
    df = assign_tasks(monotonically_increasing_id())
    return materialize(df.withColumn(SLICE, col(TASK)).drop("_below"))
