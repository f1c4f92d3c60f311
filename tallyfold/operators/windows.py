"""Skew-resistant window functions that stay parallel regardless of group size.

Each matches the standard Spark window over ``partition_by`` and ``order_by``, with nulls as the
largest values, and shuffles the rows once. ``reverse`` inverts the entire sort order.
The input is read multiple times; see ``slices.cut``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    flatten,
    greatest,
    inline,
    isnotnull,
    last,
    lead,
    least,
    lit,
    rank,
    row_number,
    size,
    struct,
    when,
)

from tallyfold.functions.basics import ColumnOrName, fill_null, integer_divide
from tallyfold.operators.slices import SLICE, TASK, Slices, cut

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """An aggregate that ignores nulls and can be computed by merging partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]

    @staticmethod
    def sum(value: ColumnOrName) -> Measure:
        return Measure(value, F.sum, lambda a, b: coalesce(a + b, a, b))

    @staticmethod
    def min(value: ColumnOrName) -> Measure:
        return Measure(value, F.min, least)

    @staticmethod
    def max(value: ColumnOrName) -> Measure:
        return Measure(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    measures: Mapping[str, Measure],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    reverse: bool = False,
) -> DataFrame:
    """Add each measure, aggregated over the current row and all preceding rows in its group."""
    slices = cut(df, [*partition_by, *order_by], reverse=reverse)
    running_window = slices.within(partition_by).rowsBetween(*_RUNNING_FRAME)
    local_exprs = {
        name: m.aggregate(m.value).over(running_window) for name, m in measures.items()
    }
    return _merge_earlier_slices(slices, partition_by, measures, local_exprs)


def with_preceding_aggregates(
    df: DataFrame,
    measures: Mapping[str, Measure],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    reverse: bool = False,
) -> DataFrame:
    """Add each measure, aggregated over the group's strictly earlier rows; null if there are none.

    This is equivalent to self-joining each row to all earlier rows and aggregating, but avoids the
    quadratic number of pairs.
    """
    slices = cut(
        df, [*partition_by, *order_by], reverse=reverse, keep_ties_together=True
    )
    window = slices.within(partition_by)
    is_first_in_tie = rank().over(window) == row_number().over(window)

    def aggregate_before_tie(measure: Measure) -> Column:
        preceding = measure.aggregate(measure.value).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        )
        at_tie_start = when(is_first_in_tie, preceding)
        return last(at_tie_start, ignorenulls=True).over(
            window.rowsBetween(*_RUNNING_FRAME)
        )

    local_exprs = {
        name: aggregate_before_tie(measure) for name, measure in measures.items()
    }
    return _merge_earlier_slices(slices, partition_by, measures, local_exprs)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    reverse: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group.

    Unless ``reverse`` is set, the output partitions are in sort order.
    """
    slices = cut(df, [*partition_by, *order_by], reverse=reverse)
    numbered_df = _with_position(
        slices, slices.distribute(slices.rows), partition_by, output_col
    )
    return numbered_df.select(*df.columns, output_col)


def with_rank(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    reverse: bool = False,
    dense: bool = False,
) -> DataFrame:
    """Add each row's rank in its group. Ties share a rank, and leave a gap unless ``dense``."""
    slices = cut(
        df, [*partition_by, *order_by], reverse=reverse, keep_ties_together=True
    )
    rank_count = count_distinct(struct(*order_by)) if dense else count("*")
    summary_df = slices.summarize(partition_by, rank_count.alias("_used")).withColumn(
        "_used",
        F.sum("_used").over(slices.across(partition_by).rowsBetween(*_PRECEDING_FRAME)),
    )
    local_rank = (dense_rank() if dense else rank()).over(slices.within(partition_by))
    ranked_df = slices.distribute(slices.rows).withColumn(output_col, local_rank)
    return slices.attach(ranked_df, summary_df, partition_by).select(
        *df.columns, (fill_null("_used", 0) + col(output_col)).alias(output_col)
    )


def with_ntile(
    df: DataFrame,
    output_col: str,
    num_tiles: int,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    reverse: bool = False,
) -> DataFrame:
    """Add each row's 1-based tile in its group. Tiles are near-equal in size, larger ones first."""
    slices = cut(df, [*partition_by, *order_by], reverse=reverse)
    numbered_df = _with_position(
        slices, slices.distribute(slices.rows), partition_by, "_position"
    )
    return numbered_df.select(
        *df.columns, _ntile_from_position(col("_position"), num_tiles).alias(output_col)
    )


def with_percentiles(
    df: DataFrame, value_col: str, tie_break: str, num_tiles: int = 100
) -> DataFrame:
    """Add ``percent_rank`` (0 to 1) and ``percentile`` (1 to ``num_tiles``) over all rows.

    Equal values share a percent rank, while ``tie_break`` can put them into different tiles.
    """
    slices = cut(df, [value_col, tie_break])
    numbered_df = _with_position(
        slices, slices.distribute(slices.rows), [value_col], "_position_in_tie"
    )
    numbered_df = _with_position(slices, numbered_df, [], "_position")
    num_lower_rows = col("_position") - col("_position_in_tie")
    return numbered_df.select(
        *df.columns,
        (num_lower_rows / greatest(col("_group_size") - 1, lit(1))).alias(
            "percent_rank"
        ),
        _ntile_from_position(col("_position"), num_tiles).alias("percentile"),
    )


def with_trailing_window(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    reach: int,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    reverse: bool = False,
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Add window columns that look back at most ``reach`` rows, such as a lag.

    Each slice is temporarily padded with the preceding ``reach`` rows. Rows that tie on the full
    sort key must be identical. Use a small ``rows_per_slice`` for very wide rows.
    """
    if reach < 0:
        raise ValueError(
            "a trailing window cannot look ahead; reverse the order instead"
        )
    slices = cut(
        df, [*partition_by, *order_by], reverse=reverse, rows_per_slice=rows_per_slice
    )
    padded_df = (
        slices.rows.unionByName(_get_overlap_rows(slices, reach))
        if reach
        else slices.rows
    )
    window = Window.partitionBy(*partition_by, TASK).orderBy(
        *slices.order([SLICE, *order_by])
    )
    windowed_df = slices.distribute(padded_df).withColumns(dict(build_columns(window)))
    return windowed_df.filter(col(SLICE) == col(TASK)).drop(SLICE, TASK)


def _merge_earlier_slices(
    slices: Slices,
    partition_by: Sequence[str],
    measures: Mapping[str, Measure],
    local_exprs: Mapping[str, Column],
) -> DataFrame:
    """Evaluate ``local_exprs`` per slice and merge in the group's aggregates from earlier slices."""
    carry_cols = {name: f"_carried_{name}" for name in measures}
    preceding_window = slices.across(partition_by).rowsBetween(*_PRECEDING_FRAME)
    slice_aggs, prefix_aggs, merged_aggs = [], {}, {}
    for name, measure in measures.items():
        slice_aggs.append(measure.aggregate(measure.value).alias(carry_cols[name]))
        prefix_aggs[carry_cols[name]] = measure.aggregate(carry_cols[name]).over(
            preceding_window
        )
        merged_aggs[name] = measure.merge(col(name), col(carry_cols[name]))
    summary_df = slices.summarize(partition_by, *slice_aggs).withColumns(prefix_aggs)
    windowed_df = slices.distribute(slices.rows).withColumns(dict(local_exprs))
    joined_df = slices.attach(windowed_df, summary_df, partition_by)
    return joined_df.withColumns(merged_aggs).drop(SLICE, TASK, *carry_cols.values())


def _with_position(
    slices: Slices,
    partitioned_df: DataFrame,
    partition_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the group-wide row number as ``output_col`` and row count as ``_group_size``."""
    local_window = slices.within(partition_by)
    summary_window = slices.across(partition_by)
    summary_df = slices.summarize(partition_by, count("*").alias("_rows")).select(
        SLICE,
        *partition_by,
        F.sum("_rows")
        .over(summary_window.rowsBetween(*_PRECEDING_FRAME))
        .alias("_rows_before"),
        F.sum("_rows")
        .over(summary_window.rowsBetween(*_FULL_FRAME))
        .alias("_rows_overall"),
    )
    local_exprs = {
        output_col: row_number().over(local_window),
        "_group_size": count("*").over(local_window.rowsBetween(*_FULL_FRAME)),
    }
    global_exprs = {
        output_col: fill_null("_rows_before", 0) + col(output_col),
        "_group_size": coalesce("_rows_overall", "_group_size"),
    }
    joined_df = slices.attach(
        partitioned_df.withColumns(local_exprs), summary_df, partition_by
    )
    return joined_df.withColumns(global_exprs).drop("_rows_before", "_rows_overall")


def _ntile_from_position(position: Column, num_tiles: int) -> Column:
    """Map a row number to its tile. The first ``_group_size % num_tiles`` tiles get an extra row."""
    if num_tiles < 1:
        raise ValueError("there must be at least one tile")
    base_size = integer_divide(col("_group_size"), lit(num_tiles))
    num_large_tiles = col("_group_size") % num_tiles
    large_tile_index = integer_divide(position - 1, base_size + 1)
    small_tile_index = integer_divide(position - 1 - num_large_tiles, base_size)
    is_in_large_tile = position <= num_large_tiles * (base_size + 1)
    return when(is_in_large_tile, large_tile_index).otherwise(small_tile_index) + 1


def _get_overlap_rows(slices: Slices, reach: int) -> DataFrame:
    """Return at least the ``reach`` rows preceding each slice, assigned to that slice's task."""
    reverse_window = Window.partitionBy(SLICE).orderBy(
        *slices.order(slices.key, backwards=True)
    )
    df = slices.rows.drop(TASK)
    tails_df = (
        df.withColumn("_from_end", row_number().over(reverse_window))
        .filter(col("_from_end") <= reach)
        .groupBy(SLICE)
        .agg(collect_list(struct(*df.columns)).alias("_tail"))
    )
    assigned_df = tails_df.select(
        "_tail",
        lead(SLICE).over(slices.across([])).alias(TASK),
        F.sum(size("_tail")).over(slices.across([])).alias("_end"),
    )
    # If a slice has fewer than ``reach`` rows, include the tails of earlier slices as well.
    tails_in_range = collect_list("_tail").over(
        Window.orderBy("_end").rangeBetween(1 - reach, 0)
    )
    overlap_df = assigned_df.withColumn("_tail", flatten(tails_in_range)).filter(
        isnotnull(TASK)
    )
    return overlap_df.select(TASK, inline("_tail"))
