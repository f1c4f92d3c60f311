"""Approximate aggregations that shuffle small, mergeable sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyfold.operators.joins import equi_join

_MERGE_TASKS = 64
# 2**15 registers give a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15
_DOUBLE_DIGITS = 15


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    rank_error: float,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Estimate quantiles of the non-null decimal column ``value_col``.

    Returns one row per group and probability, with the ``index`` of the probability, the group's
    ``row_count`` and the ``estimate``: a value from the group whose rank is off by at most
    ``rank_error`` times the row count.
    """
    # A KLL sketch of size k has a rank error of about 1 / k, so this leaves about a 10-sigma margin.
    sketch_size = math.ceil(12 / rank_error)
    decimal_type = df.schema[value_col].dataType
    as_double = col(value_col).cast("double")
    quantiles = kll_sketch_get_quantile_double("_sketch", lit(list(probabilities)))
    estimates_df = _sketch_groups(
        df,
        group_by,
        build=kll_sketch_agg_double(as_double, sketch_size),
        merge=lambda sketches: kll_merge_agg_double(sketches, sketch_size),
    ).select(*group_by, "row_count", posexplode(quantiles).alias("index", "_double"))

    # The sketch stores doubles, so look up the exact decimal for values beyond double precision.
    limit = 10 ** (_DOUBLE_DIGITS - decimal_type.scale)
    exact_values_df = (
        df.filter(
            ~col(value_col).between(
                *(lit(n).try_cast(decimal_type) for n in (-limit, limit))
            )
        )
        .groupBy(*group_by, as_double.alias("_double"))
        .agg(F.min(value_col).alias("_exact"))
    )
    joined_df = equi_join(
        estimates_df, exact_values_df, [*group_by, "_double"], "left", match_nulls=True
    )
    estimate = coalesce("_exact", col("_double").cast(decimal_type))
    return joined_df.select(*group_by, "index", "row_count", estimate.alias("estimate"))


def approx_trailing_distinct(
    df: DataFrame, value_col: str, date_col: str, days: int
) -> DataFrame:
    """Estimate distinct counts ``on_day`` and over the ``trailing`` ``days``, per date with rows."""
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch_agg = hll_sketch_agg(xxhash64(value_col), _DISTINCT_SKETCH_BITS)
    window_ends = posexplode(sequence(date_col, date_add(date_col, days - 1))).alias(
        "_age", date_col
    )
    return (
        _sketch_groups(df, [date_col], sketch_agg, merge=hll_union_agg)
        .select("_sketch", window_ends)
        .groupBy(date_col)
        .agg(
            F.max(when(col("_age") == 0, hll_sketch_estimate("_sketch"))).alias(
                "on_day"
            ),
            hll_sketch_estimate(hll_union_agg("_sketch")).alias("trailing"),
        )
        .filter(col("on_day").isNotNull())
    )


def approx_frequent_values(
    df: DataFrame, value_col: str, share: float, error: float
) -> DataFrame:
    """Return all non-null values found in over ``share`` of the rows, with ``estimated_count``.

    Counts are never underestimated and are overestimated by at most ``error`` times the row count,
    so no value with a frequency below ``share - error`` is reported.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    max_results = math.ceil(1 / (share - error))
    # The sketch omits counts within twice its error of zero, so size it for half of ``error``.
    max_tracked = lit(max(max_results, math.ceil(6 / error)))
    top_k = call_function("approx_top_k_estimate", col("_sketch"), lit(max_results))
    sketch_df = _sketch_groups(
        df.filter(col(value_col).isNotNull()),
        group_by=[],
        build=call_function("approx_top_k_accumulate", col(value_col), max_tracked),
        merge=lambda sketches: call_function(
            "approx_top_k_combine", sketches, max_tracked
        ),
    )
    counts_df = sketch_df.select(
        "row_count", inline(top_k).alias(value_col, "estimated_count")
    )
    is_frequent = col("estimated_count") > col("row_count") * lit(Decimal(str(share)))
    return counts_df.filter(is_frequent).drop("row_count")


def _sketch_groups(
    df: DataFrame,
    group_by: Sequence[str],
    build: Column,
    merge: Callable[[Column], Column],
) -> DataFrame:
    """Compute the ``_sketch`` and ``row_count`` of each non-empty group.

    Sketches are merged in two stages so that no single task receives one from every input task.
    """
    return (
        df.withColumn("_merger", spark_partition_id() % _MERGE_TASKS)
        .groupBy(*group_by, "_merger")
        .agg(build.alias("_sketch"), count("*").alias("row_count"))
        .groupBy(*group_by, lit(True).alias("_has_rows"))
        .agg(
            merge(col("_sketch")).alias("_sketch"),
            F.sum("row_count").alias("row_count"),
        )
    )
