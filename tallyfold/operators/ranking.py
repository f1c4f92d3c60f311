"""Selects the top-ranked rows per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tallyfold.functions.basics import descending
from tallyfold.operators.joins import lookup_join
from tallyfold.sources.scratch import materialize


def filter_top_ranks(
    df: DataFrame, value_col: str, n: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose ``value_col`` is among the top ``n`` distinct values in their group.

    Null counts as a single value and ranks highest, and all ties are kept. Only distinct values
    are ranked, and each task emits just its local top ``n`` per group. Rows are then semi-joined
    to the top values, so even a very large tie is never shuffled to one task for ranking.
    """
    df = materialize(df)
    keys = [*partition_by, value_col]
    rank = row_number().over(
        Window.partitionBy(*partition_by).orderBy(descending(value_col))
    )
    ranked_values = df.select(*keys).distinct().withColumn("_place", rank)
    top_values = ranked_values.filter(col("_place") <= n).drop("_place")
    return lookup_join(df, top_values, keys, "left_semi", match_nulls=True)
