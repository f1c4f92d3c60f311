"""Computes point-in-time (as-of) aggregates per key without a range join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyfold.functions.basics import all_not_null
from tallyfold.operators.windows import Measure, with_running_aggregates
from tallyfold.sources.scratch import materialize

_TIE_BREAKER = "_comes_last"


def with_totals_as_of(
    df: DataFrame,
    events: DataFrame,
    measures: Mapping[str, Measure],
    key_col: str,
    time_col: str,
    *,
    inclusive: bool,
) -> DataFrame:
    """Add ``measures`` to each row of ``df``, aggregated over earlier events with the same key.

    If ``inclusive``, events at the same timestamp also count. Measures are null if no events match,
    and must use columns that exist only in ``events``. Rows with a null key or time are dropped.

    Both inputs are unioned into one sorted timeline and split into evenly sized ranges, so the
    cost is that of a sort regardless of how many rows a key has on either side.
    """
    timeline = df.withColumn(_TIE_BREAKER, lit(inclusive)).unionByName(
        events.withColumn(_TIE_BREAKER, lit(not inclusive)), allowMissingColumns=True
    )
    materialized = materialize(timeline.filter(all_not_null(key_col, time_col)))
    running_totals = with_running_aggregates(
        materialized, measures, [time_col, _TIE_BREAKER], [key_col]
    )
    return running_totals.filter(col(_TIE_BREAKER) == inclusive).select(
        *df.columns, *measures
    )
