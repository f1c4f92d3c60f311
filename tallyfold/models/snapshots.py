"""Builds point-in-time training and scoring rows in one pass over the ledger, without leakage.

Time is bucketed into periods, with period 0 starting at the cutoff. Snapshot s is taken at the
start of period -s: its label comes from that period and its features only from earlier ones.
Snapshot 0 is used for scoring; all others fall entirely before the cutoff and are safe to train on.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from tallyfold.functions.basics import ColumnOrName, column
from tallyfold.functions.dates import timestamp_or_now, period_index
from tallyfold.models.classifier import with_probability
from tallyfold.sources.scratch import materialize


def with_period(transactions: DataFrame, cutoff: datetime, days: int) -> DataFrame:
    """Filter to dated transactions up to the end of period 0 and add their ``period`` index."""
    period_length = timedelta(days=days)
    in_range = transactions.filter(
        col("created_at") < timestamp_or_now(cutoff + period_length)
    )
    return in_range.withColumn(
        "period", period_index("created_at", period_length, origin=cutoff)
    )


def expand_to_snapshots(periods: DataFrame, training_snapshots: int) -> DataFrame:
    """Explode periods to each ``snapshot`` that uses them, with ``age`` 0 for the label period."""
    max_snapshot = least(lit(training_snapshots), -col("period"))
    exploded = periods.withColumn("snapshot", explode(sequence(lit(0), max_snapshot)))
    return exploded.withColumn("age", -col("snapshot") - col("period"))


def lookback_sum(value: ColumnOrName, periods: int | None = None) -> Column:
    """Build an aggregate sum of ``value`` over the ``periods`` before a snapshot (default: all)."""
    in_lookback = col("age").between(1, periods) if periods else col("age") >= 1
    return F.sum(when(in_lookback, column(value)).otherwise(0))


def score_latest_snapshot(
    snapshots: DataFrame, output_col: str, features: Sequence[Column], label_col: str
) -> DataFrame:
    """Train on earlier snapshots and return snapshot 0 with the probability of ``label_col``."""
    snapshots = materialize(snapshots)
    is_latest = col("snapshot") == 0
    return with_probability(
        snapshots.filter(is_latest),
        output_col,
        snapshots.filter(~is_latest),
        features,
        label_col,
    )
