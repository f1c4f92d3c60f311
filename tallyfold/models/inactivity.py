"""Predicts which accounts will become inactive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, every, log1p, when

from tallyfold.functions.dates import timestamp_or_now
from tallyfold.models.snapshots import (
    lookback_sum,
    expand_to_snapshots,
    score_latest_snapshot,
    with_period,
)
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import HOLDOUT_START


def predict_account_inactivity(
    accounts: DataFrame,
    transactions: DataFrame,
    cutoff: datetime = HOLDOUT_START,
    days: int = 30,
    training_snapshots: int = 4,
) -> DataFrame:
    """Predict each account's probability of having no transactions for ``days`` from ``cutoff``.

    Only accounts with prior transactions are scored. ``inactive`` is the observed label for that
    period and never leaks into the prediction.

    ``training_snapshots`` limits the training set to that many periods of ``days`` before
    ``cutoff``, with one snapshot per account at the start of each. Features use the full history.
    """
    day_offset = datediff("created_at", timestamp_or_now(cutoff))
    periods = (
        with_period(transactions, cutoff, days)
        .groupBy("account_id", "period")
        .agg(
            count("*").alias("uses"),
            F.min(day_offset).alias("first_day"),
            F.max(day_offset).alias("last_day"),
        )
        .join(accounts.select(col("id").alias("account_id")), "account_id", "left_semi")
    )
    is_past = col("age") > 0
    snapshot_day = -col("snapshot") * days
    lookbacks = (1, 3, 6, 12)
    snapshots = (
        expand_to_snapshots(periods, training_snapshots)
        .groupBy("account_id", "snapshot")
        .agg(
            every(is_past).alias("inactive"),
            F.min(when(is_past, snapshot_day - col("last_day"))).alias("idle_days"),
            F.max(when(is_past, snapshot_day - col("first_day"))).alias("age_days"),
            lookback_sum("uses").alias("uses"),
            *(
                lookback_sum("uses", lookback).alias(f"uses_{lookback}")
                for lookback in lookbacks
            ),
        )
        .filter(col("uses") > 0)
    )
    # A long idle period is a much stronger signal for a busy account than for a rarely used one.
    baseline_rate = col("uses") / (col("age_days") - col("idle_days") + days)
    features = [
        log1p(baseline_rate * col("idle_days")),
        *(log1p(name) for name in ("idle_days", "age_days", "uses")),
        *(log1p(f"uses_{lookback}") for lookback in lookbacks),
    ]
    predictions = score_latest_snapshot(
        snapshots, "inactive_probability", features, "inactive"
    )
    return predictions.select("account_id", "inactive", "inactive_probability")


def predict_account_inactivity_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Predict which accounts are at risk of becoming inactive."""
    ledger = Ledger(spark, data_dir)
    return predict_account_inactivity(ledger.accounts, ledger.transactions, **options)
