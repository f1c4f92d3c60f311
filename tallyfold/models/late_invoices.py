"""Predicts which invoices will not be paid by their due date."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    isnotnull,
    isnull,
    log1p,
    posexplode,
)

from tallyfold.functions.dates import date_of, timestamp_or_now
from tallyfold.functions.money import sum_or_zero
from tallyfold.models.classifier import smoothed_log_odds, with_probability
from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.operators.joins import lookup_join
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import CANCELLED, HOLDOUT_START
from tallyfold.sources.scratch import materialize

TRAIN_BEFORE = datetime(2025, 9, 1)
SCORE_FROM = datetime(2025, 10, 1)


def invoice_outcomes(invoices: DataFrame, payments: DataFrame, days: int) -> DataFrame:
    """Return dated, payable invoices, labelled ``late`` if not fully paid within ``days``."""
    is_payable = (col("amount") > 0) & ~col("status").eqNullSafe(CANCELLED)
    payable = invoices.filter(is_payable & col("created_at").isNotNull()).select(
        col("id").alias("invoice_id"), "user_id", "amount", "created_at"
    )
    deadline = col("created_at") + timedelta(days=days)
    unique_payments = deduplicate_by_id(payments, "invoice_id", "amount", "created_at")
    deadlines = payable.select("invoice_id", deadline.alias("deadline"))
    paid_on_time = (
        lookup_join(unique_payments, deadlines, "invoice_id", skewed_like=payments)
        .filter(col("created_at") <= col("deadline"))
        .groupBy("invoice_id")
        .agg(sum_or_zero("amount").alias("paid"))
    )
    is_late = isnull("paid") | (col("paid") < col("amount"))
    return (
        payable.join(paid_on_time, "invoice_id", "left")
        .withColumn("late", is_late)
        .drop("paid")
    )


def predict_late_invoices(
    invoices: DataFrame,
    payments: DataFrame,
    train_before: datetime = TRAIN_BEFORE,
    score_from: datetime = SCORE_FROM,
    score_before: datetime = HOLDOUT_START,
    days: int = 30,
) -> DataFrame:
    """Predict each new invoice's probability of being unpaid after ``days`` from user history.

    ``late`` is the observed label; the prediction uses only data available at the time.
    """
    if train_before + timedelta(days=days) > score_from:
        raise ValueError("the training invoices must all fall due before score_from")
    issued_at = col("created_at")
    issued = invoices.filter(issued_at < timestamp_or_now(score_before))
    outcomes = materialize(invoice_outcomes(issued, payments, days))
    features_df = materialize(_with_payment_history(outcomes, days))
    features = [
        smoothed_log_odds(col("past_late"), col("past_due")),
        log1p("past_due"),
        log1p("amount"),
    ]
    training_df = features_df.filter(issued_at < timestamp_or_now(train_before))
    scoring_df = features_df.filter(issued_at >= timestamp_or_now(score_from))
    predictions = with_probability(
        scoring_df, "late_probability", training_df, features, "late"
    )
    return predictions.select("invoice_id", "late", "late_probability")


def _with_payment_history(outcomes: DataFrame, days: int) -> DataFrame:
    """Add the user's running counts of due and late invoices before each invoice's issue date."""
    outcomes = outcomes.withColumn("day", date_of("created_at"))
    # Each invoice emits a lookup row on its issue date and is counted the day after its deadline.
    events = posexplode(array("day", date_add("day", days + 1))).alias(
        "fell_due", "day"
    )
    running_window = Window.partitionBy("user_id").orderBy("day")
    history = (
        outcomes.filter(isnotnull("user_id"))
        .select("user_id", "late", events)
        .groupBy("user_id", "day")
        .agg(
            F.sum("fell_due").alias("past_due"),
            count_if(col("late") & (col("fell_due") == 1)).alias("past_late"),
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("past_due", "past_late")
            }
        )
    )
    enriched = lookup_join(outcomes, history, ["user_id", "day"], "left")
    return enriched.fillna(0, ["past_due", "past_late"])


def predict_late_invoices_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Score new invoices by late payment risk to prioritise early reminders."""
    ledger = Ledger(spark, data_dir)
    return predict_late_invoices(ledger.invoices, ledger.payments, **options)
