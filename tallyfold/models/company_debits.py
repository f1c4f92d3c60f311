"""Predicts which companies will violate the high-debits rule in the next period."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    sequence,
    some,
)

from tallyfold.functions.money import amount_of_type, exceeds_ratio, sum_or_zero
from tallyfold.models.classifier import smoothed_log_odds
from tallyfold.models.snapshots import (
    lookback_sum,
    expand_to_snapshots,
    score_latest_snapshot,
    with_period,
)
from tallyfold.plans.risk import account_owners, company_negative_accounts
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import CREDIT, DEBIT, HOLDOUT_START

_RECENT_PERIODS = 3
_BASELINE_PERIODS = 12


def predict_company_high_debits(
    companies: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    cutoff: datetime = HOLDOUT_START,
    days: int = 30,
    ratio: float = 2,
    training_snapshots: int = 8,
) -> DataFrame:
    """Predict the probability that each company's debits will exceed ``ratio`` times its credits.

    ``high_debits`` is the observed label for the ``days`` from ``cutoff``; it never leaks into the
    prediction. Every company with an account gets a row, even without any transaction history.

    ``training_snapshots`` bounds the training set: each company contributes a point-in-time snapshot
    before each of that many periods of ``days`` up to ``cutoff``. The features use all history.
    """
    metric_columns = ("credits", "debits", "uses", "debit_uses")
    period_totals = (
        with_period(transactions.filter(col("type").isin(CREDIT, DEBIT)), cutoff, days)
        .groupBy("account_id", "period")
        .agg(
            sum_or_zero(amount_of_type(CREDIT)).alias("credits"),
            sum_or_zero(amount_of_type(DEBIT)).alias("debits"),
            count("*").alias("uses"),
            count_if(col("type") == DEBIT).alias("debit_uses"),
        )
        .join(account_owners(accounts), "account_id")
        .groupBy("company_id", "period")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    has_high_debits = exceeds_ratio("debits", "credits", ratio)
    snapshot_stats = (
        expand_to_snapshots(period_totals, training_snapshots)
        .groupBy("company_id", "snapshot")
        .agg(
            some(has_high_debits & (col("age") == 0)).alias("high_debits"),
            lookback_sum("uses").alias("uses"),
            lookback_sum("debit_uses").alias("debit_uses"),
            lookback_sum("uses", _RECENT_PERIODS).alias("recent_uses"),
            lookback_sum(lit(1), _BASELINE_PERIODS).alias("used_periods"),
            lookback_sum(has_high_debits.cast("int"), _BASELINE_PERIODS).alias(
                "high_periods"
            ),
        )
    )
    snapshots = (
        company_negative_accounts(companies, accounts)
        .select(col("id").alias("company_id"))
        .withColumn("snapshot", explode(sequence(lit(0), lit(training_snapshots))))
        .join(snapshot_stats, ["company_id", "snapshot"], "left")
        .fillna(0)
        .fillna(False)
    )
    predictions = score_latest_snapshot(
        snapshots, "risk_probability", _build_features(ratio), "high_debits"
    )
    return predictions.select("company_id", "high_debits", "risk_probability")


def _build_features(ratio: float) -> list[Column]:
    """Build features for transaction activity, debit share and past violations.

    A violation requires at least one transaction, and higher volume makes the outcome less noisy.
    """
    transaction_rate = col("recent_uses") / _RECENT_PERIODS
    excess_debit_log_odds = smoothed_log_odds(
        col("debit_uses"), col("uses")
    ) - math.log(ratio)
    return [
        log(1.02 - exp(-transaction_rate)),
        log1p(transaction_rate),
        log1p("used_periods"),
        excess_debit_log_odds,
        excess_debit_log_odds * log1p(transaction_rate),
        smoothed_log_odds(col("high_periods"), col("used_periods")),
    ]


def predict_company_high_debits_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Load the ledger and predict which companies will be flagged for high debits."""
    ledger = Ledger(spark, data_dir)
    return predict_company_high_debits(
        ledger.companies, ledger.accounts, ledger.transactions, **options
    )
