"""Approximate aggregations with known error bounds that avoid a large sort or shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyfold.functions.basics import all_not_null
from tallyfold.functions.dates import date_of, truncate_timestamp
from tallyfold.operators.sketches import (
    approx_frequent_values,
    approx_quantiles,
    approx_trailing_distinct,
)
from tallyfold.plans.rankings import customer_totals
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import TRANSACTION_TYPES

_AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_spend_percentile_bounds(
    transactions: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate customer spend percentile boundaries without ranking every customer."""
    totals = customer_totals(transactions.filter(all_not_null("customer_id", "amount")))
    probabilities = [percentile / 100 for percentile in range(1, 100)]
    return approx_quantiles(totals, "total_spend", probabilities, rank_error).select(
        (col("index") + 1).cast("bigint").alias("percentile"),
        col("estimate").alias("spend_bound"),
    )


def approx_monthly_amount_quantiles(
    transactions: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per month, separately for credits and debits."""
    amounts = (
        transactions.filter(col("type").isin(*TRANSACTION_TYPES))
        .filter(all_not_null("created_at", "amount"))
        .withColumn("month", truncate_timestamp("created_at", "month"))
    )
    probabilities = list(_AMOUNT_QUANTILES.values())
    pivot_columns = (
        F.max(when(col("index") == index, col("estimate"))).alias(name)
        for index, name in enumerate(_AMOUNT_QUANTILES)
    )
    return (
        approx_quantiles(
            amounts, "amount", probabilities, rank_error, ["month", "type"]
        )
        .groupBy("month", "type", col("row_count").alias("txn_count"))
        .agg(*pivot_columns)
    )


def approx_trailing_active_accounts(
    transactions: DataFrame, days: int = 30
) -> DataFrame:
    """Estimate distinct active accounts for each day and its trailing window of ``days`` days."""
    activity = transactions.select(
        "account_id", date_of("created_at").alias("day")
    ).dropna()
    return approx_trailing_distinct(
        activity, "account_id", "day", days
    ).withColumnsRenamed({"on_day": "day_accounts", "trailing": "trailing_accounts"})


def approx_busiest_accounts(
    transactions: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find accounts with more than ``share`` of all transactions, within tolerance ``error``."""
    return approx_frequent_values(transactions, "account_id", share, error)


def approx_spend_percentile_bounds_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report approximate thresholds for assigning customers to spend percentiles."""
    return approx_spend_percentile_bounds(
        Ledger(spark, data_dir).transactions, **options
    )


def approx_monthly_amount_quantiles_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report approximate median and upper-tail transaction amounts by month."""
    return approx_monthly_amount_quantiles(
        Ledger(spark, data_dir).transactions, **options
    )


def approx_trailing_active_accounts_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report approximate daily and monthly active account counts."""
    return approx_trailing_active_accounts(
        Ledger(spark, data_dir).transactions, **options
    )


def approx_busiest_accounts_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report heavy-hitter accounts without computing a count for every account."""
    return approx_busiest_accounts(Ledger(spark, data_dir).transactions, **options)
