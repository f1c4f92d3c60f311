"""Account activity reports: transaction volume, frequency and recency."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from tallyfold.functions.basics import sort_key
from tallyfold.functions.dates import timestamp_or_now, subtract_interval
from tallyfold.functions.money import total, sum_or_zero
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import ACTIVE, EXPORT_TIME

# Default account and start time for history lookups.
HISTORY_ACCOUNT = "ABC"
HISTORY_START = datetime(2026, 1, 1)


def active_accounts(accounts: DataFrame, status: str = ACTIVE) -> DataFrame:
    """Return the id and name of each account whose status exactly matches ``status``."""
    return accounts.filter(col("status") == status).select("id", "name")


def account_history(
    transactions: DataFrame,
    account: str = HISTORY_ACCOUNT,
    after: datetime = HISTORY_START,
) -> DataFrame:
    """Return one account's transactions created strictly later than ``after``."""
    is_recent = col("created_at") > timestamp_or_now(after)
    return transactions.filter((col("account_id") == account) & is_recent)


def account_activity_summary(transactions: DataFrame) -> DataFrame:
    """Return each account's transaction count, unsigned total, and first and last timestamps."""
    return transactions.groupBy("account_id").agg(
        count("*").alias("txn_count"),
        total("amount").alias("total"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def high_volume_accounts(
    transactions: DataFrame, min_total: int | Decimal = 10_000
) -> DataFrame:
    """Return accounts whose unsigned total is strictly above ``min_total``."""
    high_volume_df = account_activity_summary(transactions).filter(
        col("total") > min_total
    )
    return high_volume_df.select("account_id", "total", "txn_count")


def busy_high_volume_accounts(
    transactions: DataFrame, min_count: int = 10, min_total: int | Decimal = 50_000
) -> DataFrame:
    """Return accounts with more than ``min_count`` transactions and a total above ``min_total``."""
    frequent_df = high_volume_accounts(transactions, min_total).filter(
        col("txn_count") > min_count
    )
    return frequent_df.select("account_id", "txn_count", "total")


def get_latest_per_account(transactions: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each account's latest row.

    Null timestamps count as latest, and ``id`` breaks ties. Using an aggregate reduces skewed
    accounts before the shuffle and also works on streaming DataFrames.
    """
    latest = max_by(struct(*columns), sort_key("created_at", "id")).alias("latest")
    return (
        transactions.groupBy("account_id").agg(latest).select("account_id", "latest.*")
    )


def latest_transaction(transactions: DataFrame) -> DataFrame:
    """Return each account's most recent transaction."""
    return get_latest_per_account(transactions, "amount", "created_at", "type")


def inactive_accounts(
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: datetime | None = None,
    days: int = 30,
) -> DataFrame:
    """Return accounts of any status that were never used or last used over ``days`` days ago."""
    last_txn_df = transactions.groupBy(col("account_id").alias("id")).agg(
        F.max("created_at").alias("last_transaction_at")
    )
    last_txn_at = col("last_transaction_at")
    is_inactive = last_txn_at.isNull() | (
        last_txn_at < subtract_interval(as_of, days=days)
    )
    return (
        accounts.select("id", "name")
        .join(last_txn_df, "id", "left")
        .filter(is_inactive)
    )


def account_lookback_totals(
    transactions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each account's unsigned totals for 7-day, 30-day, 1-month and 1-year lookbacks."""
    lookback_starts = {
        "total_7_days": subtract_interval(as_of, days=7),
        "total_30_days": subtract_interval(as_of, days=30),
        "total_1_month": subtract_interval(as_of, months=1),
        "total_1_year": subtract_interval(as_of, years=1),
    }
    totals = (
        sum_or_zero(when(col("created_at") >= start, col("amount"))).alias(name)
        for name, start in lookback_starts.items()
    )
    return transactions.groupBy("account_id").agg(*totals)


def active_accounts_query(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List active accounts."""
    return active_accounts(Ledger(spark, data_dir).accounts, **options)


def account_history_query(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Look up one account's history directly from the ledger, without a precomputed copy."""
    return account_history(Ledger(spark, data_dir).transactions, **options)


def account_activity_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's transaction volume and period of activity."""
    return account_activity_summary(Ledger(spark, data_dir).transactions)


def high_volume_accounts_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find accounts with a high total transaction amount."""
    return high_volume_accounts(Ledger(spark, data_dir).transactions, **options)


def busy_high_volume_accounts_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find accounts with both a high total amount and a high transaction count."""
    return busy_high_volume_accounts(Ledger(spark, data_dir).transactions, **options)


def latest_transaction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest transaction for each account."""
    return latest_transaction(Ledger(spark, data_dir).transactions)


def inactive_accounts_query(
    spark: SparkSession, data_dir: str, as_of: datetime | None = EXPORT_TIME, **options
) -> DataFrame:
    """Find dormant and never-used accounts for follow-up or closure."""
    ledger = Ledger(spark, data_dir)
    return inactive_accounts(ledger.accounts, ledger.transactions, as_of, **options)


def account_lookback_totals_query(
    spark: SparkSession, data_dir: str, as_of: datetime | None = EXPORT_TIME
) -> DataFrame:
    """Compare each account's short-term and long-term volume."""
    return account_lookback_totals(Ledger(spark, data_dir).transactions, as_of)
