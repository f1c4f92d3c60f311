"""Join transactions to their accounts and users."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfold.functions.basics import fill_null
from tallyfold.functions.dates import timestamp_or_now
from tallyfold.operators.joins import full_outer_lookup_join, lookup_join
from tallyfold.plans.activity import HISTORY_START
from tallyfold.sources.ledger import Ledger


def transactions_with_account_name(
    accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Inner join transactions to accounts to add the account name."""
    facts = transactions.select("account_id", "amount", "created_at")
    return lookup_join(facts, _select_account_names(accounts), "account_id").select(
        "name", "amount", "created_at"
    )


def transaction_counts_by_account_name(
    accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count transactions per account name, combining accounts that share a name."""
    counts = transactions.groupBy("account_id").count()
    joined = _select_account_names(accounts).join(counts, "account_id", "left")
    return joined.groupBy("name").agg(fill_null(F.sum("count"), 0).alias("txn_count"))


def accounts_and_transactions_full(
    accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Full outer join accounts and transactions, keeping unmatched rows from both sides."""
    facts = transactions.select("account_id", "amount")
    return full_outer_lookup_join(
        facts, _select_account_names(accounts), "account_id"
    ).select("name", "amount")


def user_transactions_since(
    users: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    since: datetime = HISTORY_START,
) -> DataFrame:
    """Return transactions at or after ``since``, with the account number and holder's name."""
    account_holders = lookup_join(
        accounts.select(col("id").alias("account_id"), "user_id", "number"),
        users.select(col("id").alias("user_id"), "name"),
        "user_id",
    )
    recent_txns = transactions.filter(col("created_at") >= timestamp_or_now(since))
    joined = lookup_join(
        recent_txns.select("account_id", "amount"), account_holders, "account_id"
    )
    return joined.select("name", "number", "amount")


def _select_account_names(accounts: DataFrame) -> DataFrame:
    return accounts.select(col("id").alias("account_id"), "name")


def transactions_with_account_name_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """List transactions with their account names."""
    ledger = Ledger(spark, data_dir)
    return transactions_with_account_name(ledger.accounts, ledger.transactions)


def transaction_counts_by_account_name_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report transaction counts by account name."""
    ledger = Ledger(spark, data_dir)
    return transaction_counts_by_account_name(ledger.accounts, ledger.transactions)


def accounts_and_transactions_full_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """List all accounts and transactions for auditing, including unmatched rows."""
    ledger = Ledger(spark, data_dir)
    return accounts_and_transactions_full(ledger.accounts, ledger.transactions)


def user_transactions_since_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """List recent transactions with their account holders."""
    ledger = Ledger(spark, data_dir)
    return user_transactions_since(
        ledger.users, ledger.accounts, ledger.transactions, **options
    )
