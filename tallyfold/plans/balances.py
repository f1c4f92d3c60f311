"""Account balance reports.

The reports distinguish three definitions of balance. The *stored* balance is a column of the
accounts table. The *net* balance is credits minus debits and ignores other types. The *signed*
balance subtracts everything that is not a credit, including fees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyfold.functions.money import (
    amount_of_type,
    cast_money_total,
    money_or_zero,
    signed_amount,
    total,
)
from tallyfold.operators.ranking import filter_top_ranks
from tallyfold.plans.activity import active_accounts
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import Labels


def signed_amounts(transactions: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """Return each transaction's signed amount: positive for a credit, otherwise negative."""
    return transactions.select(
        "id", "account_id", signed_amount(labels).alias("signed_amount")
    )


def account_credit_debit_pivot(
    transactions: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Return each account's credits, debits and signed balance, with 0 for a missing type."""
    return transactions.groupBy("account_id").agg(
        total(amount_of_type(labels.credit, otherwise=0)).alias("total_credits"),
        total(amount_of_type(labels.debit, otherwise=0)).alias("total_debits"),
        total(signed_amount(labels)).alias("balance"),
    )


def account_filtered_sums(
    transactions: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Return each account's total credits and debits, with null for a missing type."""
    return transactions.groupBy("account_id").agg(
        total(amount_of_type(labels.credit)).alias("credits"),
        total(amount_of_type(labels.debit)).alias("debits"),
    )


def top_accounts_by_balance(
    accounts: DataFrame,
    transactions: DataFrame,
    n: int = 5,
    labels: Labels = Labels(),
    stands_for: str | None = None,
) -> DataFrame:
    """Return the active accounts with the ``n`` highest distinct net balances, including ties.

    Accounts without transactions are excluded. For pre-aggregated input, ``stands_for`` names the
    column that holds each row's transaction count.
    """
    totals_df = transactions.groupBy(col("account_id").alias("id")).agg(
        total(amount_of_type(labels.credit, otherwise=0)).alias("total_credits"),
        total(amount_of_type(labels.debit, otherwise=0)).alias("total_debits"),
        F.sum(stands_for or lit(1)).alias("txn_count"),
    )
    balance = cast_money_total(col("total_credits") - col("total_debits")).alias(
        "balance"
    )
    candidates_df = totals_df.join(
        active_accounts(accounts, labels.active), "id"
    ).select("name", "total_credits", "total_debits", balance, "txn_count")
    return filter_top_ranks(candidates_df, "balance", n)


def negative_balances(transactions: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """Return account ids with a negative signed balance, even if not in the accounts table."""
    balances_df = account_credit_debit_pivot(transactions, labels).select(
        "account_id", "balance"
    )
    return balances_df.filter(col("balance") < 0)


def overdrawn_active_accounts(
    accounts: DataFrame, transactions: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Return active accounts with a negative signed balance, most overdrawn first."""
    overdrawn_df = negative_balances(transactions, labels).withColumnRenamed(
        "account_id", "id"
    )
    active_overdrawn_df = overdrawn_df.join(
        active_accounts(accounts, labels.active), "id"
    )
    return active_overdrawn_df.orderBy("balance", "id").select("name", "balance")


def account_balance_reconciliation(
    accounts: DataFrame, transactions: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Return every account's three balances and the difference of stored minus signed."""
    totals_df = account_credit_debit_pivot(transactions, labels)
    stored_df = accounts.select(
        col("id").alias("account_id"), col("balance").alias("stored_balance")
    )
    return stored_df.join(totals_df, "account_id", "left").select(
        "account_id",
        "stored_balance",
        cast_money_total(
            money_or_zero("total_credits") - money_or_zero("total_debits")
        ).alias("net_balance"),
        money_or_zero("balance").alias("signed_balance"),
        cast_money_total(col("stored_balance") - money_or_zero("balance")).alias(
            "difference"
        ),
    )


def signed_amounts_query(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List signed transaction amounts, which can be summed directly into balances."""
    return signed_amounts(Ledger(spark, data_dir).transactions, **options)


def account_credit_debit_pivot_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compare each account's total credits and debits."""
    return account_credit_debit_pivot(Ledger(spark, data_dir).transactions, **options)


def account_filtered_sums_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Distinguish accounts with no credits or no debits from those whose amounts sum to zero."""
    return account_filtered_sums(Ledger(spark, data_dir).transactions, **options)


def top_accounts_by_balance_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """List the active accounts with the highest net balances."""
    ledger = Ledger(spark, data_dir)
    return top_accounts_by_balance(ledger.accounts, ledger.transactions, **options)


def negative_balances_query(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find every account id whose outflows exceed its inflows."""
    return negative_balances(Ledger(spark, data_dir).transactions, **options)


def overdrawn_active_accounts_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """List overdrawn active accounts for follow-up, most overdrawn first."""
    ledger = Ledger(spark, data_dir)
    return overdrawn_active_accounts(ledger.accounts, ledger.transactions, **options)


def account_balance_reconciliation_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Reconcile stored balances against transactions."""
    ledger = Ledger(spark, data_dir)
    return account_balance_reconciliation(
        ledger.accounts, ledger.transactions, **options
    )
