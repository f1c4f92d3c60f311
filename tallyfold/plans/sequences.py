"""Ordered window calculations over transactions: row numbers, running totals, lag and lead.

Transactions are ordered by ``created_at`` (nulls last), then by ``id``. Re-sent transactions are
not deduplicated, so each duplicate counts as a separate row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import avg, col, isnotnull, lag, lit, max_by, min_by, when

from tallyfold.functions.basics import all_not_null, sort_key
from tallyfold.functions.dates import microseconds_between
from tallyfold.functions.money import cast_money_total
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.windows import (
    Measure,
    with_preceding_aggregates,
    with_row_number,
    with_running_aggregates,
    with_trailing_window,
)
from tallyfold.sources.ledger import Ledger

TIME_ORDER = ("created_at", "id")


def transaction_row_numbers(transactions: DataFrame) -> DataFrame:
    """Assign row numbers to each account's transactions, newest first."""
    df = transactions.select("id", "account_id", "amount", "created_at")
    return with_row_number(df, "rn", TIME_ORDER, ["account_id"], reverse=True)


def account_running_total(transactions: DataFrame) -> DataFrame:
    """Compute the unsigned running total per account, including the current transaction."""
    df = transactions.select("id", "account_id", "created_at", "amount")
    measures = {"running_total": Measure.sum("amount")}
    totals_df = with_running_aggregates(df, measures, TIME_ORDER, ["account_id"])
    return totals_df.withColumn("running_total", cast_money_total("running_total"))


def account_first_last_amounts(transactions: DataFrame) -> DataFrame:
    """Add the account's first and last amounts to each transaction, without skipping nulls."""
    df = transactions.select("id", "account_id", "created_at", "amount")
    first_last_df = df.groupBy("account_id").agg(
        min_by("amount", sort_key(*TIME_ORDER)).alias("first_amount"),
        max_by("amount", sort_key(*TIME_ORDER)).alias("last_amount"),
    )
    return lookup_join(df, first_last_df, "account_id", "left", match_nulls=True)


def earlier_transactions_summary(transactions: DataFrame) -> DataFrame:
    """For each transaction, aggregate all strictly earlier transactions on the same account.

    Transactions with no earlier ones are excluded. Cumulative aggregates avoid a self-join, whose
    output would grow quadratically with the number of transactions per account.
    """
    df = transactions.select("id", "account_id", "created_at", "amount")
    measures = {
        "earlier_count": Measure.sum(lit(1)),
        "earlier_total": Measure.sum("amount"),
        "earlier_min": Measure.min("amount"),
        "earlier_max": Measure.max("amount"),
    }
    valid_df = df.filter(all_not_null("account_id", "created_at"))
    return (
        with_preceding_aggregates(valid_df, measures, ["created_at"], ["account_id"])
        .filter(col("earlier_count") > 0)
        .select("id", "amount", *measures)
        .withColumn("earlier_total", cast_money_total("earlier_total"))
        .distinct()
    )


def account_previous_transaction(transactions: DataFrame) -> DataFrame:
    """Add the amount of the account's previous transaction and the time elapsed since it.

    Both columns are null when ``account_id`` is null.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        gap = microseconds_between(lag("created_at").over(window), "created_at")
        columns = {
            "previous_amount": lag("amount").over(window),
            "gap_microseconds": gap,
        }
        return {
            name: when(isnotnull("account_id"), value)
            for name, value in columns.items()
        }

    df = transactions.select("id", "account_id", "created_at", "amount")
    return with_trailing_window(
        df, build_lag_columns, reach=1, order_by=TIME_ORDER, partition_by=["account_id"]
    )


def ledger_moving_average(transactions: DataFrame, rows: int = 3) -> DataFrame:
    """Compute the ledger-wide moving average of ``amount`` over the last ``rows`` rows."""
    if rows < 1:
        raise ValueError("an average needs at least one row")
    return with_trailing_window(
        transactions.select("id", "created_at", "amount"),
        lambda window: {
            "moving_avg": avg("amount").over(window.rowsBetween(1 - rows, 0))
        },
        reach=rows - 1,
        order_by=TIME_ORDER,
    )


def ledger_previous_amount(
    transactions: DataFrame, offset: int = 1, default: int = 0
) -> DataFrame:
    """Add the amount from ``offset`` rows earlier in the whole ledger, and the difference from it.

    ``default`` is used when that row does not exist. It does not replace a null amount.
    """
    lagged_df = with_trailing_window(
        transactions.select("id", "created_at", "amount"),
        lambda window: {"previous_amount": lag("amount", offset, default).over(window)},
        reach=offset,
        order_by=TIME_ORDER,
    )
    return lagged_df.withColumn("difference", col("amount") - col("previous_amount"))


def ledger_next_amount(transactions: DataFrame, offset: int = 1) -> DataFrame:
    """Add the amount from ``offset`` rows later in the whole ledger."""
    return with_trailing_window(
        transactions.select("id", "created_at", "amount"),
        lambda desc_window: {"next_amount": lag("amount", offset).over(desc_window)},
        reach=offset,
        order_by=TIME_ORDER,
        reverse=True,
    )


def transaction_row_numbers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each account's transactions for newest-first pagination."""
    return transaction_row_numbers(Ledger(spark, data_dir).transactions)


def account_running_total_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative transaction volume per account."""
    return account_running_total(Ledger(spark, data_dir).transactions)


def account_first_last_amounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each transaction alongside its account's first and last amounts."""
    return account_first_last_amounts(Ledger(spark, data_dir).transactions)


def earlier_transactions_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions alongside a summary of their account's prior activity."""
    return earlier_transactions_summary(Ledger(spark, data_dir).transactions)


def account_previous_transaction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the previous amount and time gap for each transaction within its account."""
    return account_previous_transaction(Ledger(spark, data_dir).transactions)


def ledger_moving_average_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report the moving average of transaction amounts across the ledger."""
    return ledger_moving_average(Ledger(spark, data_dir).transactions, **options)


def ledger_previous_amount_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report the difference between each amount and the previous one in the ledger."""
    return ledger_previous_amount(Ledger(spark, data_dir).transactions, **options)


def ledger_next_amount_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report each transaction alongside the next amount in the ledger."""
    return ledger_next_amount(Ledger(spark, data_dir).transactions, **options)
