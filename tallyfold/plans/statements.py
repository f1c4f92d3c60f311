"""Signed account balances over time: monthly statements and overdraft episodes.

Transactions are pre-aggregated by account and month or day, so each window partition has at most
one row per calendar period regardless of the account's transaction volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    sequence,
    when,
)

from tallyfold.functions.basics import all_not_null
from tallyfold.functions.dates import (
    date_of,
    timestamp_or_now,
    months_since_epoch,
    month_start,
)
from tallyfold.functions.money import (
    amount_of_type,
    cast_money_total,
    signed_amount,
    total,
    sum_or_zero,
)
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import CREDIT, EXPORT_TIME


def monthly_account_statements(
    accounts: DataFrame, transactions: DataFrame, last_month: date | None = None
) -> DataFrame:
    """Build monthly statements for each known account, including months with no activity.

    Statements run from the account's first transaction through the month containing
    ``last_month``, which defaults to the current month.
    """
    end_month = months_since_epoch(timestamp_or_now(last_month))
    outflow = when(~col("type").eqNullSafe(CREDIT), col("amount"))
    active_months_df = (
        transactions.withColumn("used_month", months_since_epoch("created_at"))
        .filter(col("used_month") <= end_month)
        .groupBy("account_id", "used_month")
        .agg(
            sum_or_zero(amount_of_type(CREDIT)).alias("money_in"),
            sum_or_zero(outflow).alias("money_out"),
            count("*").alias("txn_count"),
        )
        .join(accounts.select(col("id").alias("account_id")), "account_id", "left_semi")
    )
    account_window = Window.partitionBy("account_id").orderBy("used_month")
    net_change = col("money_in") - col("money_out")
    fill_end_month = coalesce(lead("used_month").over(account_window) - 1, end_month)
    balances_df = active_months_df.withColumns(
        {
            "closing_balance": cast_money_total(F.sum(net_change).over(account_window)),
            "quiet_until": fill_end_month,
        }
    )

    is_active_month = col("month") == col("used_month")
    activity_columns = ("money_in", "money_out", "txn_count")
    return (
        balances_df.withColumn("month", explode(sequence("used_month", "quiet_until")))
        .withColumns(
            {
                name: when(is_active_month, col(name)).otherwise(0)
                for name in activity_columns
            }
        )
        .select(
            "account_id",
            month_start("month").alias("month"),
            cast_money_total(col("closing_balance") - net_change).alias(
                "opening_balance"
            ),
            "money_in",
            "money_out",
            "closing_balance",
            "txn_count",
        )
    )


def overdraft_episodes(transactions: DataFrame) -> DataFrame:
    """Find periods of negative end-of-day balance, with their lowest balance and recovery date."""
    daily_df = (
        transactions.filter(all_not_null("account_id", "created_at", "amount"))
        .groupBy("account_id", date_of("created_at").alias("day"))
        .agg(total(signed_amount()).alias("movement"))
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    is_negative = col("balance") < 0
    was_negative = col("balance") - col("movement") < 0
    return (
        daily_df.withColumn(
            "balance", cast_money_total(F.sum("movement").over(account_window))
        )
        .filter(is_negative | was_negative)
        .withColumn("episode", count_if(~was_negative).over(account_window))
        .groupBy("account_id", "episode")
        .agg(
            F.min("day").alias("start_day"),
            F.min(when(~is_negative, col("day"))).alias("recovered_day"),
            F.min("balance").alias("lowest_balance"),
        )
        .drop("episode")
    )


def monthly_account_statements_query(
    spark: SparkSession, data_dir: str, as_of: date | None = EXPORT_TIME
) -> DataFrame:
    """Report monthly statement figures for each account."""
    ledger = Ledger(spark, data_dir)
    return monthly_account_statements(
        ledger.accounts, ledger.transactions, last_month=as_of
    )


def overdraft_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start date, recovery date and lowest balance of each overdraft."""
    return overdraft_episodes(Ledger(spark, data_dir).transactions)
