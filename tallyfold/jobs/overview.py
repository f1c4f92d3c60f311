"""Build a per-account overview from replicas that are already bucketed by account."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull

from tallyfold.functions.basics import fill_null
from tallyfold.functions.dates import date_of, subtract_interval
from tallyfold.functions.money import (
    amount_of_type,
    cast_money_total,
    money_or_zero,
    total,
)
from tallyfold.jobs.layouts import ACCOUNT_FOLDER
from tallyfold.jobs.ledger_copies import AccountBucketedReplica, refresh_concurrently
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import CREDIT, DEBIT, EXPORT_TIME
from tallyfold.sources.scratch import create_scratch_folder

_ACCOUNTS_FOLDER = "accounts_by_id"


def stored_account_overview(
    accounts: DataFrame,
    transactions: DataFrame,
    folder: str,
    as_of: datetime | None = None,
    days: int = 30,
) -> DataFrame:
    """Return totals, same-day duplicates and last activity for each account id in either table.

    ``known`` flags ids found in ``accounts``; ``inactive`` flags those with no transactions
    since ``days`` before ``as_of``. The two replicas under ``folder`` are refreshed first.
    Both are bucketed by account, so neither the aggregations nor the join need a shuffle.
    """
    spark = transactions.sparkSession
    account_replica = AccountBucketedReplica(
        spark, f"{folder}/{_ACCOUNTS_FOLDER}", accounts.schema, key="id"
    )
    transaction_replica = AccountBucketedReplica(
        spark, f"{folder}/{ACCOUNT_FOLDER}", transactions.schema
    )
    refresh_concurrently(
        (account_replica, accounts), (transaction_replica, transactions)
    )

    known_accounts_df = account_replica.per_account(
        lambda df: df.select("id", "name", "status")
    )
    joined_df = transaction_replica.per_account(_aggregate_account_activity).join(
        known_accounts_df, col("account_id") == col("id"), "full"
    )
    credits = money_or_zero("credits")
    debits = money_or_zero("debits")
    is_inactive = col("last_at") < subtract_interval(as_of, days=days)
    return joined_df.select(
        coalesce("account_id", "id").alias("account_id"),
        isnotnull("id").alias("known"),
        "name",
        "status",
        fill_null("rows", 0).alias("txn_count"),
        credits.alias("total_credits"),
        debits.alias("total_debits"),
        cast_money_total(credits - debits).alias("balance"),
        fill_null("repeated", 0).alias("duplicate_groups"),
        col("last_at").alias("last_transaction_at"),
        fill_null(is_inactive, True).alias("inactive"),
    )


def _aggregate_account_activity(transactions: DataFrame) -> DataFrame:
    daily_groups_df = transactions.groupBy(
        "account_id", "amount", date_of("created_at")
    ).agg(
        count("*").alias("rows"),
        total(amount_of_type(CREDIT)).alias("credits"),
        total(amount_of_type(DEBIT)).alias("debits"),
        F.max("created_at").alias("last_at"),
    )
    return daily_groups_df.groupBy("account_id").agg(
        F.sum("rows").alias("rows"),
        total("credits").alias("credits"),
        total("debits").alias("debits"),
        F.max("last_at").alias("last_at"),
        count_if(col("rows") > 1).alias("repeated"),
    )


def stored_account_overview_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = EXPORT_TIME,
    **options,
) -> DataFrame:
    """Report each account's balance, last activity and suspected duplicates to account managers."""
    ledger = Ledger(spark, data_dir)
    folder = output_dir or create_scratch_folder(spark)
    return stored_account_overview(
        ledger.accounts, ledger.transactions, folder, as_of, **options
    )
