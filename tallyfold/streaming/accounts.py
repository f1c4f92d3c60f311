"""Per-account metrics, updated incrementally from a stream of transactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyfold.functions.money import signed_amount, total
from tallyfold.operators.spells import sessionize_events
from tallyfold.plans.activity import get_latest_per_account
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.scratch import resolve_job_folder
from tallyfold.sources.shards import ShardedTable
from tallyfold.streaming.runner import (
    StreamJob,
    start_upsert_stream,
    with_rocksdb_state_store,
)


def stream_negative_balances(
    transactions: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamJob:
    """Maintain a table of accounts with a negative signed balance, deleting those that recover."""
    balances = transactions.groupBy("account_id").agg(
        total(signed_amount()).alias("balance"), count("*").alias("txn_count")
    )
    table = _make_account_sharded_table(balances, folder)
    return start_upsert_stream(
        balances, table, ["account_id"], trigger_interval, keep=col("balance") < 0
    )


def stream_latest_transaction(
    transactions: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamJob:
    """Maintain each account's latest transaction, regardless of arrival order."""
    latest_df = get_latest_per_account(
        transactions, "id", "amount", "created_at", "type"
    )
    return start_upsert_stream(
        latest_df,
        _make_account_sharded_table(latest_df, folder),
        ["account_id"],
        trigger_interval,
    )


def stream_account_activity_spells(
    transactions: DataFrame,
    folder: str,
    days: int = 30,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain each account's activity sessions, split by inactivity gaps longer than ``days``.

    Spark's session windows would drop a late row that should merge two sessions. Sessions are held
    in keyed state instead, and each batch replaces the stored sessions of its accounts. Resuming
    with different ``days`` raises an error.
    """
    sessions = sessionize_events(
        transactions, "account_id", "created_at", timedelta(days=days)
    )
    table = _make_account_sharded_table(sessions, folder)
    table.hold_terms(days=days)
    return start_upsert_stream(
        with_rocksdb_state_store(sessions), table, ["account_id"], trigger_interval
    )


def _make_account_sharded_table(df: DataFrame, folder: str) -> ShardedTable:
    return ShardedTable(df.sparkSession, folder, df.schema, "account_id")


def stream_negative_balances_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Maintain a live table of accounts with a negative balance."""
    transactions = Ledger(spark, data_dir).stream("account_transactions")
    folder = resolve_job_folder(spark, output_dir, "negative_balance_list")
    return stream_negative_balances(transactions, folder, **options).result()


def stream_latest_transaction_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Maintain a live table of the latest transaction for each account."""
    transactions = Ledger(spark, data_dir).stream("account_transactions")
    folder = resolve_job_folder(spark, output_dir, "latest_transactions")
    return stream_latest_transaction(transactions, folder, **options).result()


def stream_account_activity_spells_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Maintain a live table of activity sessions for each account."""
    transactions = Ledger(spark, data_dir).stream("account_transactions")
    folder = resolve_job_folder(spark, output_dir, "activity_spells")
    return stream_account_activity_spells(transactions, folder, **options).result()
