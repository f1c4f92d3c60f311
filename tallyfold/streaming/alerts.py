"""Alerts that are raised, updated and cleared as transactions arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.functions.dates import subtract_interval, get_session_time
from tallyfold.functions.money import (
    amount_of_type,
    cast_money_total,
    exceeds_ratio,
    sum_or_zero,
)
from tallyfold.operators.presumming import preaggregate_batches
from tallyfold.operators.sizing import fits_broadcast
from tallyfold.plans.duplicates import same_day_groups
from tallyfold.plans.risk import account_owners
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import CREDIT, DEBIT, EXPORT_TIME
from tallyfold.sources.scratch import format_folder_timestamp, resolve_job_folder
from tallyfold.sources.shards import ShardedTable
from tallyfold.streaming.runner import (
    StreamJob,
    start_upsert_stream,
    with_rocksdb_state_store,
)


def stream_duplicate_alerts(
    transactions: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamJob:
    """Alert when an amount is posted to an account more than once in a day, and track the count.

    The state store counts every group. Alerts are sharded by day, so a batch rewrites few of them.
    """
    alerts = same_day_groups(transactions).filter(col("repeats") > 1)
    charge_keys = ["account_id", "amount"]
    table = ShardedTable(
        alerts.sparkSession, folder, alerts.schema, "day", then_by=charge_keys
    )
    return start_upsert_stream(
        with_rocksdb_state_store(alerts), table, ["day", *charge_keys], trigger_interval
    )


def stream_company_debit_alerts(
    companies: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    folder: str,
    as_of: datetime,
    days: int = 30,
    ratio: float = 2,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain a table of companies whose recent debits exceed ``ratio`` times recent credits.

    The window starts ``days`` before ``as_of`` and has no end. Resuming with different parameters
    raises an error. The stream is joined to the static accounts, and the state store holds two sums
    per company. If the accounts are too large to broadcast, each task pre-aggregates its rows to
    reduce skew from hot accounts.
    """
    type_by_column = {"total_credits": CREDIT, "total_debits": DEBIT}
    amounts = transactions.filter(
        col("created_at") >= subtract_interval(as_of, days=days)
    ).select(
        "account_id",
        *(
            cast_money_total(amount_of_type(txn_type)).alias(name)
            for name, txn_type in type_by_column.items()
        ),
    )
    if not fits_broadcast(owners := account_owners(accounts)):
        amounts = preaggregate_batches(amounts, dict.fromkeys(type_by_column, "sum"))
    totals = (
        amounts.join(owners, "account_id")
        .groupBy("company_id")
        .agg(*(sum_or_zero(name).alias(name) for name in type_by_column))
        .join(companies.select(col("id").alias("company_id"), "name"), "company_id")
        .select("company_id", "name", *type_by_column)
    )
    table = ShardedTable(totals.sparkSession, folder, totals.schema, "company_id")
    table.hold_terms(as_of=as_of, days=days, ratio=ratio)
    has_high_debits = exceeds_ratio("total_debits", "total_credits", ratio)
    return start_upsert_stream(
        totals, table, ["company_id"], trigger_interval, keep=has_high_debits
    )


def stream_duplicate_alerts_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Alert on possible duplicate transactions as they arrive."""
    transactions = Ledger(spark, data_dir).stream("account_transactions")
    folder = resolve_job_folder(spark, output_dir, "duplicate_alerts")
    return stream_duplicate_alerts(transactions, folder, **options).result()


def stream_company_debit_alerts_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = EXPORT_TIME,
    **options,
) -> DataFrame:
    """Alert on companies whose debits far exceed their credits."""
    ledger = Ledger(spark, data_dir)
    as_of = as_of or get_session_time(spark)
    transactions = ledger.stream("account_transactions")
    folder = resolve_job_folder(
        spark, output_dir, f"company_debit_alerts/{format_folder_timestamp(as_of)}"
    )
    return stream_company_debit_alerts(
        ledger.companies, ledger.accounts, transactions, folder, as_of, **options
    ).result()
