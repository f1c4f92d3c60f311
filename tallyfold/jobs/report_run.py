"""Generate the ten standard ledger reports for a given reporting time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyfold.functions.dates import (
    timestamp_or_now,
    subtract_interval,
    get_session_time,
)
from tallyfold.plans import (
    activity,
    balances,
    duplicates,
    rankings,
    receivables,
    risk,
    trends,
)
from tallyfold.session import run_concurrently
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import EXPORT_TIME
from tallyfold.sources.scratch import (
    format_folder_timestamp,
    resolve_job_folder,
    materialize,
)
from tallyfold.sources.store import StoredTable

_RECENT_DAYS = 30


def build_standard_reports(
    ledger: Ledger, as_of: datetime
) -> dict[str, Callable[[], DataFrame]]:
    """Return lazy report builders keyed by name. All input tables are validated up front.

    Six reports need only totals and share one transaction pre-aggregation, computed on first use.
    """
    accounts = ledger.accounts
    transactions = ledger.transactions
    customers = ledger.customers
    companies = ledger.companies
    users = ledger.users
    invoices = ledger.invoices
    compute_totals = cache(
        lambda: materialize(_preaggregate_transactions(transactions, as_of))
    )
    lock = Lock()

    def get_totals() -> DataFrame:
        with lock:
            return compute_totals()

    return {
        "top_accounts_by_balance": lambda: balances.top_accounts_by_balance(
            accounts, get_totals(), stands_for="count"
        ),
        "overdue_invoices": lambda: receivables.overdue_invoices(
            users, invoices, as_of
        ),
        "latest_transaction": lambda: activity.latest_transaction(transactions),
        "duplicate_transactions": lambda: duplicates.duplicate_transactions(
            transactions
        ),
        "month_over_month": lambda: trends.month_over_month(transactions),
        "spend_percentiles": lambda: rankings.spend_percentiles(get_totals()),
        "top_customers_by_category": lambda: rankings.top_customers_by_category(
            get_totals(), customers
        ),
        "companies_at_risk": lambda: risk.companies_at_risk(
            companies, accounts, get_totals(), as_of, _RECENT_DAYS
        ),
        "negative_balances": lambda: balances.negative_balances(get_totals()),
        "inactive_accounts": lambda: activity.inactive_accounts(
            accounts, get_totals(), as_of
        ),
    }


def _preaggregate_transactions(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate transactions by account, customer, type and whether they are recent.

    Each row has the total ``amount`` and latest ``created_at``, so reports read it as a transaction.
    """
    is_recent = col("created_at") >= subtract_interval(as_of, days=_RECENT_DAYS)
    grouped = transactions.groupBy(
        "account_id", "customer_id", "type", is_recent.alias("is_recent")
    )
    return grouped.agg(
        F.sum("amount").alias("amount"),
        F.max("created_at").alias("created_at"),
        count("*").alias("count"),
    )


def get_report_table(
    spark: SparkSession, folder: str, as_of: datetime, name: str
) -> StoredTable:
    """Return the output table for report ``name`` in the run for ``as_of``."""
    return StoredTable(spark, f"{folder}/{format_folder_timestamp(as_of)}/{name}")


def run_ledger_reports(
    ledger: Ledger, folder: str, as_of: datetime, concurrency: int = 4
) -> DataFrame:
    """Write the ten standard reports for ``as_of`` and return the row count of each.

    Reports completed by an earlier run with the same ``as_of`` are reused. Reports run
    concurrently so that small stages do not leave the cluster idle.
    """
    reports = build_standard_reports(ledger, as_of)

    def run_report(name: str) -> DataFrame:
        table = get_report_table(ledger.spark, folder, as_of, name)
        if not table.exists():
            table.replace(reports[name]())
        return table.read().select(
            lit(name).alias("report"),
            timestamp_or_now(as_of).alias("as_of"),
            count("*").alias("row_count"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(ledger.spark, run_report, reports, concurrency),
    )


def ledger_report_run_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = EXPORT_TIME,
    **options,
) -> DataFrame:
    """Generate and store all ten standard reports as a restartable job."""
    folder = resolve_job_folder(spark, output_dir, "reports")
    return run_ledger_reports(
        Ledger(spark, data_dir), folder, as_of or get_session_time(spark), **options
    )
