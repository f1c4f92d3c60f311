"""Financial risk indicators for companies.

Transactions are pre-aggregated by account and companies are joined last, which avoids join skew
from high-volume accounts and from companies with many accounts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, unix_date, when

from tallyfold.functions.basics import fill_null
from tallyfold.functions.dates import date_of, subtract_interval
from tallyfold.functions.money import (
    amount_of_type,
    exceeds_ratio,
    money_or_zero,
    total,
)
from tallyfold.operators.components import connected_components
from tallyfold.operators.joins import lookup_join
from tallyfold.plans.balances import account_filtered_sums
from tallyfold.plans.receivables import overdue_by_user
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import EXPORT_TIME, Labels
from tallyfold.sources.scratch import materialize


def account_owners(accounts: DataFrame) -> DataFrame:
    """Return the ``account_id`` to ``company_id`` mapping, excluding nulls."""
    return accounts.select(col("id").alias("account_id"), "company_id").dropna()


def recent_company_totals(
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: datetime | None,
    days: int,
    labels: Labels = Labels(),
) -> DataFrame:
    """Sum credits and debits per company over the last ``days``, including future-dated rows."""
    recent_txns = transactions.filter(
        col("created_at") >= subtract_interval(as_of, days=days)
    )
    return (
        account_filtered_sums(recent_txns, labels)
        .join(account_owners(accounts), "account_id")
        .groupBy("company_id")
        .agg(
            total("credits").alias("total_credits"),
            total("debits").alias("total_debits"),
        )
    )


def company_negative_accounts(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count accounts with a negative stored balance for each company that has accounts."""
    counts = accounts.groupBy(col("company_id").alias("id")).agg(
        count_if(col("balance") < 0).alias("negative_accounts")
    )
    return companies.select("id", "name", "industry").join(counts, "id")


def companies_at_risk(
    companies: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: datetime | None = None,
    days: int = 30,
    ratio: float = 2,
    labels: Labels = Labels(),
) -> DataFrame:
    """Return companies with an overdrawn account or recent debits above ``ratio`` times credits.

    Results are sorted by the number of overdrawn accounts, descending.
    """
    recent_totals = recent_company_totals(accounts, transactions, as_of, days, labels)
    is_overdrawn = col("negative_accounts") > 0
    has_high_debits = exceeds_ratio("total_debits", "total_credits", ratio)
    reason = (
        when(is_overdrawn & has_high_debits, "both")
        .when(is_overdrawn, "negative_balance")
        .when(has_high_debits, "high_debits")
    )
    return (
        company_negative_accounts(companies, accounts)
        .join(recent_totals.withColumnRenamed("company_id", "id"), "id", "left")
        .withColumns(
            {name: money_or_zero(name) for name in ("total_credits", "total_debits")}
        )
        .filter(is_overdrawn | has_high_debits)
        .withColumn("risk_reason", reason)
        .orderBy(desc("negative_accounts"), "id")
        .drop("id")
    )


def company_risk_history(
    companies: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    days: int = 30,
    ratio: float = 2,
    labels: Labels = Labels(),
) -> DataFrame:
    """Evaluate the high-debits rule over the trailing ``days`` for each company and active day."""
    amount_columns = ("credits", "debits")
    is_credit_or_debit = col("type").isin(labels.credit, labels.debit)
    daily_totals = (
        transactions.filter(col("created_at").isNotNull() & is_credit_or_debit)
        .groupBy("account_id", date_of("created_at").alias("day"))
        .agg(
            total(amount_of_type(labels.credit)).alias("credits"),
            total(amount_of_type(labels.debit)).alias("debits"),
        )
        .join(account_owners(accounts), "account_id")
        .groupBy("company_id", "day")
        .agg(*(total(name).alias(name) for name in amount_columns))
        .join(
            companies.select(col("id").alias("company_id")), "company_id", "left_semi"
        )
    )
    company_window = Window.partitionBy("company_id").orderBy(unix_date("day"))
    trailing_window = company_window.rangeBetween(1 - days, 0)
    trailing_totals = daily_totals.withColumns(
        {
            name: money_or_zero(F.sum(name).over(trailing_window))
            for name in amount_columns
        }
    )
    return trailing_totals.withColumn(
        "high_debits", exceeds_ratio("debits", "credits", ratio)
    )


def company_overdue_exposure(
    companies: DataFrame,
    accounts: DataFrame,
    users: DataFrame,
    invoices: DataFrame,
    as_of: datetime | None = None,
    days: int = 30,
) -> DataFrame:
    """Aggregate account holders' overdue invoices for each company with an overdrawn account."""
    company_users = accounts.select("company_id", "user_id").dropna().distinct()
    overdue_users = overdue_by_user(users, invoices, as_of, days)
    exposure = (
        lookup_join(
            company_users,
            overdue_users.select("user_id", "pending_count", "pending_total"),
            "user_id",
        )
        .groupBy(col("company_id").alias("id"))
        .agg(
            count("*").alias("overdue_users"),
            F.sum("pending_count").alias("overdue_count"),
            total("pending_total").alias("overdue_total"),
        )
    )
    overdrawn_companies = company_negative_accounts(companies, accounts).filter(
        "negative_accounts > 0"
    )
    return overdrawn_companies.join(exposure, "id", "left").select(
        col("id").alias("company_id"),
        "negative_accounts",
        fill_null("overdue_users", 0).alias("overdue_users"),
        fill_null("overdue_count", 0).alias("overdue_count"),
        money_or_zero("overdue_total").alias("overdue_total"),
    )


def linked_company_groups(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Group companies transitively by shared holders and count each group's overdrawn accounts.

    Edges connect each holder's companies to the one with the lowest ID, avoiding all-pairs edges.
    """
    company_ids = companies.select(col("id").alias("company_id"))
    company_users = accounts.select("company_id", "user_id").dropna().distinct()
    company_users = materialize(
        lookup_join(
            company_users, company_ids, "company_id", "left_semi", skewed_like=accounts
        )
    )
    min_company_ids = company_users.groupBy("user_id").agg(
        F.min("company_id").alias("a")
    )
    edges = lookup_join(company_users, min_company_ids, "user_id").select(
        "a", col("company_id").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("id", "company_id")

    overdrawn_counts = accounts.filter(col("balance") < 0).groupBy("company_id").count()
    members = materialize(
        company_ids.join(components, "company_id", "left")
        .join(overdrawn_counts, "company_id", "left")
        .select("company_id", coalesce("top", "company_id").alias("group_id"), "count")
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        fill_null(F.sum("count"), 0).alias("group_negative_accounts"),
    )
    return lookup_join(members, groups, "group_id").select(
        "company_id", *groups.columns
    )


def company_negative_accounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's overdrawn accounts."""
    ledger = Ledger(spark, data_dir)
    return company_negative_accounts(ledger.companies, ledger.accounts)


def companies_at_risk_query(
    spark: SparkSession, data_dir: str, as_of: datetime | None = EXPORT_TIME, **options
) -> DataFrame:
    """List at-risk companies with the reason each was flagged."""
    ledger = Ledger(spark, data_dir)
    return companies_at_risk(
        ledger.companies, ledger.accounts, ledger.transactions, as_of, **options
    )


def company_risk_history_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report on which days each company would have been flagged for high debits."""
    ledger = Ledger(spark, data_dir)
    return company_risk_history(
        ledger.companies, ledger.accounts, ledger.transactions, **options
    )


def company_overdue_exposure_query(
    spark: SparkSession, data_dir: str, as_of: datetime | None = EXPORT_TIME, **options
) -> DataFrame:
    """Report each overdrawn company's exposure to its account holders' overdue invoices."""
    ledger = Ledger(spark, data_dir)
    return company_overdue_exposure(
        ledger.companies,
        ledger.accounts,
        ledger.users,
        ledger.invoices,
        as_of,
        **options,
    )


def linked_company_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report group-level risk for companies linked by shared account holders."""
    ledger = Ledger(spark, data_dir)
    return linked_company_groups(ledger.companies, ledger.accounts)
