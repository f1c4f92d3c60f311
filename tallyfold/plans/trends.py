"""Ledger volume by calendar period. Totals are unsigned: debits are not netted against credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lag, lit, when

from tallyfold.functions.basics import ascending
from tallyfold.functions.dates import (
    extract_date_part,
    months_since_epoch,
    month_start,
    truncate_timestamp,
)
from tallyfold.functions.money import percent_change, total, sum_or_zero
from tallyfold.jobs.parsed_metadata import with_parsed_metadata
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.json_fields import with_fields
from tallyfold.sources.ledger import Ledger


def account_industries(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return ``account_id`` and ``industry`` for each account with a matching company."""
    return lookup_join(
        accounts.select(col("id").alias("account_id"), "company_id"),
        companies.select(col("id").alias("company_id"), "industry"),
        "company_id",
    ).drop("company_id")


def month_over_month(transactions: DataFrame) -> DataFrame:
    """Compute each active month's total and change from the previous one, ordered by month."""
    return _with_monthly_change(_monthly_totals(transactions)).orderBy(
        ascending("month")
    )


def industry_month_over_month(
    companies: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each industry's monthly totals and the change from its previous active month."""
    account_totals_df = _monthly_totals(
        transactions.filter(isnotnull("created_at")), "account_id"
    )
    industry_totals_df = (
        account_totals_df.join(account_industries(companies, accounts), "account_id")
        .groupBy("industry", "month")
        .agg(total("total").alias("total"))
    )
    return _with_monthly_change(industry_totals_df, "industry")


def account_month_subtotals(transactions: DataFrame) -> DataFrame:
    """Compute account-month totals, account subtotals and a grand total, labeled by ``level``.

    Each level is aggregated from the next finer one. A rollup would triple the input rows before
    aggregating them and would return no grand total for an empty ledger.
    """
    monthly_df = _monthly_totals(transactions, "account_id")
    account_totals_df = monthly_df.groupBy("account_id").agg(
        total("total").alias("total")
    )
    grand_total_df = account_totals_df.agg(total("total").alias("total"))
    return (
        monthly_df.select(lit("account_month").alias("level"), "*")
        .unionByName(
            account_totals_df.withColumn("level", lit("account")),
            allowMissingColumns=True,
        )
        .unionByName(
            grand_total_df.withColumn("level", lit("all")), allowMissingColumns=True
        )
    )


def channel_activity_by_weekday_hour(transactions: DataFrame) -> DataFrame:
    """Count and sum transactions by payment channel (from ``metadata``), weekday and hour."""
    dated_df = transactions.filter(isnotnull("created_at"))
    return (
        with_fields(dated_df, "metadata", {"channel": ("channel", "string")})
        .select(
            "channel",
            extract_date_part("created_at", "day_of_week").alias("day_of_week"),
            extract_date_part("created_at", "hour").alias("hour"),
            "amount",
        )
        .groupBy("channel", "day_of_week", "hour")
        .agg(count("*").alias("txn_count"), total("amount").alias("total"))
    )


def month_restatements(transactions: DataFrame) -> DataFrame:
    """Compare each month's total at month end with its total including late-arriving records."""
    is_late = months_since_epoch("recorded_at") > months_since_epoch("created_at")
    return (
        transactions.filter(isnotnull("created_at"))
        .groupBy(truncate_timestamp("created_at", "month").alias("month"))
        .agg(
            sum_or_zero(when(~is_late, col("amount"))).alias("total_at_close"),
            count_if(is_late).alias("late_count"),
            sum_or_zero("amount").alias("total"),
        )
        .withColumn("change_pct", percent_change("total", "total_at_close"))
    )


def account_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Group accounts into cohorts by first active month and count monthly active accounts."""
    activity_df = transactions.select(
        "account_id", months_since_epoch("created_at").alias("month")
    ).dropna()
    cohort_month = F.min("month").over(Window.partitionBy("account_id"))
    counts_df = (
        activity_df.distinct()
        .select(
            month_start(cohort_month).alias("cohort"),
            (col("month") - cohort_month).cast("bigint").alias("months_later"),
        )
        .groupBy("cohort", "months_later")
        .agg(count("*").alias("used_accounts"))
    )
    cohort_size = F.max("used_accounts").over(Window.partitionBy("cohort"))
    return counts_df.withColumn("cohort_accounts", cohort_size)


def _monthly_totals(transactions: DataFrame, *group_keys: str) -> DataFrame:
    month = truncate_timestamp("created_at", "month").alias("month")
    return transactions.groupBy(*group_keys, month).agg(total("amount").alias("total"))


def _with_monthly_change(monthly_df: DataFrame, *partition_keys: str) -> DataFrame:
    """Add the previous total and percent change. Each window partition has one row per month."""
    previous_total = lag("total").over(
        Window.partitionBy(*partition_keys).orderBy(ascending("month"))
    )
    lagged_df = monthly_df.withColumn("previous_total", previous_total)
    return lagged_df.withColumn("change_pct", percent_change("total", "previous_total"))


def month_over_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month growth in ledger volume."""
    return month_over_month(Ledger(spark, data_dir).transactions)


def industry_month_over_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month growth by industry."""
    ledger = Ledger(spark, data_dir)
    return industry_month_over_month(
        ledger.companies, ledger.accounts, ledger.transactions
    )


def account_month_subtotals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction volume with subtotals and a grand total."""
    return account_month_subtotals(Ledger(spark, data_dir).transactions)


def channel_activity_by_weekday_hour_query(
    spark: SparkSession, data_dir: str, parsed_dir: str | None = None
) -> DataFrame:
    """Report payment channel activity by weekday and hour to identify peak times."""
    transactions = with_parsed_metadata(
        Ledger(spark, data_dir).transactions, parsed_dir
    )
    return channel_activity_by_weekday_hour(transactions)


def month_restatements_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving records changed the totals of closed months."""
    return month_restatements(Ledger(spark, data_dir).transactions)


def account_cohort_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account retention by monthly cohort."""
    return account_cohort_retention(Ledger(spark, data_dir).transactions)
