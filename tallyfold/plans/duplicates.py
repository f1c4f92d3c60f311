"""Detect duplicate transactions and potential double charges."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallyfold.functions.dates import date_of, microseconds_between
from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.operators.pairs import find_pairs_within_gap
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.scratch import materialize


def same_day_groups(transactions: DataFrame) -> DataFrame:
    """Return the row count and first and last timestamps per account, amount and calendar day."""
    return transactions.groupBy(
        "account_id", "amount", date_of("created_at").alias("day")
    ).agg(
        count("*").alias("repeats"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return (account, amount, day) groups with multiple transactions, highest count first."""
    duplicates = same_day_groups(transactions).filter(col("repeats") > 1)
    # Also sort by the group keys to avoid skew: otherwise all groups of two go to a single task.
    return duplicates.select("account_id", "amount", "day", "repeats").orderBy(
        desc("repeats"), "account_id", "day", "amount"
    )


def repeated_charge_pairs(transactions: DataFrame, hours: float = 24) -> DataFrame:
    """Pair distinct transactions with the same account, customer and amount within ``hours``."""
    keys = ("account_id", "customer_id", "amount")
    charges = materialize(deduplicate_by_id(transactions, *keys, "created_at"))
    gap = microseconds_between("earlier.created_at", "later.created_at")
    return find_pairs_within_gap(
        charges, keys, "created_at", timedelta(hours=hours)
    ).select(
        col("earlier.id").alias("earlier_id"),
        col("later.id").alias("later_id"),
        "account_id",
        "amount",
        gap.alias("gap_microseconds"),
    )


def duplicate_transactions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amounts posted to the same account more than once in a day."""
    return duplicate_transactions(Ledger(spark, data_dir).transactions)


def repeated_charge_pairs_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report potential double charges as transaction pairs, including pairs that span midnight."""
    return repeated_charge_pairs(Ledger(spark, data_dir).transactions, **options)
