"""Row-level fields derived from timestamps, amounts, text and JSON. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    substring,
    trim,
)

from tallyfold.functions import text
from tallyfold.functions.basics import fill_null
from tallyfold.functions.dates import date_of, extract_date_part, truncate_timestamp
from tallyfold.functions.money import amount_per_unit
from tallyfold.jobs.parsed_metadata import with_parsed_metadata
from tallyfold.operators.json_fields import with_fields, with_match
from tallyfold.sources.ledger import Ledger

# The default account name and memo suffix match the wording used in the ledger.
DEFAULT_ACCOUNT_NAME = "Sin nombre"
MEMO_SUFFIX = " concatenado"

RECURRING_CARD_CHARGE = {"channel": "card", "attempt": 1, "tags": ["recurring"]}
COMMON_FIELDS = {
    "channel_json": ("channel", "json"),
    "channel_text": ("channel", "text"),
    "note_text": ("note", "text"),
    "device_json": ("device", "json"),
}


def transaction_calendar_fields(transactions: DataFrame) -> DataFrame:
    """Derive each transaction's truncated timestamps and date parts for time-based grouping."""
    units = ("hour", "day", "month", "year")
    date_parts = ("year", "month", "day_of_week", "hour")
    return transactions.select(
        "id",
        *(
            truncate_timestamp("created_at", unit).alias(f"{unit}_start")
            for unit in units
        ),
        date_of("created_at").alias("created_date"),
        *(extract_date_part("created_at", part).alias(part) for part in date_parts),
    )


def transaction_unit_amounts(transactions: DataFrame) -> DataFrame:
    """Return each transaction's amount (0 if null) and unit amount (null if quantity is 0)."""
    return transactions.select(
        "id",
        fill_null("amount", 0).alias("amount_or_zero"),
        amount_per_unit("amount", "quantity").alias("unit_amount"),
    )


def user_contact_fields(users: DataFrame) -> DataFrame:
    """Normalize each user's name and email address for mailing and matching."""
    return users.select(
        "id",
        text.upper("name").alias("upper_name"),
        text.lower("email").alias("lower_email"),
        text.concat_non_null("name", lit(" "), "last_name").alias("full_name"),
    )


def account_display_fields(
    accounts: DataFrame, fallback: str = DEFAULT_ACCOUNT_NAME
) -> DataFrame:
    """Return each account's name (``fallback`` if null) and its number as a string."""
    return accounts.select(
        "id",
        fill_null("name", fallback).alias("display_name"),
        col("number").cast("string").alias("number_text"),
    )


def memo_text_fields(transactions: DataFrame, suffix: str = MEMO_SUFFIX) -> DataFrame:
    """Return each memo's trimmed text, length, prefix, and text with ``suffix`` appended."""
    return transactions.select(
        "id",
        trim("memo").alias("trimmed"),
        char_length("memo").cast("bigint").alias("char_count"),
        substring("memo", 1, 3).alias("prefix"),
        concat("memo", lit(suffix)).alias("appended"),
    )


def transaction_codes_as_integers(
    transactions: DataFrame, strict: bool = False
) -> DataFrame:
    """Parse posting codes as integers. Flag malformed codes, or fail the job if ``strict``."""
    parsed = transactions.select(
        "id", "code", text.to_integer("code", strict).alias("code_value")
    )
    return parsed.withColumn("malformed", isnotnull("code") & isnull("code_value"))


def metadata_fields(
    transactions: DataFrame, fields: Mapping[str, tuple[str, str]] = COMMON_FIELDS
) -> DataFrame:
    """Extract the top-level metadata keys specified in ``fields`` as JSON or text columns."""
    extracted = with_fields(transactions, "metadata", fields)
    return extracted.select("id", *(col(f"`{name}`") for name in fields))


def metadata_contains(
    transactions: DataFrame, pattern: Any = RECURRING_CARD_CHARGE
) -> DataFrame:
    """Flag whether each row's metadata contains ``pattern``; null if it is missing or malformed."""
    return with_match(transactions, "matches", "metadata", pattern).select(
        "id", "matches"
    )


def transaction_calendar_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar columns that dashboards group by."""
    return transaction_calendar_fields(Ledger(spark, data_dir).transactions)


def transaction_unit_amounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount per unit for each transaction."""
    return transaction_unit_amounts(Ledger(spark, data_dir).transactions)


def user_contact_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized names and email addresses for mailings."""
    return user_contact_fields(Ledger(spark, data_dir).users)


def account_display_fields_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return account display labels for statements and user interfaces."""
    return account_display_fields(Ledger(spark, data_dir).accounts, **options)


def memo_text_fields_query(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return derived memo fields, including trimmed and truncated text."""
    return memo_text_fields(Ledger(spark, data_dir).transactions, **options)


def transaction_codes_as_integers_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return posting codes as integers, with malformed codes flagged."""
    return transaction_codes_as_integers(
        Ledger(spark, data_dir).transactions, **options
    )


def metadata_fields_query(
    spark: SparkSession, data_dir: str, parsed_dir: str | None = None, **options
) -> DataFrame:
    """Extract commonly used metadata fields into columns."""
    transactions = with_parsed_metadata(
        Ledger(spark, data_dir).transactions, parsed_dir
    )
    return metadata_fields(transactions, **options)


def metadata_contains_query(
    spark: SparkSession, data_dir: str, parsed_dir: str | None = None, **options
) -> DataFrame:
    """Flag transactions whose metadata matches a pattern, such as recurring card charges."""
    transactions = with_parsed_metadata(
        Ledger(spark, data_dir).transactions, parsed_dir
    )
    return metadata_contains(transactions, **options)
