"""Load raw transactions into clean and quarantine partitions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from tallyfold.functions.dates import truncate_timestamp
from tallyfold.functions.money import total
from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.operators.joins import lookup_join
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import TRANSACTION_TYPES
from tallyfold.sources.scratch import resolve_job_folder, materialize
from tallyfold.sources.store import StoredTable

LOADED = "loaded"


class LoadResult(NamedTuple):
    """The rows written by a load. Quarantined rows include an ``outcome`` column."""

    clean: DataFrame
    quarantine: DataFrame


def classify(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Deduplicate by id and set ``outcome`` to the first failed validation rule, or 'loaded'.

    Unknown account ids are computed first. There are usually few enough for Spark to
    broadcast, which avoids a second shuffle of the wide rows.
    """
    known_ids_df = accounts.select(col("id").alias("account_id"))
    unknown_ids_df = (
        transactions.select("account_id")
        .distinct()
        .join(known_ids_df, "account_id", "left_anti")
    )
    unknown_ids_df = materialize(unknown_ids_df.withColumn("is_unknown", lit(True)))
    outcome = (
        when(isnull("account_id") | col("is_unknown"), "unknown_account")
        .when(isnull("amount"), "missing_amount")
        .when(isnull("created_at"), "missing_time")
        .when(col("type").isin(*TRANSACTION_TYPES), LOADED)
        .otherwise("unknown_type")
    )
    flagged_df = lookup_join(transactions, unknown_ids_df, "account_id", "left")
    return deduplicate_by_id(
        flagged_df.select(*transactions.columns, outcome.alias("outcome"))
    )


def write_clean_and_quarantine(
    accounts: DataFrame, transactions: DataFrame, folder: str
) -> LoadResult:
    """Overwrite the clean and quarantine partitions in a single write to keep them consistent."""
    area = when(col("outcome") == LOADED, "clean").otherwise("quarantine")
    classified_df = classify(accounts, transactions).withColumn("area", area)
    table = StoredTable(
        classified_df.sparkSession,
        folder,
        classified_df.schema,
        partition_by=["area", "outcome"],
    )
    table.replace(classified_df)
    stored_df = table.read()
    return LoadResult(
        clean=stored_df.filter(col("area") == "clean").drop("area", "outcome"),
        quarantine=stored_df.filter(col("area") == "quarantine").drop("area"),
    )


def load_transactions(
    accounts: DataFrame, transactions: DataFrame, folder: str
) -> DataFrame:
    """Load deduplicated transactions, quarantine invalid ones, and total by outcome and month."""
    result = write_clean_and_quarantine(accounts, transactions, folder)
    return (
        result.quarantine.unionByName(result.clean.withColumn("outcome", lit(LOADED)))
        .groupBy("outcome", truncate_timestamp("created_at", "month").alias("month"))
        .agg(count("*").alias("row_count"), total("amount").alias("total"))
    )


def load_transactions_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid transactions and quarantine invalid ones for review."""
    ledger = Ledger(spark, data_dir)
    folder = resolve_job_folder(spark, output_dir, "loaded_transactions")
    return load_transactions(ledger.accounts, ledger.transactions, folder)
