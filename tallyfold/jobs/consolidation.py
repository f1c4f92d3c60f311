"""Consolidates ledgers that use different type and status labels into a single ledger."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tallyfold.functions.money import amount_of_type, signed_amount, sum_or_zero
from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import ACTIVE, CREDIT, DEBIT, PARTNER_LABELS, Labels
from tallyfold.sources.scratch import resolve_job_folder
from tallyfold.sources.store import StoredTable


def with_standard_labels(transactions: DataFrame, labels: Labels) -> DataFrame:
    """Map ``type`` and ``status`` to the standard labels.

    The original values are kept in ``source_type`` and ``source_status``. Values that do not
    exactly match ``labels`` become null, even if they match a standard label. The result is valid
    input for any report in this library.
    """
    txn_type = col("type")
    return transactions.withColumns(
        {
            "type": when(txn_type == labels.credit, CREDIT).when(
                txn_type == labels.debit, DEBIT
            ),
            "status": when(col("status") == labels.active, ACTIVE),
            "source_type": txn_type,
            "source_status": col("status"),
        }
    )


def consolidate_ledgers(
    sources: Mapping[str, tuple[DataFrame, Labels]], folder: str
) -> DataFrame:
    """Deduplicate each source, store their union, and return per-account totals across sources.

    Columns missing from a source are filled with null.
    """
    source_dfs = (
        with_standard_labels(deduplicate_by_id(df), labels).withColumn(
            "source", lit(name)
        )
        for name, (df, labels) in sources.items()
    )
    merged = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    table = StoredTable(merged.sparkSession, folder, merged.schema)
    table.replace(merged)

    is_other_type = isnull("type")
    return (
        table.read()
        .groupBy("account_id")
        .agg(
            count("*").alias("txn_count"),
            count_if(col("status") == ACTIVE).alias("active_count"),
            sum_or_zero(amount_of_type(CREDIT)).alias("total_credits"),
            sum_or_zero(amount_of_type(DEBIT)).alias("total_debits"),
            count_if(is_other_type).alias("other_count"),
            sum_or_zero(when(is_other_type, col("amount"))).alias("other_total"),
            sum_or_zero(signed_amount()).alias("balance"),
        )
    )


def consolidate_ledgers_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels: Labels = Labels(),
    partner_labels: Labels = PARTNER_LABELS,
) -> DataFrame:
    """Shows each account's position across the main and partner bank ledgers."""
    ledger = Ledger(spark, data_dir)
    labels_by_table = {
        "account_transactions": labels,
        "partner_transactions": partner_labels,
    }
    sources = {
        name: (ledger.read(name), table_labels)
        for name, table_labels in labels_by_table.items()
    }
    return consolidate_ledgers(
        sources, resolve_job_folder(spark, output_dir, "consolidated_ledger")
    )
