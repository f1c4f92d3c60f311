"""Export the ledger as a journal with consecutive line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.windows import with_row_number
from tallyfold.plans.sequences import TIME_ORDER
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.scratch import resolve_job_folder
from tallyfold.sources.store import StoredTable


def export_sorted_journal(transactions: DataFrame, folder: str) -> DataFrame:
    """Write all transactions as a numbered journal in chronological order, and read it back.

    Each task numbers and writes one contiguous time range, so file order matches line order.
    """
    entries_df = transactions.select("id", "account_id", "type", "amount", "created_at")
    numbered_df = with_row_number(entries_df, "line_number", TIME_ORDER)
    journal_df = numbered_df.select(
        "line_number", *entries_df.columns
    ).sortWithinPartitions("line_number")
    table = StoredTable(transactions.sparkSession, folder, journal_df.schema)
    table.replace(journal_df)
    return table.read()


def sorted_journal_export_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a sequentially numbered journal for auditing."""
    folder = resolve_job_folder(spark, output_dir, "journal")
    return export_sorted_journal(Ledger(spark, data_dir).transactions, folder)
