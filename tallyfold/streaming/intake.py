"""Streaming ingestion of transactions into an append-only ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.presumming import deduplicate_within_batches
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.scratch import resolve_job_folder
from tallyfold.streaming.runner import StreamJob, start_append_stream


def stream_load_transactions(
    transactions: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamJob:
    """Append each transaction exactly once, no matter how late a duplicate arrives.

    The state store holds only the IDs seen so far, not the full rows.
    """
    return start_append_stream(
        deduplicate_within_batches(transactions).dropDuplicates(["id"]),
        folder,
        trigger_interval,
    )


def stream_load_transactions_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Build a deduplicated ledger from a source with at-least-once delivery."""
    transactions = Ledger(spark, data_dir).stream("account_transactions")
    folder = resolve_job_folder(spark, output_dir, "streamed_transactions")
    return stream_load_transactions(transactions, folder, **options).result()
