"""Hourly volume by event time, aggregated from a stream of transactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from tallyfold.functions.dates import truncate_timestamp
from tallyfold.functions.money import sum_or_zero
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.scratch import resolve_job_folder
from tallyfold.sources.shards import ShardedTable
from tallyfold.streaming.runner import (
    StreamJob,
    start_append_stream,
    start_upsert_stream,
)


def stream_hourly_volume(
    transactions: DataFrame,
    folder: str,
    lateness_days: float = 7,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain hourly counts and totals, quarantining rows recorded over ``lateness_days`` late.

    Lateness comes from each row's timestamps rather than a watermark, so it does not depend on
    arrival order. Late rows are appended unchanged to the Parquet table ``late`` in ``folder``.
    Resuming with different ``lateness_days`` raises an error.
    """
    timestamped_df = transactions.filter(col("created_at").isNotNull())
    is_late = col("recorded_at") > col("created_at") + timedelta(days=lateness_days)
    hourly_df = timestamped_df.groupBy(
        truncate_timestamp("created_at", "hour").alias("hour_start")
    ).agg(
        count_if(~is_late).alias("txn_count"),
        sum_or_zero(when(~is_late, col("amount"))).alias("total"),
        count_if(is_late).alias("late_count"),
    )
    hourly_table = ShardedTable(
        hourly_df.sparkSession, f"{folder}/hours", hourly_df.schema, "hour_start"
    )
    hourly_table.hold_terms(lateness_days=lateness_days)
    hourly_job = start_upsert_stream(
        hourly_df, hourly_table, ["hour_start"], trigger_interval
    )
    late_rows_job = start_append_stream(
        timestamped_df.filter(is_late), f"{folder}/late", trigger_interval
    )
    return StreamJob([*hourly_job.queries, *late_rows_job.queries], hourly_table)


def stream_hourly_volume_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Maintain live hourly volume, excluding rows beyond the allowed lateness."""
    transactions = Ledger(spark, data_dir).stream("account_transactions")
    folder = resolve_job_folder(spark, output_dir, "hourly_volume")
    return stream_hourly_volume(transactions, folder, **options).result()
