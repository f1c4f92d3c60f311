"""Detect new source files and unprocessed transaction ids for incremental jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType

from tallyfold.functions.basics import null_safe_isin
from tallyfold.functions.dates import date_of, timestamp_or_now
from tallyfold.operators import clustering
from tallyfold.operators.copies import filter_new_records
from tallyfold.sources.schemas import BIGINT, TEXT, schema_of
from tallyfold.sources.scratch import materialize
from tallyfold.sources.store import StoredTable

# The half-open [start, end) range of a batch's recorded_at values. None means unbounded.
Period = tuple[datetime | None, datetime | None]
ALL_TIME = (None, None)

IDS_PER_GROUP = 5_000


def is_recorded_in(period: Period) -> Column:
    """Return a predicate matching rows whose ``recorded_at`` falls within ``period``."""
    (start, end), recorded_at = period, col("recorded_at")
    start_filter = (
        lit(True) if start is None else recorded_at >= timestamp_or_now(start)
    )
    return (
        start_filter
        if end is None
        else start_filter & (recorded_at < timestamp_or_now(end))
    )


def covers_all_time(periods: Sequence[Period]) -> bool:
    """Return whether ``periods`` together cover every possible timestamp."""
    covered_until = datetime.min
    for start, end in sorted(
        (lower or datetime.min, upper or datetime.max) for lower, upper in periods
    ):
        if start <= covered_until:
            covered_until = max(covered_until, end)
    return covered_until == datetime.max


def build_recorded_date_filter(df: DataFrame) -> Column:
    """Build a predicate that restricts ``recorded_on`` to the ``recorded_at`` dates in ``df``.

    Spark pushes date filters down to Parquet, but not TIMESTAMP_NTZ filters.
    """
    dates = df.select(date_of("recorded_at")).distinct().collect()
    return null_safe_isin("recorded_on", [date for (date,) in dates])


@dataclass(frozen=True)
class SourceChange:
    """Changes to a source since a table was last fully synced with it.

    ``mark`` is the fingerprint to save once the table is in sync again. ``new_rows`` holds the rows
    of newly added files, or None if file metadata is inconclusive and the rows must be compared.
    """

    mark: dict[str, Any] | None = None
    is_none: bool = False
    new_rows: DataFrame | None = None


def detect_source_change(
    source: DataFrame,
    previous_fingerprint: dict[str, Any] | None,
    **transform_params: Any,
) -> SourceChange:
    """Compare the files of ``source`` with ``previous_fingerprint``, using only file metadata.

    Late-arriving rows can have any ``recorded_at``, so progress is tracked by file path, size and
    modification time. A fingerprint is a checksum of those plus the latest modification time (the
    watermark), so it stays small for any number of files. Files up to the watermark must still
    match the checksum. The ``transform_params`` used to filter or derive rows are part of the
    fingerprint and must also match.
    """
    if (file_index := _get_file_index(source)) is None:
        return SourceChange()
    root_paths = re.sub(
        r"[][{}*?\\]", r"\\\g<0>", file_index.rootPaths().mkString("\n")
    ).split("\n")
    files_df = source.sparkSession.read.load(
        root_paths, "binaryFile", recursiveFileLookup=True
    )
    mtime = unix_millis("modificationTime")
    watermark = previous_fingerprint["newest"] if previous_fingerprint else -1
    file_hash = xxhash64("path", "length", mtime).cast("decimal(28,0)")
    total_bytes, latest_mtime, checksum, checksum_at_watermark = files_df.agg(
        F.sum("length"),
        F.max(mtime),
        F.sum(file_hash).cast(TEXT),
        F.sum(when(mtime <= watermark, file_hash)).cast(TEXT),
    ).first()
    if total_bytes != file_index.sizeInBytes():
        return SourceChange()
    fingerprint = {"newest": latest_mtime, "checksum": checksum, **transform_params}
    if previous_fingerprint != {
        "newest": watermark,
        "checksum": checksum_at_watermark,
        **transform_params,
    }:
        return SourceChange(fingerprint)
    is_new = col("_metadata.file_modification_time") > timestamp_millis(lit(watermark))
    return SourceChange(
        fingerprint,
        is_none=fingerprint == previous_fingerprint,
        new_rows=source.filter(is_new),
    )


class ProcessedIdLog(StoredTable):
    """A log of the transaction ids loaded into a target table, in numbered batches sorted by date.

    The target table tracks its own batch count. Each batch is logged here first, so if the job
    fails between the two writes, the retry reuses the batch number and overwrites the entry.
    """

    def __init__(self, table: StoredTable) -> None:
        schema = schema_of(id=TEXT, recorded_on=DateType(), batch=BIGINT)
        super().__init__(
            table.spark, f"{table.folder}/_seen/ids", schema, partition_by=["batch"]
        )

    def claim(self, df: DataFrame, batch: int) -> DataFrame | None:
        """Log previously unseen ids under ``batch``. Return their rows, or None if there are none.

        Duplicates share the original's ``recorded_at``, so only the dates in ``df`` are scanned.
        Batch 0 resets the log and returns ``df`` unchanged, including any duplicates.
        """
        log_columns = (
            col("id").cast(TEXT),
            date_of("recorded_at"),
            lit(batch).cast(BIGINT),
        )
        if batch == 0:
            self.replace(df.select(*log_columns).toDF(*self.schema.names))
            return df
        processed_df = self.read().filter(
            (col("batch") < batch) & build_recorded_date_filter(df)
        )
        new_df = materialize(filter_new_records(df, processed_df))
        if new_df.isEmpty():
            return None
        self.overwrite_partitions(
            new_df.select(*log_columns).toDF(*self.schema.names), [batch]
        )
        return new_df

    def _save(self, df: DataFrame, location: str, metadata: dict[str, Any]) -> None:
        # Rebalancing keeps a small batch in few files, but would put millions of ids in one task.
        if (row_count := df.count()) <= clustering.ROWS_PER_FILE:
            partitioned_df = df.hint("rebalance", "recorded_on")
        else:
            file_count = clustering.estimate_file_count(row_count)
            partitioned_df = clustering.range_partition(
                df, "recorded_on", "id", files=file_count
            )
        sorted_df = partitioned_df.sortWithinPartitions("batch", "recorded_on")
        writer = sorted_df.write.option("parquet.block.row.count.limit", IDS_PER_GROUP)
        writer.partitionBy("batch").parquet(location)


def _get_file_index(source: DataFrame) -> JavaObject | None:
    """Return Spark's ``FileIndex`` for ``source``, or None if it is not a plain file scan."""
    plan = source._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() == "Project":
        projections = plan.projectList().mkString("\n").split("\n")
        if all(
            re.fullmatch(r"\w+#\w+|cast\((\w+)#\w+ as [\w(),]+\) AS \1#\w+", expr)
            for expr in projections
        ):
            plan = plan.child()
    is_scan = plan.nodeName() == "LogicalRelation"
    if is_scan and plan.relation().getClass().getSimpleName() == "HadoopFsRelation":
        return plan.relation().location()
    return None
