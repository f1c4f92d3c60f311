"""Compacts stored replicas that have been fragmented by many small appends."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyfold.jobs.changes import MUTABLE_FOLDER, MutableLedger
from tallyfold.jobs.postings import PostingsTable
from tallyfold.jobs.reconciliation import stored_copies
from tallyfold.session import run_concurrently
from tallyfold.sources.schemas import SCHEMAS
from tallyfold.sources.shards import ShardedTable

MAX_DISORDER = 2.0


@dataclass(frozen=True)
class CompactionResult:
    """A compacted table's location and its file counts before and after compaction."""

    folder: str
    files_before: int
    files_after: int


def compact_replicas(
    spark: SparkSession, folder: str, max_disorder: float = MAX_DISORDER
) -> list[CompactionResult]:
    """Compact the fragmented transaction replicas under ``folder``.

    Each append adds files that lookups must open, but never adds shards. A replica is compacted if
    it has over ``max_disorder`` times its target file count, or needs that many times its current
    shard count. Other replicas cost only a read of their Parquet footers, so this can run after
    every refresh. Both tables of the mutable ledger are included.

    No source data is read and no rows change. Each replica keeps its ingestion state and is
    compacted in a single write, so a rerun after an interruption compacts only the remaining ones.
    """
    schema = SCHEMAS["account_transactions"]
    replicas = list(stored_copies(spark, folder, schema).values())
    replicas += [
        replica.documents(schema)
        for replica in replicas
        if isinstance(replica, PostingsTable)
    ]
    ledger = MutableLedger(spark, f"{folder}/{MUTABLE_FOLDER}", schema)
    tables = [
        *(replica.table for replica in replicas),
        ledger.transactions,
        ledger.active,
    ]

    def compact_if_needed(table: ShardedTable) -> CompactionResult | None:
        if not table.exists() or table.disorder() <= max_disorder:
            return None
        files_before = len(table.read().inputFiles())
        table.compact()
        return CompactionResult(
            table.folder, files_before, len(table.read().inputFiles())
        )

    return list(filter(None, run_concurrently(spark, compact_if_needed, tables)))
