"""A stored ledger that supports status updates and deletes, with a materialized active subset."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    isnull,
    lit,
    raise_error,
    size,
    some,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyfold.functions.basics import fill_null
from tallyfold.functions.money import money_or_zero, sum_or_zero
from tallyfold.jobs.progress import ProcessedIdLog, detect_source_change
from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.operators.joins import has_hot_key
from tallyfold.sources.bucketed import BucketedTable
from tallyfold.sources.schemas import ACTIVE, SETTLED
from tallyfold.sources.scratch import materialize, scratch_scope
from tallyfold.sources.shards import SHARD

MUTABLE_FOLDER = "mutable_ledger"


class _TransactionTable(BucketedTable):
    """Transactions clustered by account and id. A write's single shuffle also merges rows by id.

    Input without a ``deleted`` column is deduplicated. Otherwise, rows with a non-null ``deleted``
    are change records: each deletes the transaction with the same account and id, or sets its
    status to ``new_status``.
    """

    def _arrange(
        self, df: DataFrame, layout: dict[str, Any], num_files: int
    ) -> DataFrame:
        sharded = df.withColumn(SHARD, self._shard(layout))
        partitioned = sharded.repartitionByRange(num_files, *self._order())
        if "deleted" not in df.columns:
            return deduplicate_by_id(partitioned)
        id_window = Window.partitionBy(*self._order())
        deleted, new_status = (
            F.max(name).over(id_window) for name in ("deleted", "new_status")
        )
        status = when(deleted.isNull(), col("status")).otherwise(new_status)
        merged = partitioned.withColumns(
            {"status": status, "_gone": fill_null(deleted, False)}
        )
        return merged.filter(isnull("deleted") & ~col("_gone"))


class MutableLedger:
    """A ``transactions`` table with one row per id, and its ``active`` subset.

    Both are plain Parquet, bucketed by account. Each change is written to the ledger and then to
    the subset with the same ``step`` number. If an interrupted run leaves the subset stale, it is
    rebuilt from the ledger.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.transactions, self.active = (
            _TransactionTable(
                spark, f"{folder}/{name}", schema, "account_id", ["id"], lookup_keys
            )
            for name, lookup_keys in (("transactions", ["id"]), ("active", []))
        )
        self._seen = ProcessedIdLog(self.transactions)

    def load(self, source: DataFrame) -> None:
        """Append the transactions in ``source`` that have not been ingested before.

        Only new files are read, unless a previously processed file has changed. Redelivered rows
        never undo an update or a delete.
        """
        step = self._next_step()
        metadata = self.transactions.note
        source_change = detect_source_change(source, metadata.get("source"))
        batch_id = metadata.get("batches", 0)
        if source_change.is_none:
            return
        unprocessed = self._seen.claim(
            source if source_change.new_rows is None else source_change.new_rows,
            batch_id,
        )
        if unprocessed is None:
            return self.transactions.annotate(source=source_change.mark)
        with scratch_scope(source.sparkSession):
            # The write shuffles all rows for an id to one task, so deduplicate first if skewed.
            inserts = (
                materialize(deduplicate_by_id(unprocessed))
                if has_hot_key(unprocessed, ["id"])
                else unprocessed
            )
            self.transactions.append(
                inserts, step=step, source=source_change.mark, batches=batch_id + 1
            )
            self.active.append(_filter_active(inserts), step=step)

    def apply(self, changes: DataFrame) -> None:
        """Delete each ``id`` marked ``deleted`` and update the others to their ``new_status``.

        Unknown ids are ignored, deletes take precedence over updates, and conflicting statuses for
        an id raise an error. Three columns are scanned to filter out no-op changes; for a small
        batch, the scan is pruned to the row groups containing its ids. Only the affected partitions
        of each table are rewritten.
        """
        step = self._next_step()
        batch = materialize(_deduplicate_changes(changes))
        effective_changes = materialize(
            self.transactions.read_narrowed(batch, "id")
            .select("id", "account_id", "status")
            .join(batch, "id")
            .filter(col("deleted") | ~col("status").eqNullSafe(col("new_status")))
        )
        if effective_changes.isEmpty():
            return

        def with_changes(existing: DataFrame) -> DataFrame:
            return existing.unionByName(effective_changes, allowMissingColumns=True)

        self.transactions.rewrite(effective_changes, with_changes, step=step)

        active_deletes = _filter_active(effective_changes).withColumn(
            "deleted", lit(True)
        )
        activations = effective_changes.filter(
            ~col("deleted") & (col("new_status") == ACTIVE)
        )
        active_rows = _filter_active(self.transactions.read_shards(activations))
        active_inserts = materialize(active_rows.join(activations, "id", "left_semi"))

        def with_active_changes(existing: DataFrame) -> DataFrame:
            return existing.unionByName(active_inserts).unionByName(
                active_deletes, allowMissingColumns=True
            )

        self.active.rewrite(active_deletes, with_active_changes, step=step)

    def _next_step(self) -> int:
        step = self.transactions.note.get("step", 0)
        if self.active.note.get("step", 0) != step:
            self.active.replace(_filter_active(self.transactions.read()), step=step)
        return step + 1


def apply_transaction_changes(
    transactions: DataFrame, changes: DataFrame, folder: str
) -> DataFrame:
    """Store the ledger, apply ``changes``, and return per-account totals from both tables."""
    ledger = MutableLedger(transactions.sparkSession, folder, transactions.schema)
    ledger.load(transactions)
    ledger.apply(changes)
    row_count = count("*")
    total_amount = sum_or_zero("amount")
    settled_count = count_if(col("status") == SETTLED).alias("settled_count")
    ledger_aggs = (
        row_count.alias("txn_count"),
        total_amount.alias("total"),
        settled_count,
    )
    active_aggs = row_count.alias("active_count"), total_amount.alias("active_total")
    ledger_totals = ledger.transactions.per_key(
        lambda df: df.groupBy("account_id").agg(*ledger_aggs)
    )
    active_totals = ledger.active.per_key(
        lambda df: df.groupBy("account_id").agg(*active_aggs)
    )
    join_condition = ledger_totals["account_id"].eqNullSafe(col("active_id"))
    joined = ledger_totals.join(
        active_totals.toDF("active_id", *active_totals.columns[1:]),
        join_condition,
        "left",
    )
    return joined.drop("active_id").withColumns(
        {
            "active_count": fill_null("active_count", 0),
            "active_total": money_or_zero("active_total"),
        }
    )


def _filter_active(transactions: DataFrame) -> DataFrame:
    return transactions.filter(col("status") == ACTIVE)


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    statuses = collect_set(struct("new_status"))
    conflict_error = raise_error(
        concat(lit("conflicting statuses for transaction "), "id")
    )
    deleted = fill_null(some("deleted"), False)
    resolved_status = when(deleted | (size(statuses) == 1), statuses[0]["new_status"])
    return changes.groupBy("id").agg(
        deleted.alias("deleted"),
        resolved_status.otherwise(conflict_error).alias("new_status"),
    )
