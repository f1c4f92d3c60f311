"""A stored table of account balances, updated incrementally from batches of transactions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from tallyfold.functions.money import signed_amount, total, sum_or_zero
from tallyfold.jobs.progress import ProcessedIdLog, is_recorded_in, detect_source_change
from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import BIGINT, MONEY_TOTAL, TEXT, TIME, Labels, schema_of
from tallyfold.sources.scratch import resolve_job_folder, temporarily_materialized
from tallyfold.sources.shards import ShardedTable

# By default, the last two months of the export each form a batch after the initial load.
BATCH_END_TIMES = (datetime(2026, 2, 1), datetime(2026, 3, 1))
_BALANCE_SCHEMA = schema_of(
    account_id=TEXT, balance=MONEY_TOTAL, txn_count=BIGINT, last_transaction_at=TIME
)


class BalanceTable(ShardedTable):
    """Signed balances, one row per account.

    A log of processed ids deduplicates transactions across batches. Opening an existing table with
    a different credit label raises an error.
    """

    def __init__(
        self, spark: SparkSession, folder: str, labels: Labels = Labels()
    ) -> None:
        super().__init__(spark, folder, _BALANCE_SCHEMA, "account_id")
        self._counted = ProcessedIdLog(self)
        self._labels = labels
        self.hold_terms(credit=labels.credit)

    def apply(self, batch: DataFrame) -> None:
        """Apply the unprocessed rows of ``batch``, rewriting only the affected shards."""
        batch_id = self.note.get("batches", 0)
        balance_delta = signed_amount(self._labels)
        entries = batch.filter(isnotnull("account_id")).select(
            "id",
            "account_id",
            balance_delta.alias("movement"),
            "created_at",
            "recorded_at",
        )
        if (unprocessed := self._counted.claim(entries, batch_id)) is None:
            return
        by_account = deduplicate_by_id(unprocessed).groupBy("account_id")
        batch_totals = by_account.agg(
            sum_or_zero("movement"), count("*"), F.max("created_at")
        )
        with temporarily_materialized(
            batch_totals.toDF(*_BALANCE_SCHEMA.names)
        ) as deltas:
            self.rewrite(
                deltas,
                lambda existing: _aggregate_balances(existing.union(deltas)),
                batches=batch_id + 1,
            )


def _aggregate_balances(balances: DataFrame) -> DataFrame:
    aggs = total("balance"), F.sum("txn_count"), F.max("last_transaction_at")
    return balances.groupBy("account_id").agg(*aggs).toDF(*_BALANCE_SCHEMA.names)


def upsert_account_balances(
    transactions: DataFrame,
    folder: str,
    batch_ends: Sequence[datetime] = BATCH_END_TIMES,
    labels: Labels = Labels(),
) -> DataFrame:
    """Upsert account balances from ``transactions`` and return the updated table.

    The initial load is split into batches at ``batch_ends`` by ``recorded_at``. Later runs read
    only new files, unless a previously processed file was rewritten.
    """
    table = BalanceTable(transactions.sparkSession, folder, labels)
    source_change = detect_source_change(transactions, table.note.get("source"))
    if source_change.new_rows is None:
        for period in pairwise([None, *batch_ends, None]):
            table.apply(transactions.filter(is_recorded_in(period)))
    elif not source_change.is_none:
        table.apply(source_change.new_rows)
    table.annotate(source=source_change.mark)
    return table.read()


def upsert_account_balances_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Updates the stored balances incrementally, without re-aggregating the whole ledger."""
    folder = resolve_job_folder(spark, output_dir, "account_balances")
    return upsert_account_balances(
        Ledger(spark, data_dir).transactions, folder, **options
    )
