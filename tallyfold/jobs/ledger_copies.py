"""Build and maintain replicas of ledger tables, each optimized for one access pattern."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, xxhash64
from pyspark.sql.types import DateType, StructField, StructType

from tallyfold.functions.basics import descending
from tallyfold.functions.dates import date_of, timestamp_or_now
from tallyfold.jobs.progress import (
    ALL_TIME,
    Period,
    covers_all_time,
    is_recorded_in,
    build_recorded_date_filter,
    detect_source_change,
)
from tallyfold.operators.copies import subtract_stored_records, repeated
from tallyfold.operators.joins import lookup_join
from tallyfold.plans.activity import account_history
from tallyfold.session import run_concurrently
from tallyfold.sources.bucketed import BucketedTable
from tallyfold.sources.schemas import ACTIVE
from tallyfold.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    scratch_scope,
)
from tallyfold.sources.shards import OrderedTable, ShardedTable

# Spark pushes date filters down to Parquet but not TIMESTAMP_NTZ filters, so replicas store both.
_DATE_SOURCE_COLUMNS = {"created_on": "created_at", "recorded_on": "recorded_at"}
_CONTENT_COLUMN = "_content"


def with_date_fields(schema: StructType) -> StructType:
    """Return the replica's storage schema: ``schema`` plus a date field per ledger timestamp."""
    date_fields = (
        StructField(date_col, DateType())
        for date_col, ts_col in _DATE_SOURCE_COLUMNS.items()
        if ts_col in schema.names
    )
    return StructType([*schema, *date_fields])


class LedgerReplica:
    """A table that exactly mirrors the ``columns`` of its source, including duplicate rows.

    Its metadata holds a fingerprint of the source files only while it contains all of their rows.
    If it is opened with different ``transform_params``, the next refresh reconciles it.
    """

    def __init__(
        self, table: ShardedTable, columns: Sequence[str], **transform_params: Any
    ) -> None:
        self.table = table
        self.columns = list(columns)
        self._terms = transform_params

    def read(self) -> DataFrame:
        """Return the stored rows."""
        return self.table.read().select(*self.columns)

    def rebuild(self, source: DataFrame) -> None:
        """Rebuild the replica from ``source`` with a full overwrite."""
        self._start(source, detect_source_change(source, None, **self._terms).mark)

    def add(self, batch_df: DataFrame) -> None:
        """Append a batch idempotently, preserving any duplicate rows within it."""
        if not self.table.exists():
            return self._start(batch_df, None)
        existing_df = self.table.read().filter(build_recorded_date_filter(batch_df))
        missing_df = subtract_stored_records(self._rows_of(batch_df), existing_df)
        if not missing_df.isEmpty():
            self.table.append(self._storable(missing_df), source=None)

    def refresh(
        self, source: DataFrame, periods: Sequence[Period] = (ALL_TIME,)
    ) -> None:
        """Load the rows of ``source`` that were recorded in ``periods``.

        Does nothing if the replica is up to date. If the periods cover all time, it is fully
        synced: new files are appended, and any other change triggers a reconciliation.
        """
        change = detect_source_change(
            source, self.table.note.get("source"), **self._terms
        )
        is_full_sync = covers_all_time(periods)
        if change.is_none:
            return
        if is_full_sync and change.new_rows is not None:
            self._extend(change.new_rows, change.mark)
        elif is_full_sync and self.table.exists():
            self._reconcile(source)
        elif is_full_sync and len(periods) == 1:
            self._start(source, change.mark)
        else:
            for period in periods:
                self.add(source.filter(is_recorded_in(period)))
        if is_full_sync:
            self.table.annotate(source=change.mark)

    def drift(self, source: DataFrame) -> DataFrame:
        """Return rows whose replica count (``stored``) and source count (``wanted``) differ.

        Only each row's id, key and a 64-bit hash of all its values are shuffled.
        """
        return materialize_and_clean_up(self._compare, source)

    def repair(self, source: DataFrame, drift_df: DataFrame) -> None:
        """Repair the rows in ``drift_df`` in one write, overwriting only shards with stale rows."""
        if not drift_df.isEmpty():
            with scratch_scope(self.table.spark):
                self._repair(source, drift_df)

    def _compare(self, source: DataFrame) -> DataFrame:
        sides = {"stored": self.table.read(), "wanted": self._rows_of(source)}
        group_keys = list(dict.fromkeys(["id", self.table.key, _CONTENT_COLUMN]))
        stored_df, expected_df = (
            self._with_content(df).select(*group_keys, lit(side).alias("side"))
            for side, df in sides.items()
        )
        counts = (count_if(col("side") == side).alias(side) for side in sides)
        counts_df = stored_df.union(expected_df).groupBy(*group_keys).agg(*counts)
        return counts_df.filter(col("stored") != col("wanted"))

    def _repair(self, source: DataFrame, drift_df: DataFrame) -> None:
        join_keys = ["id", _CONTENT_COLUMN]
        missing_count = col("wanted") - col("stored")
        stale_df = drift_df.filter(missing_count < 0)
        is_partially_stored = (missing_count > 0) & (col("stored") > 0)
        expected_df = self._with_content(self._rows_of(source))
        matched_df = materialize(
            lookup_join(
                expected_df, drift_df.select(*join_keys, "stored", "wanted"), join_keys
            )
        )
        # A row with excess duplicates is deleted entirely, then reinserted like a missing row.
        missing_duplicates_df = repeated(
            matched_df.filter(is_partially_stored)
            .distinct()
            .withColumn("_lack", missing_count),
            "_lack",
        )
        inserts_df = (
            matched_df.filter(~is_partially_stored)
            .union(missing_duplicates_df)
            .drop(_CONTENT_COLUMN, "stored", "wanted")
        )

        def apply_repairs(stored_df: DataFrame) -> DataFrame:
            valid_df = lookup_join(
                self._with_content(stored_df),
                stale_df.select(*join_keys),
                join_keys,
                "left_anti",
            )
            # The write scans its input several times and should not also retain this join's shuffle.
            return materialize(
                valid_df.drop(_CONTENT_COLUMN).unionByName(self._as_stored(inserts_df))
            )

        self.table.rewrite(stale_df, apply_repairs, source=None)

    def _rows_of(self, source: DataFrame) -> DataFrame:
        """Return the rows that the replica should contain for ``source``."""
        return source

    def _storable(self, df: DataFrame) -> DataFrame:
        """Add the derived columns required by the storage schema."""
        stored_columns = self.table.schema.names
        return df.withColumns(
            {
                date_col: date_of(_DATE_SOURCE_COLUMNS[date_col])
                for date_col in _DATE_SOURCE_COLUMNS
                if date_col in stored_columns
            }
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Return ``df`` as it would be read back from the table."""
        return self._storable(df)

    def _start(self, source: DataFrame, fingerprint: dict[str, Any] | None) -> None:
        with scratch_scope(self.table.spark):
            self.table.replace(
                self._storable(self._rows_of(source)), source=fingerprint
            )

    def _extend(self, new_df: DataFrame, fingerprint: dict[str, Any]) -> None:
        self.table.append(self._storable(self._rows_of(new_df)), source=fingerprint)

    def _reconcile(self, source: DataFrame) -> None:
        self.repair(source, self.drift(source))

    def _with_content(self, df: DataFrame) -> DataFrame:
        hash_inputs = (part for name in self.columns for part in (isnull(name), name))
        return df.withColumn(_CONTENT_COLUMN, xxhash64(*hash_inputs))


def refresh_concurrently(*pairs: tuple[LedgerReplica, DataFrame]) -> None:
    """Refresh each replica from its source concurrently."""
    run_concurrently(
        pairs[0][1].sparkSession, lambda pair: pair[0].refresh(pair[1]), pairs
    )


class AccountBucketedReplica(LedgerReplica):
    """A replica bucketed by account, for lookups and shuffle-free aggregations and joins.

    The bucket key is ``account_id`` for transactions and ``id`` for accounts.
    """

    table: BucketedTable

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str = "account_id",
        **transform_params: Any,
    ) -> None:
        sort_columns = () if key == "id" else ("created_at", "id")
        table = BucketedTable(
            spark, folder, with_date_fields(schema), key, sort_columns
        )
        super().__init__(table, schema.names, **transform_params)

    def read_account(self, account_id: str | None) -> DataFrame:
        """Read one account's rows, scanning only its bucket."""
        return self.table.read_key(account_id).select(*self.columns)

    def per_account(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the stored rows. It must process each account independently."""
        return self.table.per_key(lambda df: transform(df.select(*self.columns)))


class StatusFilteredReplica(AccountBucketedReplica):
    """A replica of the transactions with a given ``status``, bucketed by account."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, status: str = ACTIVE
    ) -> None:
        super().__init__(spark, folder, schema, status=status)
        self._status = status

    def _rows_of(self, source: DataFrame) -> DataFrame:
        return source.filter(col("status") == self._status)


class AccountHistoryReplica(LedgerReplica):
    """A transaction replica range-partitioned by account, sorted by account, then newest first."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        sort_columns = descending("created_at"), "id"
        table = OrderedTable(
            spark, folder, with_date_fields(schema), "account_id", sort_columns
        )
        super().__init__(table, schema.names)

    def read_history(self, account_id: str, after: datetime) -> DataFrame:
        """Read one account's transactions created strictly later than ``after``."""
        recent_df = self.table.read_key(account_id).filter(
            col("created_on") >= date_of(timestamp_or_now(after))
        )
        return account_history(recent_df, account_id, after).select(*self.columns)

    def read_spans(self, spans: DataFrame) -> DataFrame:
        """Read the transactions of each ``account_id`` from ``start`` to the optional ``end``.

        May return extra rows: the scan is pruned to those accounts' shards and row groups,
        within the overall date range of ``spans``.
        """
        end_date = date_of("end") if "end" in spans.columns else lit(None)
        min_date, max_date = spans.agg(F.min(date_of("start")), F.max(end_date)).first()
        df = self.table.read_keys(spans).filter(col("created_on") >= min_date)
        return (df.filter(col("created_on") <= max_date) if max_date else df).select(
            *self.columns
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Join each distinct (``account_id``, ``after_at``) to that account's later transactions.

        A request with no matches produces one row with null transaction columns.
        """
        requests = materialize(requests.select("account_id", "after_at").distinct())
        stored_df = self.read_spans(
            requests.dropna().withColumnRenamed("after_at", "start")
        )
        is_later = col("created_at") > col("after_at")
        matched_df = lookup_join(stored_df, requests, "account_id").filter(is_later)
        latest_df = stored_df.groupBy("account_id").agg(
            F.max("created_at").alias("created_at")
        )
        unmatched_df = lookup_join(requests, latest_df, "account_id", "left").filter(
            ~is_later.eqNullSafe(True)
        )
        return unmatched_df.drop("created_at").unionByName(
            matched_df, allowMissingColumns=True
        )
