"""Streaming output must not depend on arrival order, micro-batch boundaries or restarts."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, timestamp_add

from tallyfold.catalog import discover_queries
from tallyfold.operators.presumming import (
    preaggregate_batches,
    deduplicate_within_batches,
)
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import EXPORT_TIME
from tallyfold.sources.store import StoredTable
from tallyfold.streaming import accounts, alerts, intake, matching, volume
from tests.ledgers import at, add_table_file, make_records
from tests.support import to_multiset, expected, make_df, run_sql

STREAMING_QUERY_NAMES = [
    name
    for name, query in discover_queries().items()
    if query.package.endswith("streaming")
]
STREAMED_TABLES = ("account_transactions", "invoices", "payments")


def delete_last_commit(folder):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    commit_dirs = list(folder.rglob("_checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        for file in commit_dir.glob(f"*{last_batch_id}*"):
            file.unlink()


def get_state_operator_metrics(job):
    """Return the state metrics from the job's last micro-batch, keyed by operator name."""
    return {
        operator.operatorName: operator
        for operator in job.queries[0].lastProgress.stateOperators
    }


def test_streaming_partitioned_table_preserves_partition_column(
    spark, awkward_dir, tmp_path
):
    transactions_df = Ledger(spark, awkward_dir).transactions
    transactions_df.write.partitionBy("type").parquet(
        str(tmp_path / "account_transactions.parquet")
    )
    loaded_df = discover_queries()["stream_load_transactions"].run(spark, str(tmp_path))
    assert to_multiset(loaded_df) == to_multiset(transactions_df.distinct())


def test_late_event_merges_two_activity_sessions(spark, tmp_path):
    def ingest_and_sessionize(*timestamps):
        events = [
            {"account_id": "a", "created_at": created_at} for created_at in timestamps
        ]
        add_table_file(tmp_path, "account_transactions", events)
        folder = str(tmp_path)
        return to_multiset(
            accounts.stream_account_activity_spells_query(
                spark, folder, output_dir=folder
            )
        )

    first = at("2026-01-01")
    middle = at("2026-01-31")
    last = at("2026-03-02")
    assert ingest_and_sessionize(first, last) == to_multiset(
        [("a", first, first, 1), ("a", last, last, 1)]
    )
    assert ingest_and_sessionize(middle) == to_multiset([("a", first, last, 3)])


def test_hot_account_uses_single_state_row(spark, tmp_path):
    event_time = timestamp_add("MINUTE", "id", lit("2026-01-01").cast("timestamp_ntz"))
    events_df = spark.range(300_000).select(
        lit("a").alias("account_id"), event_time.alias("created_at")
    )
    events_df.write.parquet(str(tmp_path / "uses"))
    stream_df = spark.readStream.schema(events_df.schema).parquet(
        str(tmp_path / "uses")
    )
    job = accounts.stream_account_activity_spells(stream_df, str(tmp_path / "spells"))
    assert to_multiset(job.result()) == to_multiset(
        [("a", at("2026-01-01"), at("2026-07-28T07:59"), 300_000)]
    )
    assert get_state_operator_metrics(job)["applyInPandasWithState"].numRowsTotal == 1


def test_map_side_deduplication_and_preaggregation_reduce_hot_key_rows(spark):
    df = make_df(
        spark, "id string, n long", [("a", 2)] * 50 + [(None, None)] * 2
    ).coalesce(1)
    assert to_multiset(deduplicate_within_batches(df)) == to_multiset(
        [("a", 2), (None, None)]
    )
    assert to_multiset(preaggregate_batches(df, {"n": "sum"})) == to_multiset(
        [("a", 100), (None, None)]
    )


def test_state_store_deduplicates_across_restarts(spark, tmp_path):
    for ids in ("aab", "bca"):
        add_table_file(
            tmp_path,
            "account_transactions",
            [{"id": transaction_id} for transaction_id in ids],
        )
        stream_df = Ledger(spark, str(tmp_path)).stream("account_transactions")
        job = intake.stream_load_transactions(stream_df, str(tmp_path / "ledger"))
        job.result()
    assert to_multiset(
        pq.read_table(tmp_path / "ledger", columns=["id"])
    ) == to_multiset(map(tuple, "abc"))
    assert get_state_operator_metrics(job)["dedupe"].numRowsTotal == 3
    assert "rocksdbPutCount" in get_state_operator_metrics(job)["dedupe"].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_invoices_and_payments_match_in_either_arrival_order(spark, tmp_path):
    def ingest_and_match(invoice_id, *payments):
        add_table_file(
            tmp_path,
            "invoices",
            make_records("id created_at", (invoice_id, "2020-01-01")),
        )
        add_table_file(
            tmp_path, "payments", make_records("id invoice_id created_at", *payments)
        )
        folder = str(tmp_path)
        matches_df = matching.stream_invoice_payment_matches_query(
            spark, folder, output_dir=folder
        )
        return to_multiset(matches_df.select("payment_id", "invoice_id"))

    early_arrival = ("p1", "i2", "2020-01-31")
    late_arrival = ("p2", "i1", "2020-01-01")
    overdue_date = "2020-02-01"
    assert ingest_and_match("i1", early_arrival) == to_multiset([])
    matches = ingest_and_match(
        "i2", late_arrival, early_arrival, ("p3", "i1", overdue_date)
    )
    assert matches == to_multiset([("p1", "i2"), ("p2", "i1")])


def test_debit_alerts_without_broadcast_join(spark, no_broadcast, awkward_dir):
    alerts_df = alerts.stream_company_debit_alerts_query(
        spark, awkward_dir, as_of=EXPORT_TIME
    )
    assert to_multiset(alerts_df) == to_multiset(
        expected(awkward_dir, "stream_company_debit_alerts")
    )


def test_running_stream_removes_account_when_balance_is_no_longer_negative(
    spark, tmp_path
):
    def append_transactions(*rows):
        add_table_file(
            tmp_path,
            "account_transactions",
            make_records("account_id type amount", *rows),
        )

    def read_after_batch(batch_id):
        deadline = time.monotonic() + 120
        while job.table.note.get("batch") != batch_id and time.monotonic() < deadline:
            job.queries[0].processAllAvailable()
        return to_multiset(job.table.read())

    append_transactions(("a", "debit", 5), ("b", "fee", 1))
    stream_df = Ledger(spark, str(tmp_path)).stream("account_transactions")
    job = accounts.stream_negative_balances(
        stream_df, str(tmp_path / "list"), "100 milliseconds"
    )
    try:
        assert read_after_batch(0) == to_multiset([("a", -5, 1), ("b", -1, 1)])
        append_transactions(("a", "credit", 5))
        assert read_after_batch(1) == to_multiset([("b", -1, 1)])
    finally:
        job.stop()


@pytest.mark.parametrize(
    ("name", "other"),
    [
        ("stream_account_activity_spells", {"days": 7}),
        ("stream_company_debit_alerts", {"ratio": 3}),
        ("stream_hourly_volume", {"lateness_days": 1}),
        ("stream_invoice_payment_matches", {"lanes": 8}),
    ],
)
def test_resuming_from_checkpoint_requires_same_options(
    spark, empty_dir, tmp_path, name, other
):
    def run_query(**options):
        return discover_queries()[name].run(
            spark, empty_dir, output_dir=str(tmp_path), **options
        )

    run_query()
    with pytest.raises(ValueError, match="needs a new folder"):
        run_query(**other)
    assert run_query().isEmpty()


def test_job_fails_when_table_is_ahead_of_checkpoint(spark, awkward_dir, tmp_path):
    stream_df = Ledger(spark, awkward_dir).stream("account_transactions")
    StoredTable(spark, str(tmp_path)).append(spark.range(1), batch=5)
    with pytest.raises(
        StreamingQueryException, match="ahead of its stream's checkpoint"
    ):
        accounts.stream_latest_transaction(stream_df, str(tmp_path)).result()


def test_late_rows_are_quarantined_unchanged_exactly_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        volume.stream_hourly_volume_query(spark, awkward_dir, str(tmp_path))
    late_rows_sql = (
        "FROM account_transactions WHERE recorded_at > created_at + INTERVAL 7 DAYS"
    )
    late_df = spark.read.parquet(str(tmp_path / "hourly_volume" / "late"))
    assert to_multiset(late_df) == to_multiset(run_sql(awkward_dir, late_rows_sql))
