"""Incremental runs must match a full recompute, regardless of input batching or job crashes."""

import os

import pytest
from pyspark.sql.functions import col, timestamp_add

from tallyfold.catalog import discover_queries
from tallyfold.functions.dates import timestamp_or_now
from tallyfold.jobs import progress
from tallyfold.jobs.balance_table import BalanceTable
from tallyfold.jobs.progress import (
    ProcessedIdLog,
    SourceChange,
    covers_all_time,
    detect_source_change,
)
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import PARTNER_LABELS
from tallyfold.sources.store import StoredTable
from tests.ledgers import at, make_edge_case_tables, add_table_file, write_ledger
from tests.support import (
    to_multiset,
    list_data_files,
    expected,
    count_scanned_rows,
    settings,
    crash_after_writes,
)

# Not sorted by time, so later slices have older timestamps, ties and duplicates of stored rows.
TRANSACTIONS = make_edge_case_tables(seed=2)["account_transactions"]


@pytest.fixture
def data_dir(tmp_path):
    return tmp_path / "the input"


@pytest.fixture
def run(spark, data_dir, tmp_path):
    folders = str(data_dir), str(tmp_path / "the output")
    return lambda name, **options: discover_queries()[name].run(
        spark, *folders, **options
    )


def list_output_files(tmp_path):
    return set(list_data_files(tmp_path / "the output"))


def list_seen_id_files(tmp_path):
    return set(tmp_path.glob("the output/*/_seen/ids/batch=*/*.parquet"))


def list_append_only_files(tmp_path, query_name):
    """List files that later runs must preserve. Balances are upserted, so use their id log."""
    return (
        list_seen_id_files
        if query_name == "upsert_account_balances"
        else list_output_files
    )(tmp_path)


@pytest.mark.parametrize("name", ["upsert_account_balances"])
def test_rewritten_source_file_appends_only_new_rows(run, data_dir, tmp_path, name):
    write_ledger(data_dir, account_transactions=TRANSACTIONS[:900])
    # Crash after the first batch is stored, which takes two writes for the balance table.
    with crash_after_writes(writes=2 if name == "upsert_account_balances" else 1):
        run(name)
    for row_count in (1000, len(TRANSACTIONS)):
        write_ledger(data_dir, account_transactions=TRANSACTIONS[:row_count])
        files_before = list_append_only_files(tmp_path, name)
        assert to_multiset(run(name)) == to_multiset(expected(str(data_dir), name))
        assert files_before < list_append_only_files(tmp_path, name)


@pytest.mark.parametrize(
    ("build", "name"),
    [
        ("stored_account_overview", "stored_account_overview"),
    ],
)
def test_table_is_refreshed_only_when_source_changes(
    run, data_dir, tmp_path, build, name
):
    write_ledger(data_dir, account_transactions=TRANSACTIONS[:900])
    run(build)
    paths_before = set(tmp_path.rglob("*"))
    assert to_multiset(run(name)) == to_multiset(expected(str(data_dir), name))
    assert set(tmp_path.rglob("*")) == paths_before

    updated_rows = [
        row | {"metadata": "{}"} if row["id"] < "t3" else row
        for row in TRANSACTIONS[300:]
    ]
    write_ledger(data_dir, account_transactions=updated_rows, accounts=[{"id": "ABC"}])
    assert to_multiset(run(name)) == to_multiset(expected(str(data_dir), name))


def test_periods_cover_all_time_only_without_gaps():
    january = at("2026-01-01")
    february = at("2026-02-01")
    assert covers_all_time([(february, None), (None, january), (january, february)])
    assert covers_all_time([(january, None), (None, february)])
    for periods in (
        [],
        [(None, january), (february, None)],
        [(None, february)],
        [(january, None)],
    ):
        assert not covers_all_time(periods)


def test_incremental_read_requires_untransformed_source_and_newer_files(
    spark, data_dir
):
    def detect_change_since(checkpoint, transform=lambda df: df):
        return detect_source_change(
            transform(Ledger(spark, str(data_dir)).transactions), checkpoint
        )

    add_table_file(data_dir, "account_transactions", TRANSACTIONS[:5])
    checkpoint = detect_change_since(None).mark
    assert detect_change_since(checkpoint).is_none
    assert (
        detect_change_since(checkpoint, lambda df: df.filter("amount > 0"))
        == SourceChange()
    )
    assert (
        detect_change_since(checkpoint, lambda df: df.withColumn("memo", df.code))
        == SourceChange()
    )

    add_table_file(data_dir, "account_transactions", TRANSACTIONS[5:8])
    assert detect_change_since(checkpoint).new_rows.count() == 3
    os.utime(list_data_files(data_dir)[-1], (1, 1))
    assert detect_change_since(checkpoint).new_rows is None


def test_deduplication_scans_only_ids_from_batch_dates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(progress, "IDS_PER_GROUP", 200)
    recorded_at = timestamp_add(
        "DAY", col("id") % 100, timestamp_or_now(at("2026-01-01"))
    )
    df = spark.range(20_100).withColumn("recorded_at", recorded_at)
    id_log = ProcessedIdLog(StoredTable(spark, str(tmp_path)))
    id_log.claim(df.filter("id < 20000"), 0)
    batch_df = df.filter("id % 100 IN (3, 97)").withColumn(
        "id", col("id").cast("string")
    )
    assert count_scanned_rows(spark, lambda: id_log.claim(batch_df, 1)) < 1000
    # Retrying the same batch number after a crash claims the same ids again.
    assert to_multiset(id_log.claim(batch_df, 1).select("id")) == to_multiset(
        [("20003",), ("20097",)]
    )
    assert id_log.claim(batch_df, 2) is None


def test_balance_table_rejects_changed_credit_label(spark, tmp_path):
    for _ in range(2):
        assert BalanceTable(spark, str(tmp_path)).read().isEmpty()
    with pytest.raises(ValueError, match="needs a new folder"):
        BalanceTable(spark, str(tmp_path), PARTNER_LABELS)
