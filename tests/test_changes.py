"""Test that updates and deletes persist in both stored tables without affecting other data."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyfold.jobs.changes import MutableLedger, apply_transaction_changes
from tallyfold.sources import shards
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import SCHEMAS
from tests.ledgers import add_table_file, make_records
from tests.support import (
    to_multiset,
    list_data_files,
    make_df,
    count_scanned_rows,
    crash_after_writes,
)

COLUMNS = "id account_id status"


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that appends any given source rows and opens the ledger as a new run would."""

    def open_ledger(*rows):
        if rows:
            add_table_file(
                tmp_path, "account_transactions", make_records(COLUMNS, *rows)
            )
        ledger = MutableLedger(
            spark, str(tmp_path / "stored"), SCHEMAS["account_transactions"]
        )
        ledger.load(Ledger(spark, str(tmp_path)).transactions)
        return ledger

    return open_ledger


def make_changes_df(spark, *changes):
    return make_df(spark, "id string, deleted boolean, new_status string", changes)


def assert_ledger_matches(ledger, rows):
    """Assert that the two tables, read as plain Parquet, hold exactly ``rows`` and its active subset."""
    active_rows = [row for row in rows if row[2] == "active"]
    for table, expected_rows in (
        (ledger.transactions, rows),
        (ledger.active, active_rows),
    ):
        assert to_multiset(
            pq.read_table(table.folder, columns=COLUMNS.split())
        ) == to_multiset(expected_rows)


def test_changes_apply_to_both_tables_when_retried_after_crash(spark, reopen):
    rows = [
        ("t1", "a", "active"),
        ("t2", None, "active"),
        ("t3", "a", None),
        ("t4", "b", "active"),
    ]
    ledger = reopen(*rows, *rows)
    updates = [
        ("t1", False, None),
        ("t2", False, "x"),
        ("t3", None, "active"),
        ("t9", False, "x"),
    ]
    changes_df = make_changes_df(spark, *updates, *updates, ("t2", True, None))
    with crash_after_writes(writes=1):
        ledger.apply(changes_df)
    ledger = reopen()
    ledger.apply(changes_df)
    assert_ledger_matches(
        ledger, [("t1", "a", None), ("t3", "a", "active"), ("t4", "b", "active")]
    )
    with pytest.raises(
        PySparkException, match="conflicting statuses for transaction t4"
    ):
        ledger.apply(make_changes_df(spark, ("t4", False, "x"), ("t4", False, None)))


def test_redelivered_rows_do_not_revert_changes(spark, reopen):
    rows = [("t1", "a", "active"), ("t2", "b", "active"), ("t3", "c", "active")]
    reopen(*rows).apply(
        make_changes_df(spark, ("t1", True, None), ("t2", False, "settled"))
    )
    for writes, new_id in ((1, "t4"), (2, "t5")):
        with crash_after_writes(writes):
            reopen(*rows, (new_id, "a", "active"))
    inserted_rows = [(new_id, "a", "active") for new_id in ("t4", "t5")]
    assert_ledger_matches(reopen(), [("t2", "b", "settled"), rows[2], *inserted_rows])


def test_batch_rewrites_only_affected_partitions(spark, reopen, tmp_path):
    ledger = reopen(*((f"t{n}", f"a{n % 50}", "active") for n in range(200)))
    files_before = set(list_data_files(tmp_path / "stored"))
    changes_df = make_changes_df(spark, ("t7", False, "settled"))
    ledger.apply(changes_df)
    files_after = set(list_data_files(tmp_path / "stored"))
    assert len({file.parent.name for file in files_before}) == 8
    assert len({file.parent.name for file in files_before ^ files_after}) == 1
    reopen().apply(changes_df)
    assert set(list_data_files(tmp_path / "stored")) == files_after


@pytest.mark.parametrize(
    ("named", "most_rows"), [(shards.MAX_NAMED_KEYS, 500), (1, 5_000)]
)
def test_small_batch_lookup_limits_scanned_rows(
    spark, reopen, monkeypatch, named, most_rows
):
    monkeypatch.setattr(shards, "ROWS_PER_GROUP", 100)
    monkeypatch.setattr(shards, "MAX_NAMED_KEYS", named)
    rows = [(f"t{n}", f"a{n % 400}", "settled") for n in range(4000)]
    ledger = reopen(*rows)
    noop_changes_df = make_changes_df(
        spark, ("t2500", False, "settled"), ("t2500x", True, None), (None, True, None)
    )
    assert count_scanned_rows(spark, lambda: ledger.apply(noop_changes_df)) < most_rows
    ledger.apply(make_changes_df(spark, ("t0", True, None), ("t1", False, "active")))
    assert_ledger_matches(ledger, [("t1", "a1", "active"), *rows[2:]])


def test_random_batches_match_in_memory_reference(spark, reopen, tmp_path):
    rng = random.Random(5)
    statuses = ["active", "active", "settled", None]
    rows_by_id = {
        f"t{n}": (rng.choice([None, *"abcdef"]), rng.choice(statuses))
        for n in range(40)
    }
    ledger = reopen(*((txn_id, *row) for txn_id, row in rows_by_id.items()))
    for batch_size in (1, 3, 25):
        txn_ids = rng.sample(sorted(rows_by_id), batch_size)
        batch = [
            (txn_id, rng.random() < 0.4, rng.choice(statuses)) for txn_id in txn_ids
        ]
        transactions_df = Ledger(spark, str(tmp_path)).transactions
        storage_dir = str(tmp_path / "stored")
        totals_df = apply_transaction_changes(
            transactions_df, make_changes_df(spark, *batch), storage_dir
        )
        for txn_id, deleted, status in batch:
            account, _ = rows_by_id.pop(txn_id)
            rows_by_id |= {} if deleted else {txn_id: (account, status)}
        assert_ledger_matches(
            ledger, [(txn_id, *row) for txn_id, row in rows_by_id.items()]
        )
    counts_df = totals_df.select("account_id", "txn_count", "active_count")
    accounts = [account for account, _ in rows_by_id.values()]
    final_rows = list(rows_by_id.values())
    assert to_multiset(counts_df) == to_multiset(
        {(a, accounts.count(a), final_rows.count((a, "active"))) for a in accounts}
    )
