"""Test batch job output on disk, crash recovery and reruns."""

import pyarrow.parquet as pq
import pytest
from tallyfold.jobs import balance_table, journal, loading, report_run
from tallyfold.sources.ledger import Ledger, SchemaError
from tallyfold.sources.schemas import EXPORT_TIME
from tests.ledgers import at, make_records, table, write_ledger
from tests.support import (
    to_multiset,
    list_data_files,
    expected,
    listed,
    crash_after_writes,
)


@pytest.fixture
def ledger(spark, awkward_dir):
    return Ledger(spark, awkward_dir)


def read_rows_per_file(folder, *columns):
    """Return the rows of each active data file in a table, ordered by file name."""
    return [
        listed(pq.ParquetFile(file).read().select(columns))
        for file in list_data_files(folder)
    ]


def test_journal_files_are_sorted_by_line_number(spark, ledger, tmp_path):
    journal.export_sorted_journal(ledger.transactions, str(tmp_path))
    rows_per_file = read_rows_per_file(tmp_path, "line_number")
    line_numbers = [number for rows in rows_per_file for (number,) in rows]
    assert len(rows_per_file) > 1
    assert line_numbers == list(range(1, ledger.transactions.count() + 1))


def test_load_writes_each_row_unchanged_to_clean_or_quarantine(ledger, tmp_path):
    result = loading.write_clean_and_quarantine(
        ledger.accounts, ledger.transactions, str(tmp_path)
    )
    combined_df = result.clean.union(result.quarantine.drop("outcome"))
    assert to_multiset(combined_df) == to_multiset(ledger.transactions.distinct())
    assert (
        result.clean.dropna(subset=["amount", "created_at", "type"]).count()
        == result.clean.count()
    )


def test_balance_upsert_applies_newly_recorded_rows(spark, tmp_path):
    rows = make_records(
        "id account_id type amount created_at recorded_at",
        ("t1", "a", "credit", 10, "2026-03-20", "2026-03-20"),
        ("t2", "a", "fee", 3, "2026-01-01", "2026-03-25"),
        ("t2", "a", "fee", 3, "2026-01-01", "2026-03-25"),
        ("t3", "b", "debit", None, None, "2026-03-26"),
    )
    for row_count in (1, 4):
        data_dir = write_ledger(
            tmp_path / f"first_{row_count}", account_transactions=rows[:row_count]
        )
        balances_df = balance_table.upsert_account_balances_query(
            spark, data_dir, str(tmp_path)
        )
    assert to_multiset(balances_df) == to_multiset(
        [("a", 7, 2, at("2026-03-20")), ("b", 0, 1, None)]
    )


def test_report_run_retries_only_unfinished_reports_after_crash(
    spark, ledger, tmp_path
):
    with crash_after_writes(writes=4):
        report_run.run_ledger_reports(ledger, str(tmp_path), EXPORT_TIME)
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 4

    summary = listed(report_run.run_ledger_reports(ledger, str(tmp_path), EXPORT_TIME))
    assert len(list(tmp_path.rglob("_SUCCESS"))) == len(summary) == 10
    for name, as_of, row_count in summary:
        expected_table = expected(ledger.folder, name)
        assert (as_of, row_count) == (EXPORT_TIME, expected_table.num_rows)
        assert to_multiset(
            report_run.get_report_table(spark, str(tmp_path), as_of, name).read()
        ) == to_multiset(expected_table)


def test_report_run_records_zero_row_count_for_empty_reports(spark, empty_dir):
    summary_df = report_run.ledger_report_run_query(spark, empty_dir)
    assert listed(summary_df.select("row_count")) == [(0,)] * 10


def test_report_run_validates_input_schema_before_writing(spark, tmp_path):
    data_dir = write_ledger(tmp_path / "input")
    pq.write_table(
        table("customers", []).select(["id"]), f"{data_dir}/customers.parquet"
    )
    with pytest.raises(SchemaError, match="customers.category"):
        report_run.ledger_report_run_query(spark, data_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()
