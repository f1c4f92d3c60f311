"""Test the CLI in-process using the shared Spark session."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallyfold.catalog import discover_queries
from tallyfold.cli import main
from tests.ledgers import at, make_records, table, write_ledger
from tests.support import listed


@pytest.fixture
def data_dir(spark, tmp_path):
    transactions = make_records(
        "account_id created_at", ("a", "2020-01-01"), ("b", "2020-01-20")
    )
    accounts = [{"id": "a"}, {"id": "b"}]
    return write_ledger(
        tmp_path / "input", accounts=accounts, account_transactions=transactions
    )


def test_list_prints_description_for_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_parameters_and_writes_output(data_dir, tmp_path, capsys):
    options = ["--output", str(tmp_path), "--as-of", "2020-01-25", "--set", "days=10"]
    for _ in range(2):
        main(["run", "inactive_accounts", "--input", data_dir, *options])
    assert listed(pq.read_table(tmp_path / "inactive_accounts")) == [
        ("a", None, at("2020-01-01"))
    ]
    capsys.readouterr()
    main(["replaced", str(tmp_path / "inactive_accounts")])
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_run_defaults_as_of_to_current_time(data_dir, capsys):
    main(["run", "inactive_accounts", "--input", data_dir])
    as_of = at(capsys.readouterr().out.splitlines()[0].removeprefix("as of "))
    assert abs(as_of - datetime.now()) < timedelta(days=1)


def test_run_reports_schema_mismatch(data_dir, capsys):
    pq.write_table(
        table("accounts", []).drop_columns("status"), f"{data_dir}/accounts.parquet"
    )
    with pytest.raises(SystemExit, match="1"):
        main(["run", "active_accounts", "--input", data_dir])
    assert "accounts.status is missing" in capsys.readouterr().err
