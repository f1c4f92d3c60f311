"""Test that building and updating materialized tables limits disk usage and rows per task."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyfold.catalog import discover_queries
from tallyfold.jobs.cases import build_flagged_transaction_cases
from tallyfold.jobs.changes import MutableLedger
from tallyfold.operators import clustering
from tallyfold.sources.ledger import Ledger
from tests.ledgers import make_records, write_ledger
from tests.support import to_multiset, list_data_files, expected, make_df

ROWS = 600


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Build a skewed ledger: one account has a third of the rows, and the first ten rows are duplicated."""
    timestamps = "2026-01-02", "2026-01-02"
    rows = [
        (
            f"t{n}",
            f"a{n}" if n % 3 else "ABC",
            "active",
            f'{{"ref": [{n}, {n}]}}',
            *timestamps,
        )
        for n in [*range(ROWS), *range(10)]
    ]
    transactions = make_records(
        "id account_id status metadata created_at recorded_at", *rows
    )
    return Ledger(
        spark,
        write_ledger(
            tmp_path_factory.mktemp("busy"), account_transactions=transactions
        ),
    )


@pytest.fixture
def packed_scans(spark, monkeypatch):
    """Use 50-row files and return a session that packs as many per task as it would full-size files."""
    monkeypatch.setattr(clustering, "ROWS_PER_FILE", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def get_scan_task_counts(df):
    """Return the task count of each non-bucketed scan in the plan for ``df``."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return [
        scan.inputRDD().getNumPartitions() for scan in scans if not scan.bucketedScan()
    ]


def capture_query_plans(spark, action):
    """Return the physical plans of all queries that ``action`` runs."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    first_id = get_last_execution_id() + 1
    action()
    executions = (
        status_store.execution(execution_id).get()
        for execution_id in range(first_id, get_last_execution_id() + 1)
    )
    return [
        re.sub(r"#\d+L?", "", execution.physicalPlanDescription())
        for execution in executions
    ]


def test_changes_shuffle_full_rows_only_for_writes(
    spark, no_broadcast, ledger, tmp_path
):
    mutable_ledger = MutableLedger(spark, str(tmp_path), ledger.transactions.schema)
    batch = [(f"t{n}", n % 2 == 0, "settled") for n in range(100)]

    def load_and_apply_changes():
        mutable_ledger.load(ledger.transactions)
        mutable_ledger.apply(
            make_df(spark, "id string, deleted boolean, new_status string", batch)
        )

    full_row_shuffle_pattern = r"Exchange\nInput .*\bmemo\b.*\nArguments: (\w+)"
    shuffles = re.findall(
        full_row_shuffle_pattern,
        "\n".join(capture_query_plans(spark, load_and_apply_changes)),
    )
    assert set(shuffles) == {"rangepartitioning"}
    assert (
        mutable_ledger.transactions.read().count(),
        mutable_ledger.active.read().count(),
    ) == (550, 500)


def test_load_deduplicates_heavily_duplicated_row(spark, ledger, tmp_path):
    duplicates_df = ledger.transactions.filter("id = 't20'").crossJoin(
        spark.range(5000).select()
    )
    mutable_ledger = MutableLedger(spark, str(tmp_path), duplicates_df.schema)
    mutable_ledger.load(ledger.transactions.union(duplicates_df))
    assert to_multiset(mutable_ledger.active.read()) == to_multiset(
        ledger.transactions.distinct()
    )


def test_building_case_tables_parses_json_once(spark, ledger, tmp_path):
    def build_cases():
        cases_df = build_flagged_transaction_cases(
            ledger.transactions, str(tmp_path), {"ref": [7]}
        )
        assert to_multiset(cases_df.select("id")) == to_multiset([("t7",)])

    assert (
        sum("parseJson" in plan for plan in capture_query_plans(spark, build_cases))
        == 1
    )


@pytest.mark.parametrize("rows", [10**7, 10**8, 10**10])
def test_rows_per_task_stay_bounded_as_write_size_grows(rows):
    assert rows / clustering.estimate_file_count(rows) <= 500_000


@pytest.mark.parametrize(
    "name",
    [
        "stored_account_overview",
    ],
)
def test_large_materialized_tables_use_more_than_eight_write_tasks(
    spark, ledger, tmp_path, monkeypatch, name
):
    # Scale down the file size so each test row represents 10,000 rows.
    monkeypatch.setattr(clustering, "ROWS_PER_FILE", clustering.ROWS_PER_FILE // 10_000)
    result_df = discover_queries()[name].run(spark, ledger.folder, str(tmp_path))
    assert to_multiset(result_df) == to_multiset(expected(ledger.folder, name))
    assert len({file.name.split("-")[1] for file in list_data_files(tmp_path)}) > 8


def test_skewed_account_is_aggregated_in_small_tasks(packed_scans, ledger, tmp_path):
    name = "stored_account_overview"
    result_df = discover_queries()[name].run(packed_scans, ledger.folder, str(tmp_path))
    assert min(get_scan_task_counts(result_df)) >= ROWS / 3 / 50
    assert to_multiset(result_df) == to_multiset(expected(ledger.folder, name))
