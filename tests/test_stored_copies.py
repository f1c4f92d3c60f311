"""Queries on materialized copies must scan few rows, and a repair must resync the copies."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, rand, struct, timestamp_add, to_json

from tallyfold.functions.dates import timestamp_or_now
from tallyfold.jobs.cases import flagged_transaction_cases_query
from tallyfold.jobs.overview import stored_account_overview_query
from tallyfold.sources import shards
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import SCHEMAS
from tests.ledgers import at, make_records, write_ledger
from tests.support import (
    to_multiset,
    list_data_files,
    get_physical_plan,
    count_scanned_rows,
    corrupt_files,
)

ROWS, ACCOUNTS = 60_000, 15_000
SCHEMA = SCHEMAS["account_transactions"]


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Write a ledger and materialized copies with small row groups, and return both paths.

    The source data files are then corrupted so that any query that scans them fails.
    """
    data_dir, copies_dir = (
        tmp_path_factory.mktemp(name) for name in ("large", "copies")
    )
    row_id = col("id")
    start_time = timestamp_or_now(at("2026-01-01"))
    column_exprs = {
        "id": concat(lit("t"), row_id),
        "account_id": concat(lit("a"), row_id % ACCOUNTS),
        "amount": row_id,
        "type": lit("credit"),
        "metadata": to_json(struct(row_id.alias("ref"))),
        "created_at": timestamp_add("SECOND", row_id * 15, start_time),
        "recorded_at": start_time,
    }
    columns = (
        column_exprs.get(field.name, lit(None)).cast(field.dataType) for field in SCHEMA
    )
    df = spark.range(ROWS).select(*columns).toDF(*SCHEMA.names)
    table_path = str(data_dir / "account_transactions.parquet")
    # Make the first file empty, since Spark reads it to infer the schema.
    df.filter(rand() < 0).coalesce(1).union(df).write.parquet(table_path)
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(shards, "ROWS_PER_GROUP", 200)
        flagged_transaction_cases_query(spark, str(data_dir), str(copies_dir))
    corrupt_files(list_data_files(data_dir)[1:])
    return str(data_dir), str(copies_dir)


def requests(spark, num_requests):
    account_id = concat(lit("a"), col("id") * 293).alias("account_id")
    return spark.range(num_requests).select(
        account_id, timestamp_or_now(at("2025-01-01")).alias("after_at")
    )


def test_case_query_scans_few_rows_and_skips_source(spark, large):
    def run_and_check_query():
        cases_df = flagged_transaction_cases_query(
            spark, *large, pattern={"ref": 46_234}
        )
        history_df = cases_df.select(
            "prior_count", "prior_credits", "prior_debits", "previous_id"
        )
        assert to_multiset(history_df) == to_multiset(
            [(2, 16_234 + 31_234, 0, "t31234")]
        )

    assert count_scanned_rows(spark, run_and_check_query) < ROWS / 5


def test_stored_overview_requires_no_shuffle(
    spark, no_broadcast, awkward_dir, tmp_path
):
    stored_account_overview_query(spark, awkward_dir, str(tmp_path))
    overview_df = stored_account_overview_query(
        spark.newSession(), awkward_dir, str(tmp_path)
    )
    assert "Exchange" not in get_physical_plan(overview_df)


def create_transactions_with_references(spark, folder, refs_by_number):
    """Write and read back numbered transactions, each with a ``ref`` in its JSON metadata."""
    rows = (
        (f"t{n}", f"a{n}", "active", f'{{"ref": {ref}}}')
        for n, ref in refs_by_number.items()
    )
    tables = {
        "account_transactions": make_records("id account_id status metadata", *rows)
    }
    return Ledger(spark, write_ledger(folder, **tables)).transactions
