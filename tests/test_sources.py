"""Test ledger reads and materialization of intermediate results."""

import os
import time
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32, lit

from tallyfold.jobs.progress import detect_source_change
from tallyfold.jobs.report_run import build_standard_reports
from tallyfold.session import (
    rebind_to_session,
    run_concurrently,
    with_settings,
    with_shuffle_cleanup,
)
from tallyfold.sources.ledger import Ledger, SchemaError, conform_to_schema
from tallyfold.sources.schemas import EXPORT_TIME, MONEY, SCHEMAS, TEXT
from tallyfold.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    get_shared_folder,
)
from tests.ledgers import table
from tests.support import to_multiset


def test_materialize_and_clean_up_removes_only_its_own_scratch_folders(spark):
    def materialize_nested(df, depth):
        nested_df = (
            materialize_and_clean_up(materialize_nested, df, depth - 1) if depth else df
        )
        return materialize(nested_df.union(df))

    input_df = materialize(spark.range(1))
    folders_before = set(os.listdir(get_shared_folder(spark)))
    result_df = materialize_and_clean_up(materialize_nested, input_df, 2)
    folders_after = set(os.listdir(get_shared_folder(spark)))
    assert folders_before < folders_after and len(folders_after - folders_before) == 1
    assert (input_df.count(), result_df.count()) == (1, 4)


def test_schema_error_names_table_and_column(spark, tmp_path):
    payments = table("payments", [{"id": "p"}]).drop_columns(["invoice_id", "amount"])
    pq.write_table(
        payments.append_column("amount", [[1.5]]), tmp_path / "payments.parquet"
    )
    error_pattern = r"payments.invoice_id is missing; payments.amount is double, not decimal\(18,2\)"
    with pytest.raises(SchemaError, match=error_pattern):
        Ledger(spark, str(tmp_path)).read("payments")
    with pytest.raises(SchemaError, match=error_pattern):
        Ledger(spark, str(tmp_path)).stream("payments")


def test_undeclared_columns_are_dropped(spark, tmp_path):
    customers = table("customers", [{"id": "c", "category": 1}]).add_column(
        0, "extra", [["x"]]
    )
    pq.write_table(customers, tmp_path / "customers.parquet")
    assert to_multiset(Ledger(spark, str(tmp_path)).customers) == to_multiset(
        [("c", 1)]
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_query_settings_do_not_leak_into_original_session(spark):
    config_key = "spark.sql.shuffle.partitions"
    df = with_settings(spark.range(3), {config_key: "3"})
    assert (
        df.sparkSession.conf.get(config_key),
        spark.conf.get(config_key),
        df.count(),
    ) == ("3", "8", 3)


def test_shuffle_cleanup_preserves_files_of_other_queries(spark):
    def list_shuffle_files():
        files = spark._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
        return {
            name for name in files.mkString("\n").split("\n") if "/shuffle_" in name
        }

    df = spark.range(100)
    files_before = list_shuffle_files()
    other_df = df.repartition(2)
    other_df.collect()
    other_query_files = list_shuffle_files() - files_before
    materialized_df = materialize(with_shuffle_cleanup(df).repartition(3))
    deadline = time.monotonic() + 10
    while (
        list_shuffle_files() - files_before != other_query_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    assert (
        other_query_files and list_shuffle_files() - files_before == other_query_files
    )
    rebound_df = rebind_to_session(spark, materialized_df)
    assert rebound_df.sparkSession is spark and to_multiset(rebound_df) == to_multiset(
        other_df
    )


def test_reports_match_with_integer_keys_and_narrower_decimals(
    spark, awkward_dir, tmp_path
):
    def write_ledger_with_types(folder, key_type, money_type):
        for name, schema in SCHEMAS.items():
            string_columns = (field.name for field in schema if field.dataType == TEXT)
            key_casts = {
                key: crc32(key).cast(key_type)
                for key in string_columns
                if key.endswith("id")
            }
            money_columns = (field.name for field in schema if field.dataType == MONEY)
            money_casts = {
                c: col(c).try_cast("decimal(9,1)").cast(money_type)
                for c in money_columns
            }
            df = (
                Ledger(spark, awkward_dir)
                .read(name)
                .withColumns(key_casts | money_casts)
            )
            pq.write_table(df.toArrow(), folder / f"{name}.parquet")
        return Ledger(spark, str(folder))

    (tmp_path / "other").mkdir()
    baseline_ledger = write_ledger_with_types(tmp_path, TEXT, MONEY)
    upcast_ledger = write_ledger_with_types(
        tmp_path / "other", "bigint", "decimal(9,1)"
    )
    expected, actual = (
        build_standard_reports(ledger, EXPORT_TIME)
        for ledger in (baseline_ledger, upcast_ledger)
    )
    assert all(
        run_concurrently(
            spark,
            lambda name: to_multiset(actual[name]()) == to_multiset(expected[name]()),
            expected,
        )
    )
    assert upcast_ledger.stream("payments").dtypes == baseline_ledger.payments.dtypes
    assert detect_source_change(
        upcast_ledger.transactions,
        detect_source_change(upcast_ledger.transactions, None).mark,
    ).is_none


@pytest.mark.parametrize(
    ("column", "lossy"),
    [
        ("amount", "decimal(18,3)"),
        ("amount", "decimal(17,0)"),
        ("amount", "bigint"),
        ("quantity", "bigint"),
        ("quantity", "decimal(10,0)"),
        ("memo", "int"),
        ("id", "double"),
        ("created_at", "timestamp"),
    ],
)
def test_rejects_potentially_lossy_casts(spark, column, lossy):
    df = spark.createDataFrame([], SCHEMAS["account_transactions"])
    with pytest.raises(SchemaError, match=f"account_transactions.{column} is"):
        conform_to_schema(
            df.withColumn(column, lit(None).cast(lossy)), "account_transactions"
        )
