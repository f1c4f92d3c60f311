"""Helpers for building DataFrames and comparing results."""

from __future__ import annotations

import os
import re
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.catalog import load_reference_sql
from tallyfold.sources.store import StoredTable
from tests.ledgers import TABLES


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def listed(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a list of tuples, preserving order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows) -> Counter:
    """Return rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(listed(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the ledger tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if Path(table_path := f"{data_dir}/{table}.parquet").exists():
                connection.read_parquet(table_path).create_view(table)
        return connection.sql(sql).to_arrow_table()


def expected(data_dir: str, query_name: str) -> pa.Table:
    """Return the result of the library's reference SQL for ``query_name``."""
    return run_sql(data_dir, load_reference_sql(query_name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Capturing ``explain`` output is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "simple"
    )


def list_data_files(directory) -> list[Path]:
    """Return the sorted files under ``directory`` that a standard Parquet reader would open."""
    files = (file.relative_to(directory) for file in Path(directory).rglob("*.parquet"))
    visible = (
        file for file in files if not any(part.startswith("_") for part in file.parts)
    )
    return sorted(
        Path(directory, file) for file in visible if Path(directory, file).is_file()
    )


def corrupt_files(files) -> None:
    """Overwrite files with invalid bytes so reads fail, preserving sizes and timestamps."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def count_scanned_rows(spark, action) -> int:
    """Count the rows output by Parquet scans across all queries that ``action`` runs."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_id, total = get_last_execution_id() + 1, 0
    action()
    for execution_id in range(first_id, get_last_execution_id() + 1):
        graph = status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        row_counts = re.findall(
            r'<b>Scan parquet[^"]*?number of output rows: ([0-9,]+)', graph
        )
        total += sum(int(row_count.replace(",", "")) for row_count in row_counts)
    return total


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_after_writes(writes: int):
    """Inject a crash after ``writes`` completed table writes and assert that the block raises."""
    original_write = StoredTable._write
    write_counter = count(1)

    def write_then_crash(*args):
        write_number = next(write_counter)
        if write_number <= writes:
            original_write(*args)
        if write_number >= writes:
            raise SimulatedCrash("stopped by the test")

    with patch.object(StoredTable, "_write", write_then_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield
