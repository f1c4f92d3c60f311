"""Exports and loads ledger tables as plain-text database dumps."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, octet_length, when

from tallyfold.operators.sizing import repartition_if_small
from tallyfold.sources.dump_lines import parse_lines, serialize_row
from tallyfold.sources.ledger import Ledger, conform_to_schema
from tallyfold.sources.schemas import BIGINT, SCHEMAS
from tallyfold.sources.scratch import resolve_job_folder
from tallyfold.sources.store import StoredTable


class LoadedDump(NamedTuple):
    """Parsed rows with ``line_bytes``, and quarantined rows (``line``, ``file``, ``problem``)."""

    rows: DataFrame
    quarantine: DataFrame


class _TextFileTable(StoredTable):
    def _save(self, df: DataFrame, path: str, metadata: dict[str, Any]) -> None:
        df.write.text(path, lineSep="\n")


def export_dump(df: DataFrame, table: str, folder: str) -> None:
    """Overwrite the dump in ``folder`` with one line per row, using the schema of ``table``."""
    lines = repartition_if_small(conform_to_schema(df, table)).select(
        serialize_row(SCHEMAS[table]).alias("line")
    )
    _TextFileTable(df.sparkSession, folder).replace(lines)


def load_dump(
    spark: SparkSession, dump_path: str, table: str, folder: str
) -> LoadedDump:
    """Parse the file or directory at ``dump_path`` and overwrite ``table`` in ``folder``.

    A single write stores the ``area=clean`` and ``area=quarantine`` partitions, so they are always
    consistent. LF is the only line separator, and a leading byte-order mark in a file is skipped.
    """
    raw = spark.read.text(dump_path, lineSep="\n")
    lines = raw.select(
        col("value").alias("line"), col("_metadata.file_name").alias("file")
    )
    is_valid = isnull("problem")
    output_cols = [*SCHEMAS[table].names, "line_bytes"]
    parsed = parse_lines(lines, SCHEMAS[table]).withColumns(
        {
            "line_bytes": octet_length("line").cast(BIGINT),
            "line": when(~is_valid, col("line")),
            "area": when(is_valid, "clean").otherwise("quarantine"),
        }
    )
    target = StoredTable(spark, folder, parsed.schema, partition_by=["area"])
    target.replace(parsed)
    clean, quarantined = (
        target.read().filter(col("area") == area) for area in ("clean", "quarantine")
    )
    return LoadedDump(
        clean.select(*output_cols), quarantined.select("line", "file", "problem")
    )


def ledger_dump_transfer_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "account_transactions",
) -> DataFrame:
    """Exports a table as a plain-text database dump and loads it back as a round-trip check."""
    folder = resolve_job_folder(spark, output_dir, f"dumps/{table}")
    export_dump(Ledger(spark, data_dir).read(table), table, f"{folder}/text")
    return load_dump(spark, f"{folder}/text", table, f"{folder}/loaded").rows
