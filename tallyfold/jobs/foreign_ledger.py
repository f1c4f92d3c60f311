"""Import an external ledger with different table names, column names and data types."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from tallyfold.sources.conversion import converted
from tallyfold.sources.ledger import Ledger, SchemaError
from tallyfold.sources.schemas import MONEY, SCHEMAS, TEXT, TIME, required_columns
from tallyfold.sources.scratch import resolve_job_folder, materialize
from tallyfold.sources.store import StoredTable


@dataclass(frozen=True)
class TableMapping:
    """Source-to-target mapping for a ledger table. Unmapped target columns are set to null."""

    source: str
    columns: Mapping[str, str]
    constants: Mapping[str, Any] = field(default_factory=dict)


# Mappings for an order system: customers become accounts and orders become debits.
ORDER_BOOK_MAPPINGS = {
    "accounts": TableMapping(
        "customer", {"id": "c_custkey", "name": "c_name", "balance": "c_acctbal"}
    ),
    "account_transactions": TableMapping(
        "orders",
        {
            "id": "o_orderkey",
            "account_id": "o_custkey",
            "amount": "o_totalprice",
            "created_at": "o_orderdate",
            "recorded_at": "o_orderdate",
        },
        {"type": "debit"},
    ),
}


def convert_table(source_df: DataFrame, table: str, mapping: TableMapping) -> DataFrame:
    """Convert rows to the ledger schema, returning ``original`` and ``converted`` structs.

    ``column_at_fault`` names the first ledger column, if any, with a lossy conversion or a missing
    required value. Raises ``SchemaError`` if the mapping has an unknown column or incompatible type.
    """
    if unknown := {*mapping.columns, *mapping.constants}.difference(
        SCHEMAS[table].names
    ):
        raise SchemaError(f"{table}.{min(unknown)} is not a column of the ledger")
    if missing := set(mapping.columns.values()).difference(source_df.columns):
        raise SchemaError(f"{mapping.source}.{min(missing)} is missing")

    original_df = source_df.select(struct("*").alias("original"))
    converted_columns, error_checks = [], []
    for target_field in SCHEMAS[table]:
        name = target_field.name
        source_name = mapping.columns.get(target_field.name)
        value = (
            lit(mapping.constants.get(name))
            if source_name is None
            else col("original")[source_name]
        )
        source_type = original_df.select(value).schema[0].dataType
        if (result := converted(value, source_type, target_field)) is None:
            raise SchemaError(
                f"{table}.{name} cannot be made from {source_type.simpleString()}"
            )
        converted_columns.append(result.alias(name))
        expects_value = value.isNotNull() | lit(name in required_columns(table))
        error_checks.append(when(expects_value & col("converted")[name].isNull(), name))
    converted_df = original_df.withColumn("converted", struct(*converted_columns))
    return converted_df.withColumn("column_at_fault", coalesce(*error_checks))


def import_ledger(
    source_tables: Mapping[str, DataFrame],
    mappings: Mapping[str, TableMapping],
    folder: str,
    strict: bool = False,
) -> None:
    """Overwrite each mapped ledger table in ``folder``, along with its ``quarantine/TABLE``.

    If ``strict``, any invalid row raises ``SchemaError`` before anything is written.
    """
    is_invalid = isnotnull("column_at_fault")
    converted_tables = {
        table: materialize(convert_table(source_tables[mapping.source], table, mapping))
        for table, mapping in mappings.items()
    }
    for table, df in converted_tables.items():
        if strict and (row := df.filter(is_invalid).first()):
            raise SchemaError(
                f"{table}.{row.column_at_fault} does not fit in {row.original}"
            )
    for table, df in converted_tables.items():
        spark = df.sparkSession
        valid_df = df.filter(~is_invalid).select("converted.*")
        StoredTable(spark, f"{folder}/{table}.parquet").replace(valid_df)
        quarantine(spark, folder, table).replace(df.filter(is_invalid))


def quarantine(spark: SparkSession, folder: str, table: str) -> StoredTable:
    """Return the quarantine table for rows rejected when importing ``table`` into ``folder``."""
    return StoredTable(spark, f"{folder}/quarantine/{table}")


def read_import_outcomes(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return the main columns and outcome (loaded or quarantined) of each row for ``table``."""

    def first_existing_column(*names: str) -> Column:
        return next(
            (col(name) for name in names if name in SCHEMAS[table].names), lit(None)
        )

    dfs_by_outcome = {
        "loaded": Ledger(spark, folder).read(table),
        "quarantined": quarantine(spark, folder, table).read().select("converted.*"),
    }
    labeled_dfs = (
        df.withColumn("outcome", lit(outcome)) for outcome, df in dfs_by_outcome.items()
    )
    return reduce(DataFrame.union, labeled_dfs).select(
        lit(table).alias("table_name"),
        col(SCHEMAS[table].names[0]).cast(TEXT).alias("id"),
        first_existing_column("account_id").cast(TEXT).alias("account_id"),
        first_existing_column("amount", "balance", "sales").cast(MONEY).alias("money"),
        first_existing_column("created_at").cast(TIME).alias("created_at"),
        "outcome",
    )


def import_foreign_ledger_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mappings: Mapping[str, TableMapping | Mapping] = ORDER_BOOK_MAPPINGS,
    strict: bool = False,
) -> DataFrame:
    """Import an external system's tables as a ledger that the reports can run on."""
    mappings = {
        table: TableMapping(**mapping) if isinstance(mapping, Mapping) else mapping
        for table, mapping in mappings.items()
    }
    source_names = {mapping.source for mapping in mappings.values()}
    source_tables = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in source_names
    }
    folder = resolve_job_folder(spark, output_dir, "imported_ledger")
    import_ledger(source_tables, mappings, folder, strict)
    return reduce(
        DataFrame.union,
        (read_import_outcomes(spark, folder, table) for table in mappings),
    )
