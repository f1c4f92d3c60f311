"""Batch and streaming readers for the tables of a ledger export."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyfold.sources.conversion import is_lossless_cast
from tallyfold.sources.schemas import SCHEMAS
from tallyfold.sources.scratch import hadoop_path


class SchemaError(ValueError):
    """Raised when a declared column is missing or cannot be cast without loss."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the columns in the schema of ``table`` and cast them to their declared types.

    Only lossless casts are allowed, such as from integer keys, narrower numeric types and dates.
    Raise a ``SchemaError`` listing every column that is missing or has an incompatible type.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in source_types:
            errors.append(f"{table}.{field.name} is missing")
        elif not is_lossless_cast(source_types[field.name], field):
            errors.append(
                f"{table}.{field.name} is {source_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    if list(source_types.items()) == [
        (field.name, field.dataType) for field in SCHEMAS[table]
    ]:
        return df
    return df.select(*(df[field.name].cast(field.dataType) for field in SCHEMAS[table]))


def _table_property(table: str) -> cached_property[DataFrame]:
    return cached_property(lambda ledger: ledger.read(table))


@dataclass
class Ledger:
    """Reader for a folder of tables, each a Parquet file or directory named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    transactions = _table_property("account_transactions")
    accounts = _table_property("accounts")
    companies = _table_property("companies")
    users = _table_property("app_users")
    customers = _table_property("customers")
    categories = _table_property("categories")
    invoices = _table_property("invoices")
    payments = _table_property("payments")
    seller_sales = _table_property("seller_sales")

    def read(self, table: str) -> DataFrame:
        """Read ``table`` and conform it to its declared schema.

        The stored schema is validated rather than overridden, because Spark would fill a missing
        column with nulls and the reports would be silently wrong.
        """
        return conform_to_schema(
            self.spark.read.parquet(f"{self.folder}/{table}.parquet"), table
        )

    def stream(self, table: str, batch_bytes: int = 1 << 40) -> DataFrame:
        """Stream existing and new files from ``table``. At least one file must already exist.

        A backlog is processed in micro-batches of about ``batch_bytes`` to limit the work lost if
        the stream is interrupted.
        """
        location = f"{self.folder}/{table}.parquet"
        reader = self.spark.readStream.schema(self.spark.read.parquet(location).schema)
        file_system, path = hadoop_path(self.spark, location)
        if file_system.isFile(path):
            # A literal streaming source path must be a directory, but a glob can match one file.
            location = f"{self.folder}/{{{table}.parquet}}"
        return conform_to_schema(
            reader.option("maxBytesPerTrigger", batch_bytes).parquet(location), table
        )
