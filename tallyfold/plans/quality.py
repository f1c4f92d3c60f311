"""Data quality and referential integrity checks for the ledger tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import (
    ACCOUNT_STATUSES,
    INVOICE_STATUSES,
    TRANSACTION_TYPES,
)

# Validation rules by table and column.
CHECKS = {
    "account_transactions": {
        "amount": "missing",
        "created_at": "missing",
        "id": "repeated",
        "type": "unlisted",
    },
    "accounts": {"status": "unlisted"},
    "invoices": {"amount": "missing", "created_at": "missing", "status": "unlisted"},
    "payments": {"amount": "missing", "created_at": "missing", "id": "repeated"},
}
LISTED_VALUES = {
    ("account_transactions", "type"): TRANSACTION_TYPES,
    ("accounts", "status"): ACCOUNT_STATUSES,
    ("invoices", "status"): INVOICE_STATUSES,
}
# Each entry is (table, foreign key column, referenced table).
FOREIGN_KEYS = (
    ("account_transactions", "account_id", "accounts"),
    ("account_transactions", "customer_id", "customers"),
    ("accounts", "company_id", "companies"),
    ("accounts", "user_id", "app_users"),
    ("invoices", "user_id", "app_users"),
    ("payments", "invoice_id", "invoices"),
)


def ledger_table_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with null, duplicate or disallowed values for each column in ``CHECKS``."""
    return reduce(DataFrame.union, (_validate(name, tables[name]) for name in CHECKS))


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphaned foreign keys, whose rows the reports' inner joins would silently drop."""

    def find_orphans(table: str, column: str, parent_table: str) -> DataFrame:
        return (
            tables[table]
            .select(col(column).alias("missing_id"))
            .dropna()
            .groupBy("missing_id")
            .agg(count("*").alias("row_count"))
            .join(
                tables[parent_table].select(col("id").alias("missing_id")),
                "missing_id",
                "left_anti",
            )
            .select(
                lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
            )
        )

    return reduce(
        DataFrame.union, (find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)
    )


def _validate(table: str, df: DataFrame) -> DataFrame:
    """Run all checks for one table in a single scan."""
    results = (
        struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            _count_failures(table, column, rule).alias("bad_rows"),
            count("*").alias("total_rows"),
        )
        for column, rule in CHECKS[table].items()
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def _count_failures(table: str, column: str, rule: str) -> Column:
    if rule == "missing":
        return count_if(isnull(column))
    if rule == "repeated":
        return count(column) - count_distinct(column)
    return count("*") - count_if(col(column).isin(*LISTED_VALUES[table, column]))


def ledger_table_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on an export before it is used for reporting."""
    ledger = Ledger(spark, data_dir)
    return ledger_table_validation({name: ledger.read(name) for name in CHECKS})


def orphan_references_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys that cause inner joins to drop rows."""
    ledger = Ledger(spark, data_dir)
    table_names = {
        name
        for table, _, parent_table in FOREIGN_KEYS
        for name in (table, parent_table)
    }
    return orphan_references({name: ledger.read(name) for name in table_names})
