"""Table schemas and constants for a ledger export."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BIGINT = LongType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Default as-of timestamp for the named queries.
EXPORT_TIME = datetime(2026, 3, 31)
# Start of the models' 30-day holdout period. It ends at EXPORT_TIME, so the outcomes are known.
HOLDOUT_START = datetime(2026, 3, 1)

# Allowed values for the ledger's categorical columns. The export does not enforce them.
TRANSACTION_TYPES = (CREDIT, DEBIT) = ("credit", "debit")
ACCOUNT_STATUSES = (ACTIVE, INACTIVE, SUSPENDED) = ("active", "inactive", "suspended")
INVOICE_STATUSES = (PAID, PENDING, CANCELLED) = ("paid", "pending", "cancelled")
# Additional status values used by some jobs.
SETTLED, DRAFT = "settled", "draft"


@dataclass(frozen=True)
class Labels:
    """Ledger-specific labels for credits, debits and the active status. Matching is exact."""

    credit: str = CREDIT
    debit: str = DEBIT
    active: str = ACTIVE


PARTNER_LABELS = Labels(credit="credito", debit="debito", active="activa")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "account_transactions": schema_of(
        id=TEXT,
        account_id=TEXT,
        customer_id=TEXT,
        amount=MONEY,
        type=TEXT,
        status=TEXT,
        quantity=IntegerType(),
        memo=TEXT,
        code=TEXT,
        metadata=TEXT,
        created_at=TIME,
        recorded_at=TIME,
    ),
    "accounts": schema_of(
        id=TEXT,
        company_id=TEXT,
        user_id=TEXT,
        name=TEXT,
        number=BIGINT,
        status=TEXT,
        balance=MONEY,
        created_at=TIME,
    ),
    "companies": schema_of(id=TEXT, name=TEXT, industry=TEXT, created_at=TIME),
    "app_users": schema_of(
        id=TEXT, name=TEXT, last_name=TEXT, email=TEXT, created_at=TIME
    ),
    "customers": schema_of(id=TEXT, category=BIGINT),
    "categories": schema_of(id=BIGINT, name=TEXT, parent_id=BIGINT),
    "invoices": schema_of(
        id=TEXT, user_id=TEXT, amount=MONEY, status=TEXT, created_at=TIME
    ),
    "payments": schema_of(id=TEXT, invoice_id=TEXT, amount=MONEY, created_at=TIME),
    "seller_sales": schema_of(seller=BIGINT, sales=MONEY),
    "partner_transactions": schema_of(
        id=TEXT,
        account_id=TEXT,
        amount=MONEY,
        type=TEXT,
        status=TEXT,
        metadata=TEXT,
        created_at=TIME,
        recorded_at=TIME,
    ),
    "disputes": schema_of(id=TEXT, transaction_id=TEXT, reason=TEXT, created_at=TIME),
}


def required_columns(table: str) -> set[str]:
    """Return the columns of ``table`` that must not be null: its key and any ``recorded_at``."""
    column_names = SCHEMAS[table].names
    return {column_names[0], "recorded_at"}.intersection(column_names)
