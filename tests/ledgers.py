"""Small ledgers for tests. All names, addresses and malformed strings are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType

from tallyfold.sources.schemas import (
    BIGINT,
    EXPORT_TIME,
    MONEY,
    SCHEMAS,
    TEXT,
    TIME,
    schema_of,
)

at = datetime.fromisoformat
# The ledger schemas, plus two external tables that can be imported as a ledger.
TABLES = SCHEMAS | {
    "customer": schema_of(c_custkey=BIGINT, c_name=TEXT, c_acctbal=DoubleType()),
    "orders": schema_of(
        o_orderkey=BIGINT, o_custkey=BIGINT, o_totalprice=DoubleType(), o_orderdate=TIME
    ),
}


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema declared for ``name``.

    Missing columns are null. Amounts and timestamps may be given as strings.
    """

    def convert(value, data_type):
        if value is not None and data_type == MONEY:
            return Decimal(value)
        return at(value) if isinstance(value, str) and data_type == TIME else value

    schema = TABLES[name]
    typed_rows = [
        {key: convert(row[key], schema[key].dataType) for key in row} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_ledger(folder: Path, **tables: list[dict]) -> str:
    """Write a complete ledger. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def add_table_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Add a file to a table atomically by writing it under a hidden name and renaming it."""
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(name, rows), folder / "_incoming")
    (folder / "_incoming").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate ledger tables covering every edge case the schema allows.

    One hot account has a third of the transactions, and duplicates of one row make up another
    third. The data includes ties, orphaned foreign keys, values exactly on cutoffs, values at their
    type's limits, and timestamps in a DST gap.
    """
    rng = random.Random(seed)

    def pick(*options):
        return rng.choice(options)

    def random_fk(prefix: str, count: int):
        return pick(
            None, "", "unknown", *(f"{prefix}{rng.randrange(count)}" for _ in range(17))
        )

    def random_timestamp():
        cutoffs = [
            EXPORT_TIME - timedelta(days=days)
            for days in (0, 7, 30, 31, 60, 89, 90, 365)
        ]
        boundary = pick(
            *cutoffs, at("2026-03-08T02:30"), at("2025-11-02T01:30"), at("1969-12-31")
        )
        boundary += timedelta(microseconds=pick(-1, 0, 0, 1))
        typical_times = [
            at("2026-04-10") - timedelta(hours=6 * rng.randrange(2400))
            for _ in range(7)
        ]
        return pick(None, boundary, boundary, *typical_times)

    def random_amount():
        if rng.random() < 0.01:
            return pick(
                "9999999999999999.99", "-9999999999999999.99", "1234567890123456.78"
            )
        return pick(
            None, 0, 10, 10, 20, 20, -10, "0.01", Decimal(rng.randrange(10**7)) / 100
        )

    def random_name():
        return pick(None, "", " Main ", "Main", "main", "Émile", "￿", "𐌰𐌶", "\tOps ")

    def random_metadata():
        return pick(
            None,
            "",
            "null",
            "{}",
            '"card"',
            '["recurring", 1.50, [], [[true]]]',
            '{"channel": "card", "attempt": 1',
            '{"channel": "card"} trailing',
            '{"channel": null, "note": null, "device": null}',
            '{"channel": 7, "note": {"a": [1]}, "fx.rate": 0.000001}',
            '{"channel": "c\\u0061rd", "attempt":1.0, "tags":["x","recurring"], "note": "\\"\\n"}',
            '{"channel": "card", "attempt": "1", "tags": ["foreign", "recurring", "review"]}',
            '{"channel": "card", "attempt": 1, "tags": "recurring"}',
            '{"origin": {"channel": "card", "attempt": 1, "tags": ["recurring"]}}',
            '{"device": {"trusted": true}, "lines": [{"qty": 2.0, "unit": "box"}]}',
            '{"device": {"trusted": true}, "lines": [{"unit": "box", "qty": 1}, {"qty": 2}]}',
            '{"a":' * 15 + "[1, null]" + "}" * 15,
        )

    def make_transaction(index: int, account_id: str | None):
        return {
            "id": f"t{index}",
            "account_id": account_id,
            "customer_id": pick("a0", random_fk("a", 150), random_fk("a", 150)),
            "amount": random_amount(),
            "type": pick(
                "credit", "credit", "debit", "debit", "debit", "fee", "Credit", None
            ),
            "status": pick("active", "settled", "voided", " active", None),
            "quantity": pick(None, 0, 1, 3, -7, 2**31 - 1, -(2**31)),
            "memo": pick(random_name(), " é́🧾 x ", "long " * 4000),
            "code": pick(
                None, "", "007", " +1\n", "-2147483648", "2147483648", "1.5", "４１"
            ),
            "metadata": random_metadata(),
            "created_at": random_timestamp(),
            "recorded_at": random_timestamp() or at("2026-02-01"),
        }

    transactions = [
        make_transaction(n, "ABC" if n % 2 else random_fk("a", 50)) for n in range(800)
    ]
    duplicate_txn = {
        **make_transaction(800, "a1"),
        "amount": 10,
        "created_at": at("2026-03-05"),
    }
    transactions += [duplicate_txn] * 400 + rng.sample(transactions, 30)
    payments = [
        {
            "id": f"p{n}",
            "invoice_id": pick("i0", random_fk("i", 150), random_fk("i", 150)),
        }
        | {"amount": random_amount(), "created_at": random_timestamp()}
        for n in range(450)
    ]
    payments += rng.sample(payments, 40)
    rng.shuffle(transactions)
    rng.shuffle(payments)

    parents = {0: None, 1: None, 40: 40, 41: 43, 42: 41, 43: 42, 44: -1}
    parents |= {n: n - 1 for n in range(2, 20)}
    parents |= {n: pick(0, rng.randrange(n)) for n in range(45, 120)}
    floats = [
        None,
        0.0,
        -0.5,
        0.07,
        0.1 + 0.2,
        1.005,
        1e15,
        1e16,
        float("nan"),
        float("-inf"),
    ]
    return {
        "customer": [
            {"c_custkey": -n, "c_acctbal": value} for n, value in enumerate(floats)
        ],
        "orders": [
            {"o_orderkey": 2**62 + n, "o_custkey": n % 3 or None, "o_totalprice": value}
            | {"o_orderdate": at("2026-03-08T02:30") if n % 7 else None}
            for n, value in enumerate(floats * 2)
        ],
        "account_transactions": transactions,
        "accounts": [
            {
                "id": account_id,
                "company_id": random_fk("c", 25),
                "user_id": random_fk("u", 40),
                "name": random_name(),
            }
            | {
                "number": pick(None, -5, 2**63 - 1),
                "balance": random_amount(),
                "created_at": random_timestamp(),
            }
            | {
                "status": pick(
                    "active", "active", "active", "Active", "suspended", None
                )
            }
            for account_id in ["ABC", *(f"a{n}" for n in range(60))]
        ],
        "companies": [
            {
                "id": f"c{n}",
                "name": random_name(),
                "industry": pick(None, "retail", "Retail", "media"),
            }
            for n in range(30)
        ],
        "app_users": [
            {"id": f"u{n}", "name": random_name(), "last_name": random_name()}
            | {"email": pick(None, " Ünï@Example.TEST", "a@example.test")}
            for n in range(40)
        ],
        "customers": [
            {
                "id": customer_id,
                "category": pick(None, -7, 0, 19, 41, rng.randrange(120)),
            }
            for customer_id in ["ABC", *(f"a{n}" for n in range(45))]
        ],
        "categories": [
            {"id": n, "name": random_name(), "parent_id": parent_id}
            for n, parent_id in parents.items()
        ],
        "invoices": [
            {
                "id": f"i{n}",
                "user_id": random_fk("u", 40),
                "amount": random_amount(),
                "created_at": random_timestamp(),
            }
            | {
                "status": pick(
                    "pending", "pending", "paid", "cancelled", "Pending", "draft", None
                )
            }
            for n in range(200)
        ],
        "payments": payments,
        "seller_sales": [
            {"seller": n, "sales": pick(0, random_amount())} for n in range(300)
        ],
        "partner_transactions": [
            {name: row[name] for name in SCHEMAS["partner_transactions"].names}
            | {"type": pick("credito", "debito", "credit", "crédito", None)}
            | {"status": pick("activa", "active", None)}
            for row in (make_transaction(n, random_fk("a", 70)) for n in range(150))
        ]
        * 2,
        "disputes": [
            {
                "id": f"d{n}",
                "transaction_id": random_fk("t", 40),
                "reason": pick("unauthorised", None),
            }
            for n in range(50)
        ],
    }
