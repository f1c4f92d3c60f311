"""Imports and dumps must preserve every value. All malformed lines and values are synthetic."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyfold.jobs.dumps import export_dump, load_dump
from tallyfold.jobs.foreign_ledger import (
    TableMapping,
    convert_table,
    import_ledger,
    quarantine,
)
from tallyfold.plans.rankings import seller_rank_query
from tallyfold.sources.ledger import Ledger, SchemaError
from tests.ledgers import at, make_records, write_ledger
from tests.support import to_multiset, make_df, listed

SALES_MAPPING = TableMapping("foreign", {"seller": "key", "sales": "value"})


def cast_to_money(spark, data_type, values):
    source_df = make_df(spark, f"key int, value {data_type}", enumerate(values))
    converted_df = convert_table(source_df, "seller_sales", SALES_MAPPING).select(
        "converted.sales"
    )
    return [value for (value,) in listed(converted_df)]


def parse_if_representable(text):
    number = Decimal(text)
    is_representable = (
        number.is_finite() and abs(number) < 10**16 and number == round(number, 2)
    )
    return number if is_representable else None


@pytest.mark.parametrize(
    ("data_type", "kind"), [("double", np.float64), ("float", np.float32)]
)
def test_floats_convert_using_shortest_decimal_representation(spark, data_type, kind):
    rng = random.Random(1)
    texts = [
        f"{rng.randrange(10 ** rng.randrange(19))}e{-rng.randrange(4)}"
        for _ in range(3000)
    ]
    texts += [
        "nan",
        "-inf",
        "-0.0",
        "1e-30",
        "0.01",
        "-1.005",
        "9999999999999998",
        "1e16",
        "2e23",
    ]
    values = [kind(text) for text in texts]
    expected = [
        parse_if_representable(np.format_float_positional(value)) for value in values
    ]
    assert cast_to_money(spark, data_type, map(float, values)) == expected


def test_exact_numerics_and_strings_convert_only_when_lossless(spark):
    texts = [
        "1.2300",
        "-0.001",
        "9999999999999999.99",
        "9999999999999999.991",
        "1" + "0" * 16,
    ]
    assert cast_to_money(spark, "decimal(38,20)", map(Decimal, texts)) == list(
        map(parse_if_representable, texts)
    )
    assert cast_to_money(spark, "string", [*texts, " 1", "1e2"]) == [
        *map(parse_if_representable, texts),
        None,
        None,
    ]
    high_precision = Decimal("0.1" + "0" * 36 + "1")
    assert cast_to_money(spark, "decimal(38,38)", [Decimal("0.5"), high_precision]) == [
        Decimal("0.5"),
        None,
    ]
    assert cast_to_money(spark, "decimal(38,0)", [Decimal(7), Decimal(10**37)]) == [
        7,
        None,
    ]
    assert cast_to_money(spark, "bigint", [10**16 - 1, -(10**16), None]) == [
        10**16 - 1,
        None,
        None,
    ]


def test_timestamps_convert_to_utc(spark):
    source_df = spark.range(1).withColumn(
        "at", lit("2026-03-08 02:30:00.5Z").cast("timestamp")
    )
    mapping = TableMapping("foreign", {"id": "id", "created_at": "at"}, {"name": " x "})
    converted_df = convert_table(source_df, "companies", mapping).select("converted.*")
    assert listed(converted_df) == [("0", " x ", None, at("2026-03-08T02:30:00.5"))]


def test_import_quarantines_invalid_rows_or_raises_in_strict_mode(spark, tmp_path):
    source_df = make_df(
        spark, "key int, value double", [(1, 2.5), (2, 0.125), (None, 1.0)]
    )
    source_tables = {"foreign": source_df}
    ledger_dir = tmp_path / "ledger"
    with pytest.raises(SchemaError, match="seller_sales.s(ales|eller) does not fit"):
        import_ledger(
            source_tables, {"seller_sales": SALES_MAPPING}, str(ledger_dir), strict=True
        )
    assert not ledger_dir.exists()

    import_ledger(source_tables, {"seller_sales": SALES_MAPPING}, str(ledger_dir))
    assert listed(seller_rank_query(spark, str(ledger_dir))) == [(1, Decimal("2.5"), 1)]
    quarantined_df = quarantine(spark, str(ledger_dir), "seller_sales").read()
    errors_df = quarantined_df.select("original.*", "column_at_fault")
    assert to_multiset(errors_df) == to_multiset(
        [(2, 0.125, "sales"), (None, 1.0, "seller")]
    )


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ({"total": "key"}, "payments.total is not a column"),
        ({"id": "lost"}, "foreign.lost is missing"),
        ({"created_at": "key"}, "payments.created_at cannot be made from int"),
    ],
)
def test_invalid_mapping_raises_schema_error(spark, columns, problem):
    with pytest.raises(SchemaError, match=problem):
        convert_table(
            make_df(spark, "key int", []), "payments", TableMapping("foreign", columns)
        )


def test_export_dump_writes_standard_format(spark, tmp_path):
    rows = make_records(
        "id invoice_id amount created_at", ("\\N\t", None, "-0.5", "2026-03-08T02:30")
    )
    payments_df = Ledger(spark, write_ledger(tmp_path, payments=rows)).payments
    export_dump(payments_df, "payments", str(tmp_path / "dump"))
    dump_bytes = b"".join(
        file.read_bytes() for file in (tmp_path / "dump").glob("part-*")
    )
    assert dump_bytes == b"\\\\N\\t\t\\N\t-0.50\t2026-03-08 02:30:00.000000\n"


def test_dump_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(2)
    tokens = [*"\\\\\\tnrN\t\n\r\b\0 \"'é𐌰\u2028\x85", "\\N"]
    names = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(2000)]
    timestamps = [
        at("0001-01-01"),
        at("9999-12-31T23:59:59.999999"),
        at("2026-01-01T00:00:00.01"),
        None,
    ]
    rows = [
        {"id": "c", "name": name, "created_at": rng.choice(timestamps)}
        for name in [*names, None]
    ]
    companies_df = Ledger(spark, write_ledger(tmp_path, companies=rows)).companies
    export_dump(companies_df, "companies", str(tmp_path / "dump"))
    loaded = load_dump(
        spark, str(tmp_path / "dump"), "companies", str(tmp_path / "loaded")
    )
    assert to_multiset(loaded.rows.drop("line_bytes")) == to_multiset(companies_df)
    assert loaded.quarantine.isEmpty()


def test_load_dump_quarantines_malformed_lines(spark, tmp_path):
    valid_line = "p\\f\t\t7\t2026-03-01 09:05:00"
    errors_by_line = {
        "": "wrong number of fields",
        "p\ti\t1\t\\N\textra": "wrong number of fields",
        "p\\x\ti\t1\t\\N": "bad value for id",
        "p\ti\t1.005\t\\N": "bad value for amount",
        f"p\ti\t{10**16}\t\\N": "bad value for amount",
        "p\ti\t\t\\N": "bad value for amount",
        "p\ti\t1\t2026-02-30 00:00:00": "bad value for created_at",
        "p\ti\t1\t2026-03-01 00:00:00.1234567": "bad value for created_at",
    }
    (tmp_path / "dump.txt").write_text(
        "".join(f"{line}\n" for line in [valid_line, *errors_by_line])
    )
    loaded = load_dump(
        spark, str(tmp_path / "dump.txt"), "payments", str(tmp_path / "loaded")
    )
    assert listed(loaded.rows) == [
        ("p\f", "", 7, at("2026-03-01T09:05"), len(valid_line))
    ]
    assert to_multiset(loaded.quarantine) == to_multiset(
        (line, "dump.txt", reason) for line, reason in errors_by_line.items()
    )
