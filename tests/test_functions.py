"""Test scalar expressions on edge cases that naive Spark implementations get wrong."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tallyfold.functions import dates, money, text
from tests.ledgers import at
from tests.support import make_df, listed, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_expression_results(spark, schema, expression, cases):
    """Check ``expression`` against each case, given as input values followed by the expected value."""
    result_df = make_df(spark, schema, [case[:-1] for case in cases]).select(expression)
    assert [value for (value,) in listed(result_df)] == [case[-1] for case in cases]


def to_decimal_cases(*cases):
    return [[Decimal(v) if isinstance(v, str) else v for v in case] for case in cases]


def test_signed_amount_negates_non_credit_types(spark):
    cases = [("credit", 5, 5), ("debit", 5, -5), ("Credit", 5, -5), (None, 5, -5)]
    assert_expression_results(
        spark, "type string, amount int", money.signed_amount(), cases
    )


def test_percent_change_is_rounded_only_once(spark, any_mode):
    cases = to_decimal_cases(
        ("200", "380", "-47.37"),
        ("200.01", "200", "0.01"),
        ("199.99", "200", "-0.01"),
        ("2000099999.99", "2000000000", "0.00"),
        ("-50", "-100", "-50.00"),
        ("9" * 22, "1", "9" * 21 + "800"),
        ("5", "0", None),
        (None, "5", None),
    )
    assert_expression_results(
        spark, "a decimal(28,2), b decimal(28,2)", money.percent_change("a", "b"), cases
    )


def test_amount_per_unit(spark, any_mode):
    cases = to_decimal_cases(
        ("10", 3, "3.333333"),
        ("0.01", -20000, "-0.000001"),
        ("1000", 2_000_000_001, "0"),
        ("9999999999999999.99", 1, "9999999999999999.99"),
        ("1", 0, None),
        ("1", None, None),
    )
    assert_expression_results(
        spark, "a decimal(18,2), b int", money.amount_per_unit("a", "b"), cases
    )


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_time = at("2026-03-08T02:30:00.000001")
    parts_df = make_df(spark, "time timestamp_ntz", [(dst_gap_time,)]).select(
        *(
            dates.truncate_timestamp("time", unit).alias(unit)
            for unit in ("hour", "day", "month", "year")
        ),
        dates.extract_date_part("time", "day_of_week"),
        dates.microseconds_between(dates.timestamp_or_now(dates.EPOCH), "time"),
    )
    period_starts = map(
        at, ["2026-03-08T02:00", "2026-03-08", "2026-03-01", "2026-01-01"]
    )
    assert listed(parts_df) == [
        (*period_starts, 0, (dst_gap_time - dates.EPOCH) // dates.MICROSECOND)
    ]


def test_subtract_interval_clamps_to_month_end(spark):
    start = dates.subtract_interval(at("2024-03-31T10:00"), months=1)
    assert listed(spark.range(1).select(start)) == [(at("2024-02-29T10:00"),)]


def test_subtract_interval_defaults_to_current_time(spark):
    [(start,)] = listed(spark.range(1).select(dates.subtract_interval(None, days=30)))
    assert abs(datetime.now() - timedelta(days=30) - start) < timedelta(days=1)


def test_timezone_aware_timestamp_is_rejected(spark):
    with pytest.raises(ValueError, match="zone"):
        dates.timestamp_or_now(datetime(2026, 1, 1, tzinfo=UTC))


def test_period_index_is_negative_before_origin(spark):
    timestamps = [
        "1969-12-30T23:59",
        "1969-12-31",
        "1969-12-31T23:59:59.999999",
        "1970-01-01",
    ]
    cases = list(zip(map(at, timestamps), [-2, -1, -1, 0]))
    assert_expression_results(
        spark, "time timestamp_ntz", dates.period_index("time", timedelta(1)), cases
    )


def test_case_conversion_follows_unicode_rules(spark):
    words = ["straße", "İstanbul", "ΟΔΟΣ", "ǆ", "ıi", "𐐨"]
    assert_expression_results(
        spark, "word string", text.upper("word"), [(w, w.upper()) for w in words]
    )
    assert_expression_results(
        spark, "word string", text.lower("word"), [(w, w.lower()) for w in words]
    )


def test_concat_non_null_skips_nulls(spark):
    concat_expr = text.concat_non_null("a", lit(" "), "b")
    assert_expression_results(
        spark,
        "a string, b string",
        concat_expr,
        [("Ana", None, "Ana "), (None, None, " ")],
    )


def test_to_integer(spark, any_mode):
    valid = [
        ("7", 7),
        ("\t+007\r\n\x0b\x0c", 7),
        ("0" * 50 + "1", 1),
        ("-2147483648", -(2**31)),
    ]
    invalid = [None, "", "-", "- 1", "1.0", "1e3", "1,000", "2147483648"]
    invalid += ["４", "\xa01", "\x001", "1\x85"]
    cases = valid + [(code, None) for code in invalid]
    assert_expression_results(spark, "code string", text.to_integer("code"), cases)


def test_strict_to_integer_fails_on_malformed_text_only(spark, any_mode):
    strict_expr = text.to_integer("code", strict=True)
    assert_expression_results(
        spark, "code string", strict_expr, [(" 1", 1), (None, None)]
    )
    with pytest.raises(PySparkException, match="not a 32-bit integer: '1.5'"):
        make_df(spark, "code string", [("1.5",)]).select(strict_expr).collect()
