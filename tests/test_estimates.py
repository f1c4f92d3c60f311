"""Test that estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor, lit, when

from tallyfold.operators import sketches
from tallyfold.plans import estimates
from tests.support import expected, listed


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate, sorted_values, probability, error=0.002):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank, "the estimate is not one of the values"
    assert lower_rank <= (probability + error) * len(sorted_values) + 1
    assert upper_rank >= (probability - error) * len(sorted_values) - 1


def assert_frequent_values(estimated_counts, exact_counts, min_support, error):
    total_rows = sum(exact_counts.values())
    assert estimated_counts.keys() >= {
        value
        for value, count in exact_counts.items()
        if count > min_support * total_rows
    }
    for value, estimate in estimated_counts.items():
        assert exact_counts[value] >= (min_support - error) * total_rows
        assert 0 <= estimate - exact_counts[value] <= error * total_rows


def test_spend_percentile_bounds(spark, data_dir):
    sorted_totals = expected(data_dir, "ordered_customer_totals")["total"].to_pylist()
    bounds = sorted(
        listed(estimates.approx_spend_percentile_bounds_query(spark, data_dir))
    )
    assert [percentile for percentile, _ in bounds] == list(
        range(1, 100) if sorted_totals else []
    )
    assert bounds == sorted(bounds, key=lambda row: row[1])
    for percentile, bound in bounds:
        assert_is_quantile(bound, sorted_totals, percentile / 100)


def test_monthly_amount_quantiles(spark, data_dir):
    groups = sorted(listed(expected(data_dir, "ordered_monthly_amounts")))
    result = sorted(
        listed(estimates.approx_monthly_amount_quantiles_query(spark, data_dir))
    )
    for (month, txn_type, sorted_amounts), row in zip(groups, result, strict=True):
        assert row[:3] == (month, txn_type, len(sorted_amounts))
        assert row[3] <= row[4] <= row[5]
        for estimate, probability in zip(row[3:], (0.5, 0.9, 0.99)):
            assert_is_quantile(estimate, sorted_amounts, probability)


def test_trailing_active_accounts(spark, data_dir):
    accounts_by_day = dict(listed(expected(data_dir, "accounts_used_per_day")))
    result = listed(estimates.approx_trailing_active_accounts_query(spark, data_dir))
    assert sorted(day for day, _, _ in result) == sorted(accounts_by_day)
    for day, daily_count, trailing_count in result:
        window_accounts = {
            account
            for lag in range(30)
            for account in accounts_by_day.get(day - timedelta(lag), [])
        }
        assert daily_count == pytest.approx(len(accounts_by_day[day]), rel=0.05, abs=2)
        assert trailing_count == pytest.approx(len(window_accounts), rel=0.05, abs=2)


def test_busiest_accounts(spark, data_dir):
    exact_counts = {
        row[0]: row[1] for row in listed(expected(data_dir, "account_activity_summary"))
    }
    exact_counts.pop(None, None)
    estimated_counts = dict(
        listed(estimates.approx_busiest_accounts_query(spark, data_dir))
    )
    assert_frequent_values(estimated_counts, exact_counts, 0.002, 0.001)


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    id_col = col("id")
    skewed_col = when(id_col % 2 == 0, id_col).otherwise(floor(400_000 / (id_col + 1)))
    df = spark.range(0, 400_000, 1, 16).select(
        skewed_col.cast("decimal(18,2)").alias("value"),
        lit("2026-01-01").cast("date").alias("day"),
    )
    exact_counts = dict(listed(df.groupBy("value").count()))

    frequent_df = sketches.approx_frequent_values(df, "value", share=0.002, error=0.001)
    assert_frequent_values(dict(listed(frequent_df)), exact_counts, 0.002, 0.001)
    [(_, daily_count, _)] = listed(
        sketches.approx_trailing_distinct(df, "value", "day", days=30)
    )
    assert daily_count == pytest.approx(len(exact_counts), rel=0.05)
    sorted_values = sorted(df.toArrow()["value"].to_pylist())
    for index, _, estimate in listed(
        sketches.approx_quantiles(df, "value", [0.6, 0.99], 0.002)
    ):
        assert_is_quantile(estimate, sorted_values, [0.6, 0.99][index])
