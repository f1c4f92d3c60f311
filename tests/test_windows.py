"""Sliced window operators must match native Spark windows and keep every task small."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    lag,
    lit,
    ntile,
    percent_rank,
    row_number,
    spark_partition_id,
    when,
)

from tallyfold.functions.basics import ascending, descending
from tallyfold.operators import slices, windows
from tallyfold.operators.windows import Measure
from tests.support import to_multiset, make_df, get_physical_plan

ROW_COUNT = 600
WINDOW_CASES = [
    pytest.param([], False, id="whole"),
    pytest.param(["team"], False, id="grouped"),
    pytest.param(["team"], True, id="grouped-reversed"),
]
MEASURES = {
    "sum": Measure.sum("value"),
    "min": Measure.min("value"),
    "max": Measure.max("value"),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: most rows share a team, half share a time, and a third are copies of one row."""
    rng = random.Random(1)
    records = [
        (
            rng.choice(["hot", "hot", None, "", f"t{rng.randrange(30)}"]),
            rng.choice([None, 5, rng.randrange(60), rng.randrange(60)]),
            row_id,
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for row_id in range(ROW_COUNT * 2 // 3)
    ]
    records += [("hot", 5, 200_000, 7)] * (ROW_COUNT // 3)
    rng.shuffle(records)
    return make_df(spark, "team string, time int, id int, value int", records)


@pytest.fixture(params=[ROW_COUNT, 12], ids=["few-slices", "many-slices"])
def slice_size(request, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", request.param)


def plain(order_by, partition_by=(), reverse=False):
    direction = descending if reverse else ascending
    return Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))


@pytest.mark.parametrize(("partition_by", "reverse"), WINDOW_CASES)
def test_running_aggregates(rows, slice_size, partition_by, reverse):
    running_window = plain(["time", "id"], partition_by, reverse).rowsBetween(
        Window.unboundedPreceding, 0
    )
    expected_columns = {
        name: measure.aggregate(measure.value).over(running_window)
        for name, measure in MEASURES.items()
    }
    actual_df = windows.with_running_aggregates(
        rows, MEASURES, ["time", "id"], partition_by, reverse
    )
    assert to_multiset(actual_df) == to_multiset(rows.withColumns(expected_columns))


def test_preceding_aggregates_match_aggregated_self_join(rows, slice_size):
    def sort_key(row):
        return float("inf") if row.time is None else row.time

    all_rows, expected_rows = rows.collect(), []
    for row in all_rows:
        preceding_rows = [
            r for r in all_rows if r.team == row.team and sort_key(r) < sort_key(row)
        ]
        values = [r.value for r in preceding_rows if r.value is not None]
        expected_rows.append(
            (*row, *(agg(values) if values else None for agg in (sum, min, max)))
        )
    assert to_multiset(
        windows.with_preceding_aggregates(rows, MEASURES, ["time"], ["team"])
    ) == to_multiset(expected_rows)


@pytest.mark.parametrize(("partition_by", "reverse"), WINDOW_CASES)
def test_row_number(rows, slice_size, partition_by, reverse):
    expected_df = rows.withColumn(
        "n", row_number().over(plain(["time", "id"], partition_by, reverse))
    )
    actual_df = windows.with_row_number(
        rows, "n", ["time", "id"], partition_by, reverse
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize(("partition_by", "reverse"), WINDOW_CASES)
def test_rank(rows, slice_size, partition_by, reverse, dense):
    rank = (dense_rank() if dense else F.rank()).over(
        plain(["time"], partition_by, reverse)
    )
    actual_df = windows.with_rank(rows, "rank", ["time"], partition_by, reverse, dense)
    assert to_multiset(actual_df) == to_multiset(rows.withColumn("rank", rank))


@pytest.mark.parametrize(
    ("tiles", "partition_by"), [(1, []), (7, []), (1000, []), (4, ["team"])]
)
def test_ntile(rows, tiles, partition_by):
    expected_df = rows.withColumn(
        "tile", ntile(tiles).over(plain(["time", "id"], partition_by))
    )
    assert to_multiset(
        windows.with_ntile(rows, "tile", tiles, ["time", "id"], partition_by)
    ) == to_multiset(expected_df)


def test_percentiles(rows, slice_size):
    expected_df = rows.select(
        "*",
        percent_rank().over(plain(["time"])),
        ntile(100).over(plain(["time", "id"])),
    )
    assert to_multiset(windows.with_percentiles(rows, "time", "id")) == to_multiset(
        expected_df
    )


def test_percentiles_of_a_single_row(spark):
    single_row_df = make_df(spark, "id int, value int", [(1, 5)])
    assert to_multiset(
        windows.with_percentiles(single_row_df, "value", "id")
    ) == to_multiset([(1, 5, 0.0, 1)])


@pytest.mark.parametrize("reach", [1, 30])
@pytest.mark.parametrize(("partition_by", "reverse"), WINDOW_CASES)
def test_trailing_window_spans_slice_boundaries(
    rows, slice_size, partition_by, reverse, reach
):
    def build_columns(window):
        return {
            "lag": lag("value", reach, -99).over(window),
            "sum": F.sum("value").over(window.rowsBetween(-reach, 0)),
        }

    expected_df = rows.withColumns(
        build_columns(plain(["time", "id"], partition_by, reverse))
    )
    actual_df = windows.with_trailing_window(
        rows, build_columns, reach, ["time", "id"], partition_by, reverse
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.parametrize("keep_ties_together", [False, True])
def test_hot_key_is_split_across_partitions(spark, keep_ties_together):
    skewed_value = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    range_df = spark.range(0, 40_000, 1, 64)
    skewed_df = range_df.select(lit("hot").alias("team"), skewed_value.alias("n"))
    sliced = slices.cut(skewed_df, ["team", "n"], keep_ties_together=keep_ties_together)
    partition_sizes_df = (
        sliced.distribute(sliced.rows).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 40_000 / 3


def test_running_aggregates_shuffle_input_once(spark):
    df = spark.range(1000).withColumn("team", col("id") % 3)
    plan = get_physical_plan(
        windows.with_running_aggregates(
            df, {"sum": Measure.sum("id")}, ["id"], ["team"]
        )
    )
    streamed_side = plan.split("BroadcastExchange")[0]
    assert streamed_side.count("Exchange") == 1
