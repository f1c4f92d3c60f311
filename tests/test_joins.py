"""Test salted joins, top-N ranking and time-range self-joins against naive equivalents."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyfold.operators.joins import equi_join, full_outer_lookup_join, lookup_join
from tallyfold.operators.pairs import find_pairs_within_gap
from tallyfold.operators.ranking import filter_top_ranks
from tests.support import to_multiset, make_df, get_physical_plan, settings

FACT_ROW_COUNT = 60_000


@pytest.fixture
def facts(spark):
    """Build a skewed fact table where half of the rows have key 7 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 7).when(row_id % 3 > 0, row_id % 500)
    return spark.range(0, FACT_ROW_COUNT, 1, 16).select(
        key.alias("key"), (row_id % 11).alias("value")
    )


@pytest.fixture
def dimension(spark):
    return make_df(
        spark,
        "key int, label string",
        [(k, f"k{k}") for k in [None, *range(5, 600, 2)]],
    )


def get_max_partition_row_count(df):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(
    facts, dimension, no_broadcast, how, match_nulls
):
    salted_df = lookup_join(facts, dimension, "key", how, match_nulls=match_nulls)
    assert "_salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(
        equi_join(facts, dimension, ["key"], how, match_nulls=match_nulls)
    )


def test_salting_reduces_partition_skew(facts, dimension, no_broadcast):
    assert (
        get_max_partition_row_count(facts.join(dimension, "key", "left"))
        >= FACT_ROW_COUNT / 2
    )
    assert (
        get_max_partition_row_count(lookup_join(facts, dimension, "key", "left"))
        < FACT_ROW_COUNT / 3
    )


def test_small_dimension_is_broadcast_without_salting(facts, dimension):
    plan = get_physical_plan(lookup_join(facts, dimension, "key"))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_full_outer_lookup_matches_full_outer_join(facts, dimension, no_broadcast):
    assert to_multiset(full_outer_lookup_join(facts, dimension, "key")) == to_multiset(
        facts.join(dimension, "key", "full")
    )


def test_lookup_rejects_join_types_that_would_duplicate_dimension_rows(
    facts, dimension
):
    with pytest.raises(ValueError, match="right"):
        lookup_join(facts, dimension, "key", "right")


def test_top_ranks_keep_ties_and_sort_nulls_first(spark):
    rows = [("a", 9), ("a", 9), ("a", None), ("a", None), ("a", 8)]
    rows += [(None, 1), (None, 2), (None, 3)]
    top_df = filter_top_ranks(
        make_df(spark, "team string, value int", rows), "value", 2, ["team"]
    )
    assert to_multiset(top_df) == to_multiset([*rows[:4], (None, 2), (None, 3)])
    assert "Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("block_rows", [1000, 20], ids=["plain", "in-blocks"])
@pytest.mark.parametrize("hours", [0, 5])
def test_pairs_within_gap_match_brute_force(spark, hours, block_rows):
    rng = random.Random(2)
    gap = timedelta(hours=hours)
    timestamps = [
        None,
        *(datetime(1970, 1, 1) + timedelta(hours=hour) for hour in range(-12, 12)),
    ]
    events = [
        (rng.choice(timestamps), n, rng.choice(["a", "a", "b", None]))
        for n in range(400)
    ]
    non_null_events = sorted(event for event in events if None not in event)
    expected = [
        (earlier_id, later_id)
        for (start, earlier_id, key), (end, later_id, other_key) in combinations(
            non_null_events, 2
        )
        if key == other_key and end - start <= gap
    ]

    events_df = make_df(spark, "time timestamp_ntz, id int, key string", events)
    pairs_df = find_pairs_within_gap(events_df, ["key"], "time", gap, block_rows)
    assert to_multiset(
        pairs_df.select("earlier.id", col("later.id").alias("later"))
    ) == to_multiset(expected)


def test_hot_key_pairs_are_distributed_across_partitions(spark):
    skewed_df = spark.range(1000).withColumns(
        {"key": col("id") * 0, "time": lit("2026-01-01").cast("timestamp_ntz")}
    )
    pairs_df = find_pairs_within_gap(
        skewed_df, ["key"], "time", timedelta(hours=1), block_rows=100
    )
    assert pairs_df.count() == 1000 * 999 // 2
    assert get_max_partition_row_count(pairs_df) < pairs_df.count() / 3
