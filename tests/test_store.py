"""Stored tables must stay plain Parquet, recover from crashes and preserve other writers' files."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, collect_set, raise_error, when

from tallyfold.operators import clustering
from tallyfold.sources.folders import Folder
from tallyfold.sources.shards import OrderedTable, ShardedTable
from tallyfold.sources.store import StoredTable, list_obsolete_folders
from tests.support import (
    SimulatedCrash,
    to_multiset,
    list_data_files,
    make_df,
    corrupt_files,
)

KEY_VALUE_SCHEMA = "key string, value int"


def read_with_plain_reader(table):
    """Read the table's rows directly with PyArrow, as an external Parquet reader would."""
    return to_multiset(pq.read_table(table.folder, columns=["key", "value"]))


def create_key_value_df(spark, num_keys, hot=0):
    rows = [(f"k{n}", n) for n in range(num_keys)] + [
        ("it's hot", n) for n in range(hot)
    ]
    return make_df(spark, KEY_VALUE_SCHEMA, [*rows, (None, -1)])


def test_replace_and_append(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "with space"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]), gone=True)
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("new", 2)]), first=1)
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("added", 5)]), second=2)
    assert (
        to_multiset(table.read())
        == read_with_plain_reader(table)
        == to_multiset([("new", 2), ("added", 5)])
    )
    assert StoredTable(spark, table.folder).note == {"first": 1, "second": 2}
    assert list_obsolete_folders(spark, table.folder) == []


def test_replace_archives_output_of_previous_run(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("not the table's")
    for key in ("old", "new"):
        table = StoredTable(spark, str(tmp_path))
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(key, 1)]))
    assert read_with_plain_reader(table) == to_multiset([("new", 1)])
    [obsolete_folder] = list_obsolete_folders(spark, table.folder)
    assert to_multiset(pq.read_table(f"{obsolete_folder}/old")) == to_multiset(
        [("old", 1)]
    )
    assert (tmp_path / "_notes.txt").exists()


def test_table_detects_and_archives_writes_from_another_instance(spark, tmp_path):
    first, second = (
        StoredTable(spark, str(tmp_path), partition_by=["key"]) for _ in range(2)
    )
    for value, table in enumerate([first, second, first]):
        assert table.note.get("value", -1) == value - 1
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", value)]), value=value)
    archived_paths = [
        f"{folder}/old/key=a" for folder in list_obsolete_folders(spark, first.folder)
    ]
    assert to_multiset(spark.read.parquet(*archived_paths)) == to_multiset([(0,), (1,)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    failing_expr = when(col("id") < 99, col("id")).otherwise(raise_error("stopped"))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(spark.range(100).select(failing_expr.alias("id")))
    assert to_multiset(table.read()) == to_multiset([(0,), (1,)])

    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(2, 3))
    assert to_multiset(table.read()) == to_multiset([(0,), (1,), (2,)])
    # The failed write's output and the first write's metadata are retained.
    assert len(list_obsolete_folders(spark, table.folder)) == 2


def test_partition_overwrite_recovers_to_old_or_new_state_after_crash(
    spark, tmp_path, monkeypatch
):
    old_rows = [("a", 1), ("b", 2), ("c", 3)]
    new_rows = [("a", 4), ("c", 5)]
    expected_by_state = {
        "old": to_multiset(old_rows),
        "new": to_multiset([*new_rows, ("c", 3)]),
    }
    original_move, recovered_states = Folder.move, []
    for crash_index in count():
        folder, move_counter = str(tmp_path / str(crash_index)), count()
        table = StoredTable(spark, folder, partition_by=["key"])
        table.replace(
            make_df(spark, KEY_VALUE_SCHEMA, old_rows).coalesce(1), state="old"
        )

        def move_or_crash(*args):
            if next(move_counter) == crash_index:
                raise SimulatedCrash
            original_move(*args)

        with monkeypatch.context() as patched:
            patched.setattr(Folder, "move", move_or_crash)
            try:
                table.overwrite_partitions(
                    make_df(spark, KEY_VALUE_SCHEMA, new_rows), ["a", "b"], state="new"
                )
                break
            except SimulatedCrash:
                pass
        reopened_table = StoredTable(spark, folder)
        recovered_states.append(reopened_table.note["state"])
        assert (
            read_with_plain_reader(reopened_table)
            == expected_by_state[recovered_states[-1]]
        )
    assert read_with_plain_reader(table) == expected_by_state["new"]
    assert (
        recovered_states == sorted(recovered_states, reverse=True)
        and set(recovered_states) == expected_by_state.keys()
    )


def test_upserts_replace_and_remove_keys(spark, tmp_path):
    table = ShardedTable(
        spark, str(tmp_path / "new"), create_key_value_df(spark, 0).schema, "key"
    )
    assert table.read().isEmpty()
    steps = [
        ([("a", 1), ("a", 2), (None, 3), ("b", 0)], [("a", 1), ("a", 2), (None, 3)]),
        ([("a", 4), ("b", 5)], [("a", 4), ("b", 5), (None, 3)]),
        ([(None, None), ("c", 6)], [("a", 4), ("b", 5), ("c", 6)]),
        ([("a", 0), (None, 7)], [("b", 5), ("c", 6), (None, 7)]),
        ([], [("b", 5), ("c", 6), (None, 7)]),
    ]
    for updates, expected in steps:
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, updates), ["key"], keep=col("value") > 0
        )
        assert (
            to_multiset(table.read())
            == read_with_plain_reader(table)
            == to_multiset(expected)
        )


@pytest.mark.parametrize("kind", [ShardedTable, OrderedTable])
def test_lookups_and_upserts_access_only_matching_shard(spark, tmp_path, kind):
    df = create_key_value_df(spark, 100)
    updates_df = make_df(spark, KEY_VALUE_SCHEMA, [("k7", 70)])
    kind(spark, str(tmp_path), df.schema, "key").replace(df)
    files = list_data_files(tmp_path)
    other_shard_files = [
        f for f in files if "k7" not in pq.ParquetFile(f).read()["key"].to_pylist()
    ]
    assert len(other_shard_files) == 7
    corrupt_files(other_shard_files)
    table = kind(spark.newSession(), str(tmp_path), df.schema, "key")
    assert to_multiset(table.read_key("k7")) == to_multiset([("k7", 7)])
    table.upsert(updates_df, ["key"])
    assert to_multiset(table.read_keys(updates_df)) == to_multiset(updates_df)
    assert set(other_shard_files) == set(files) & set(list_data_files(tmp_path))


def test_compaction_scales_shard_count_to_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clustering, "ROWS_PER_FILE", 20)
    table = ShardedTable(
        spark, str(tmp_path), create_key_value_df(spark, 0).schema, "key"
    )
    table.append(create_key_value_df(spark, 50), kept=True)
    table.append(create_key_value_df(spark, 200))
    rows_before = to_multiset(table.read())
    assert len({file.parent for file in list_data_files(tmp_path)}) == 8
    table.compact()
    assert to_multiset(table.read()) == rows_before
    assert len(list_data_files(tmp_path)) == 16 and table.note["kept"]


def test_hot_key_gets_dedicated_range_shard(spark, tmp_path):
    df = create_key_value_df(spark, 200, hot=100)
    OrderedTable(spark, str(tmp_path), df.schema, "key", ["value"]).replace(df)
    shard_keys_df = (
        spark.read.parquet(str(tmp_path)).groupBy("shard").agg(collect_set("key"))
    )
    assert ["it's hot"] in [keys for _, keys in shard_keys_df.collect()]
