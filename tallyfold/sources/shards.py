"""Tables partitioned by key, so Spark reads and rewrites only the partitions for the given keys.

The partition column ``shard`` is derived from the key. A full write produces about one shard per
file and records the layout in the table metadata. Within a shard, rows are sorted and stored in
small row groups with a Bloom filter on the key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    from_json,
    get,
    isnotnull,
    lit,
    lpad,
    pmod,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyfold.functions.basics import ColumnOrName, ascending, null_safe_isin
from tallyfold.operators.clustering import estimate_file_count, range_partition
from tallyfold.operators.joins import equi_join
from tallyfold.sources.schemas import TEXT
from tallyfold.sources.scratch import materialize
from tallyfold.sources.store import COMPRESSION_OPTIONS, StoredTable

SHARD = "shard"
MAX_SHARDS = 16_384
ROWS_PER_GROUP = 50_000
# Maximum number of lookup keys to push down to the scan for row group skipping.
MAX_NAMED_KEYS = 10_000
_LAYOUT = "layout"
_SAMPLED_KEYS_PER_SHARD = 50


class ShardedTable(StoredTable):
    """A table hash-partitioned into shards by ``key``.

    If a key can have many rows, ``then_by`` sorts them and lets a hot key span several files.
    The ``also_found_by`` columns also get Bloom filters, for use by ``read_narrowed``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        then_by: Sequence[ColumnOrName] = (),
        also_found_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder, schema, partition_by=[SHARD])
        self.key = key
        self._then_by = then_by
        self._also_found_by = also_found_by

    def read(self) -> DataFrame:
        return self._scan().drop(SHARD)

    def read_in_small_tasks(self) -> DataFrame:
        return self._in_small_tasks(self._scan()).drop(SHARD)

    def read_key(self, value: str | int | None) -> DataFrame:
        """Return the rows for a single key."""
        key = lit(value).cast(self.schema[self.key].dataType).alias(self.key)
        shard_df = self.read_shards(self.spark.range(1, numPartitions=1).select(key))
        return shard_df.filter(null_safe_isin(self.key, [value]))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in ``keys``. Null keys never match.

        When Spark broadcasts the keys, the join triggers dynamic partition pruning. A key set too
        large to broadcast would touch every shard anyway.
        """
        distinct_keys = keys.select(self.key).filter(isnotnull(self.key)).distinct()
        lookup_df = materialize(
            distinct_keys.withColumn(SHARD, self._shard(self._layout()))
        )
        scan_df = _push_down_filter(self._scan(), lookup_df, self.key)
        # Dynamic partition pruning requires a filter on the lookup side, even an always-true one.
        matched_df = scan_df.join(
            lookup_df.filter(col(SHARD) > ""), [SHARD, self.key], "left_semi"
        )
        return matched_df.select(*self.schema.names)

    def read_narrowed(self, wanted: DataFrame, column: str) -> DataFrame:
        """Return a superset of the rows whose ``column`` occurs in ``wanted``, to prefilter a join.

        Matches can be in any shard, but row groups without any are skipped. Nulls never match.
        """
        return _push_down_filter(self.read(), wanted.filter(isnotnull(column)), column)

    def read_shards(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the shards that ``keys`` map to, including the shard of a null key."""
        return self._read_named(self._shards_of(keys))

    def append(self, df: DataFrame, **metadata: Any) -> None:
        if self._contents():
            super().append(df, **metadata)
        else:
            self._lay_out_anew(df, metadata)

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        **metadata: Any,
    ) -> None:
        """Apply ``transform`` to the shards that ``keys`` map to and overwrite them."""
        affected_shards = self._shards_of(keys)
        df = transform(self._read_named(affected_shards))
        if {f"{SHARD}={shard}" for shard in affected_shards}.issuperset(
            self._contents()
        ):
            self._lay_out_anew(df, metadata)
        else:
            self.overwrite_partitions(df, affected_shards, **metadata)

    def upsert(
        self,
        df: DataFrame,
        merge_keys: Sequence[str],
        keep: Column | None = None,
        **metadata: Any,
    ) -> None:
        """Upsert ``df`` on ``merge_keys``, which must include the shard key.

        Rows that do not satisfy ``keep`` act as deletes. ``df`` is evaluated several times.
        """
        upserts_df = (df if keep is None else df.filter(keep)).select(
            *self.schema.names
        )

        def merge(stored: DataFrame) -> DataFrame:
            unchanged_df = equi_join(
                stored,
                df.select(*merge_keys),
                merge_keys,
                "left_anti",
                match_nulls=True,
            )
            return unchanged_df.unionByName(upserts_df)

        if self._contents():
            self.rewrite(df, merge, **metadata)
        else:
            self._lay_out_anew(upserts_df, metadata)

    def disorder(self) -> float:
        """Return the factor by which files are too many or shards too few. Up to 1 is healthy."""
        df, shards = self.read(), self._layout()["shards"]
        target_files = estimate_file_count(df.count())
        undersharding_ratio = min(target_files, MAX_SHARDS) / shards
        return max(len(df.inputFiles()) / (target_files + shards), undersharding_ratio)

    def compact(self) -> None:
        """Rewrite the table with shard and file counts suited to its current size."""
        self._lay_out_anew(self.read(), {})

    def _lay_out_anew(self, df: DataFrame, metadata: dict[str, Any]) -> None:
        self.replace(df, **self.note | metadata | {_LAYOUT: None})

    def _layout(self) -> dict[str, Any]:
        return self.note.get(_LAYOUT) or self._choose_layout(self.read(), 0)

    def _choose_layout(self, df: DataFrame, count: int) -> dict[str, Any]:
        return {
            "shards": min(
                MAX_SHARDS, 1 << (estimate_file_count(count) - 1).bit_length()
            )
        }

    def _shard_number(self, layout: dict[str, Any]) -> Column:
        return pmod(F.hash(self.key), lit(layout["shards"]))

    def _shard(self, layout: dict[str, Any]) -> Column:
        return lpad(self._shard_number(layout).cast(TEXT), len(str(MAX_SHARDS)), "0")

    def _order(self) -> list[ColumnOrName]:
        return [SHARD, self.key, *self._then_by]

    def _sample_keys(self, df: DataFrame, count: int, shards: int) -> list:
        """Collect a bounded sample of keys. It affects only shard balance, never results."""
        fraction = min(1.0, shards * _SAMPLED_KEYS_PER_SHARD / max(count, 1))
        return [
            key for (key,) in df.select(self.key).sample(fraction, seed=0).collect()
        ]

    def _scan(self) -> DataFrame:
        return self._load(StructType([*self.schema, StructField(SHARD, TEXT)]))

    def _shards_of(self, keys: DataFrame) -> list[str]:
        return keys.agg(collect_set(self._shard(self._layout()))).first()[0]

    def _read_named(self, shards: list[str]) -> DataFrame:
        return self._scan().filter(null_safe_isin(SHARD, shards)).drop(SHARD)

    def _save(self, df: DataFrame, path: str, metadata: dict[str, Any]) -> None:
        count = df.count()
        layout = metadata[_LAYOUT] = metadata.get(_LAYOUT) or self._choose_layout(
            df, count
        )
        partitioned_df = self._arrange(df, layout, estimate_file_count(count)).select(
            *self.schema.names, SHARD
        )
        parquet_options = {"parquet.block.row.count.limit": ROWS_PER_GROUP}
        for column in (self.key, *self._also_found_by):
            parquet_options |= {
                f"parquet.bloom.filter.enabled#{column}": True,
                f"parquet.bloom.filter.expected.ndv#{column}": min(
                    count + 1, ROWS_PER_GROUP
                ),
                # Each row group is probed for every pushed-down key, so false positives add up.
                f"parquet.bloom.filter.fpp#{column}": 0.1 / MAX_NAMED_KEYS,
            }
        writer = partitioned_df.sortWithinPartitions(*self._order()).write.partitionBy(
            SHARD
        )
        self._emit(
            writer.options(**parquet_options, **COMPRESSION_OPTIONS), path, layout
        )

    def _arrange(self, df: DataFrame, layout: dict[str, Any], files: int) -> DataFrame:
        """Add the shard column to ``df`` and repartition it for writing."""
        sharded_df = df.withColumn(SHARD, self._shard(layout))
        if self._then_by:
            return range_partition(sharded_df, *self._order(), files=files)
        return sharded_df.repartitionById(layout["shards"], self._shard_number(layout))

    def _emit(self, writer: DataFrameWriter, path: str, layout: dict[str, Any]) -> None:
        writer.parquet(path)


class OrderedTable(ShardedTable):
    """A table range-partitioned by a string or integer ``key``, with nulls last.

    After a full write, file listing order matches row order. A hot key gets its own shard.
    """

    def _choose_layout(self, df: DataFrame, count: int) -> dict[str, Any]:
        shards = super()._choose_layout(df, count)["shards"]
        keys = sorted(
            key for key in self._sample_keys(df, count, shards) if key is not None
        )
        bounds = [
            keys[len(keys) * shard // shards] for shard in range(1, shards) if keys
        ]
        return {"shards": shards, "bounds": bounds}

    def _shard_number(self, layout: dict[str, Any]) -> Column:
        key = col(self.key)
        last_shard = len(layout["bounds"])
        bounds_type = ArrayType(self.schema[self.key].dataType)
        bounds = from_json(lit(json.dumps(layout["bounds"])), bounds_type)
        steps = array(
            *(lit(1 << power) for power in range(last_shard.bit_length(), -1, -1))
        )

        def bisect_step(index: Column, step: Column) -> Column:
            return when(get(bounds, index + step - 1) < key, index + step).otherwise(
                index
            )

        def resolve_shard(index: Column) -> Column:
            return when(get(bounds, index) == key, index + 1).otherwise(index)

        return when(key.isNull(), last_shard).otherwise(
            aggregate(steps, lit(0), bisect_step, resolve_shard)
        )

    def _order(self) -> list[ColumnOrName]:
        return [SHARD, ascending(self.key), *self._then_by]


def _push_down_filter(stored: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Filter ``stored`` to the ``column`` values in ``wanted``, if few enough to push down."""
    values = [
        value for (value,) in wanted.select(column).limit(MAX_NAMED_KEYS + 1).collect()
    ]
    return (
        stored.filter(null_safe_isin(column, values))
        if len(values) <= MAX_NAMED_KEYS
        else stored
    )
