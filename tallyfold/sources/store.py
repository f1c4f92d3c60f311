"""Result tables stored as plain Parquet folders, where any reader sees exactly the current rows.

A table can be replaced, appended to or overwritten by partition, as with Spark's save modes. Those
delete the old files before the new ones are in place, so an interruption can lose data. Here Spark
writes to a hidden staging folder, and the finished files are swapped with the old ones. A job
interrupted during the swap completes it the next time it opens the table.

Replaced files are deleted only if the same table instance wrote them. Files from earlier runs are
archived under ``_replaced``, which Parquet readers skip. Only one job may use a table at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfold.operators import clustering
from tallyfold.operators.sizing import compute_split_bytes
from tallyfold.session import rebind_to_session, with_settings
from tallyfold.sources.folders import Folder

# Writer options for large tables: smaller files than Snappy at about the same speed.
COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

_METADATA_FILE = "_note.json"
_PARAMETERS_FILE = "_terms.json"
_STAGING_DIR = "_incoming"
_REPLACED_DIR = "_replaced"
_OUTGOING_MANIFEST = "outgoing.json"


class StoredTable:
    """A folder of Parquet files. With a ``schema``, it can be read before the first write.

    Each write can add entries to the table metadata (``note``), such as the writer's input offset.
    Metadata is committed together with the data, so a restarted job can skip completed work.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._partition_by = partition_by
        self._files = Folder(spark, folder)
        # Files and folders created by this instance, keyed by its latest write ID.
        self._own: dict[str, set[str]] = {}
        self._resume()

    @property
    def note(self) -> dict[str, Any]:
        """The table metadata as of the latest write."""
        return self._latest_write()[1]

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self._files.has(_METADATA_FILE)

    def read(self) -> DataFrame:
        """Read the current table. The DataFrame is valid until any of its files are replaced."""
        return self._load(self.schema)

    def read_in_small_tasks(self) -> DataFrame:
        """Read the table with about one file's worth of rows per task, for aggregations or sorts.

        Spark sizes splits by compressed bytes, so well-compressed files put millions of rows in
        one task.
        """
        return self._in_small_tasks(self.read())

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the whole table with ``df`` and all of its metadata with ``metadata``."""
        self._write(df, self._contents(), metadata)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append ``df`` as new files."""
        self._write(df, [], self.note | metadata)

    def overwrite_partitions(
        self, df: DataFrame, values: Collection, **metadata: Any
    ) -> None:
        """Overwrite the partitions for ``values`` with ``df``, leaving other files untouched.

        Listing partitions explicitly lets one end up empty. Rows for other partitions are appended.
        """
        names = [f"{self._partition_by[0]}={value}" for value in values]
        self.overwrite_files(df, names, **metadata)

    def overwrite_files(self, df: DataFrame, names: list[str], **metadata: Any) -> None:
        """Replace the table's files or folders listed in ``names`` with ``df``."""
        self._write(df, names, self.note | metadata)

    def annotate(self, **metadata: Any) -> None:
        """Update only the metadata, skipping the write if nothing changes."""
        if self.note | metadata != self.note:
            self._write(None, [], self.note | metadata)

    def hold_terms(self, **params: Any) -> None:
        """Record the parameters the data depends on, or raise if they differ from those recorded.

        An incremental job would otherwise mix results computed with different parameters.
        """
        params = json.loads(json.dumps(params, default=str))
        if not self._files.has(_PARAMETERS_FILE):
            self._files.write_json(_PARAMETERS_FILE, params)
        elif (recorded := self._files.read_json(_PARAMETERS_FILE)) != params:
            raise ValueError(
                f"{self.folder} was built with {recorded}; {params} needs a new folder"
            )

    def _latest_write(self) -> tuple[str | None, dict[str, Any]]:
        return self._files.read_json(_METADATA_FILE) if self.exists() else (None, {})

    def _load(self, schema: StructType | None) -> DataFrame:
        if schema is None:
            if not self.exists():
                raise FileNotFoundError(f"{self.folder} holds no finished write")
            return self.spark.read.parquet(self.folder)
        if not self._files.has():
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(self.folder)

    def _in_small_tasks(self, scan_df: DataFrame) -> DataFrame:
        """Return the full-folder scan ``scan_df`` with input splits sized by row count."""
        num_tasks = math.ceil(scan_df.count() / clustering.ROWS_PER_FILE)
        if num_tasks <= 1:
            return scan_df
        # Split size comes from the session that opened the files, not the one running the query.
        split_conf = {
            "spark.sql.files.maxPartitionBytes": str(
                compute_split_bytes(scan_df, num_tasks)
            )
        }
        reader = with_settings(scan_df, split_conf).sparkSession.read.schema(
            scan_df.schema
        )
        return rebind_to_session(self.spark, reader.parquet(self.folder))

    def _save(self, df: DataFrame, path: str, metadata: dict[str, Any]) -> None:
        """Write ``df`` to a new ``path``. Overrides may add entries to ``metadata``."""
        df.write.partitionBy(*self._partition_by).parquet(path)

    def _contents(self) -> list[str]:
        return [name for name in self._files.names() if not name.startswith(("_", "."))]

    def _write(
        self, df: DataFrame | None, to_replace: list[str], metadata: dict[str, Any]
    ) -> None:
        write_id = uuid.uuid4().hex
        owned_names = self._own.get(self._latest_write()[0], set())
        staging_dir = f"{_STAGING_DIR}/{write_id}"
        if df is not None:
            self._save(df, f"{self._files.address()}/{staging_dir}/new", metadata)
            to_replace = [*to_replace, "_SUCCESS"]
        to_replace = sorted({*to_replace, _METADATA_FILE} & set(self._files.names()))
        self._files.write_json(
            f"{staging_dir}/new/{_METADATA_FILE}", [write_id, metadata]
        )
        # Commit point: once the manifest exists, recovery will complete this write.
        self._files.write_json(f"{staging_dir}/{_OUTGOING_MANIFEST}", to_replace)
        created_names = self._exchange(staging_dir, to_replace)

        if owned_names.issuperset(to_replace):
            self._files.remove(f"{staging_dir}/{_OUTGOING_MANIFEST}")
            self._files.remove(staging_dir)
        else:
            self._files.move(staging_dir, f"{_REPLACED_DIR}/{write_id}")
            for name in owned_names.intersection(to_replace):
                self._files.remove(f"{_REPLACED_DIR}/{write_id}/old/{name}")
        self._own = {write_id: owned_names.difference(to_replace).union(created_names)}

    def _resume(self) -> None:
        """Complete an interrupted job's committed write and archive any uncommitted ones."""
        for write_id in self._files.names(_STAGING_DIR):
            staging_dir = f"{_STAGING_DIR}/{write_id}"
            if self._files.has(f"{staging_dir}/{_OUTGOING_MANIFEST}"):
                self._exchange(
                    staging_dir,
                    self._files.read_json(f"{staging_dir}/{_OUTGOING_MANIFEST}"),
                )
            self._files.move(staging_dir, f"{_REPLACED_DIR}/{write_id}")

    def _exchange(self, staging_dir: str, to_replace: list[str]) -> list[str]:
        """Swap the entries in ``to_replace`` for the staged files. This is idempotent."""
        for name in set(to_replace).difference(self._files.names(f"{staging_dir}/old")):
            self._files.move(name, f"{staging_dir}/old/{name}")
        return self._move_in(f"{staging_dir}/new", "")

    def _move_in(self, source: str, target: str) -> list[str]:
        """Merge the folder ``source`` into ``target`` and return the newly added names."""
        target_names = set(self._files.names(target))
        source_names = self._files.names(source)
        for name in sorted(source_names, key=lambda name: name.startswith("_")):
            move = self._move_in if name in target_names else self._files.move
            move(f"{source}/{name}", f"{target}/{name}".lstrip("/"))
        return [name for name in source_names if name not in target_names]


def list_obsolete_folders(spark: SparkSession, folder: str) -> list[str]:
    """List a table's replaced and abandoned writes from earlier runs. They are never read again."""
    return [
        f"{folder}/{_REPLACED_DIR}/{name}"
        for name in Folder(spark, folder).names(_REPLACED_DIR)
    ]
