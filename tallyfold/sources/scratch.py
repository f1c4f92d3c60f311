"""Materialize intermediate DataFrames to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch folders created in the current thread's innermost cleanup scope.
_tracked_scratch_folders: ContextVar[list[str]] = ContextVar("made_on_the_way")


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location`` on any storage backend."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may have no checkpoint folder at all, and then gets a temporary one.
    """
    if configured_folder := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return configured_folder
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfold-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in shared storage, deleted no later than application exit."""
    folder = f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _tracked_scratch_folders.get([]).append(folder)
    return folder


def resolve_job_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return the job's output path under ``output_dir``, or under a new scratch folder if unset."""
    return f"{output_dir or create_scratch_folder(spark)}/{job_name}"


def format_folder_timestamp(timestamp: datetime) -> str:
    """Format ``timestamp`` as a folder name, removing colons because Hadoop paths disallow them."""
    return timestamp.isoformat().replace(":", "")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch folder as Parquet and read them back to truncate their lineage.

    Unlike an RDD checkpoint, Parquet allows downstream column pruning and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_clean_up(
    func: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize ``func(*args)``, then remove the scratch folders created by ``func``.

    This limits a multi-step job's scratch storage to the intermediate data of its current step.
    """
    created_folders: list[str] = []
    token = _tracked_scratch_folders.set(created_folders)
    try:
        df = func(*args)
    finally:
        _tracked_scratch_folders.reset(token)
    materialized_df = materialize(df)
    _remove_folders(df.sparkSession, created_folders)
    return materialized_df


@contextmanager
def temporarily_materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, such as a streaming micro-batch."""
    with scratch_scope(rows.sparkSession):
        yield materialize(rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch folders created inside a ``with`` block and remove them on exit."""
    created_folders: list[str] = []
    token = _tracked_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _tracked_scratch_folders.reset(token)
        _remove_folders(spark, created_folders)


def _remove_folders(spark: SparkSession, folders: Sequence[str]) -> None:
    for folder in folders:
        file_system, path = hadoop_path(spark, folder)
        if file_system.delete(path, True):
            file_system.cancelDeleteOnExit(path)
