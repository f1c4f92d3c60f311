"""SparkSession setup for ledger jobs, with helpers for config isolation and concurrency."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results, so the library also works with externally created sessions.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tallyfold").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a cloned session with ``settings`` applied, so other queries are unaffected."""
    spark = df.sparkSession
    view_name = f"tallyfold_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        for key, value in settings.items():
            cloned_session.conf.set(key, value)
        return cloned_session.table(view_name)
    finally:
        # Unlike the public dropTempView API, this does not uncache ``df``.
        spark._jsparkSession.sessionState().catalog().dropTempView(view_name)


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a cloned session that deletes shuffle files after each action."""
    return with_settings(
        df, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` from a cloned session to ``spark``, so the original settings apply."""
    view_name = f"tallyfold_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Any], Any],
    items: Iterable,
    concurrency: int = 4,
) -> list:
    """Apply ``func`` to each item in a thread pool, so small stages do not leave executors idle."""
    with ThreadPoolExecutor(concurrency) as pool:
        # Each call inherits its own copy of the caller's job group and scheduler pool properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
