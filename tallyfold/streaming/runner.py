"""Helpers for writing streams to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfold.session import with_settings
from tallyfold.sources.scratch import temporarily_materialized
from tallyfold.sources.shards import ShardedTable
from tallyfold.sources.store import StoredTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint only each batch's changes, and use one join store per partition instead of four.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamJob:
    """Running streaming queries and their result table."""

    queries: Sequence[StreamingQuery]
    table: StoredTable

    def result(self) -> DataFrame:
        """Wait for the queries to terminate, then read the table. If one fails, all are stopped."""
        active_queries = list(self.queries)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job on the same folder resumes from its checkpoint."""
        for query in self.queries:
            query.stop()


def build_checkpointed_writer(
    df: DataFrame, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a writer triggered every ``trigger_interval``, or with ``availableNow`` if unset."""
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def with_rocksdb_state_store(df: DataFrame) -> DataFrame:
    """Return ``df`` with the RocksDB state store, unless its session already sets a provider."""
    configured_provider = df.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    return df if configured_provider else with_settings(df, _ROCKSDB_SETTINGS)


def start_append_stream(
    df: DataFrame, folder: str, trigger_interval: str | None
) -> StreamJob:
    """Append the stream ``df`` to a table. Spark's file sink guarantees exactly-once writes."""
    table = StoredTable(df.sparkSession, folder, df.schema)
    writer = build_checkpointed_writer(
        with_rocksdb_state_store(df), f"{folder}/_checkpoint", trigger_interval
    )
    return StreamJob([writer.start(folder, format="parquet")], table)


def start_upsert_stream(
    updates: DataFrame,
    table: ShardedTable,
    merge_keys: Sequence[str],
    trigger_interval: str | None,
    keep: Column | None = None,
) -> StreamJob:
    """Upsert a stateful stream into ``table``, retaining only the rows that satisfy ``keep``.

    A batch contains all rows for each ``merge_keys`` value it changes, so replays are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.note.get("batch", batch_id) > batch_id:
            raise RuntimeError(f"{table.folder} is ahead of its stream's checkpoint")
        # Evaluating a batch makes Spark commit its state, so materialize it to do that only once.
        with temporarily_materialized(batch_df) as materialized_df:
            table.upsert(materialized_df, merge_keys, keep, batch=batch_id)

    writer = build_checkpointed_writer(
        updates, f"{table.folder}/_checkpoint", trigger_interval
    )
    return StreamJob(
        [writer.outputMode("update").foreachBatch(upsert_batch).start()], table
    )
