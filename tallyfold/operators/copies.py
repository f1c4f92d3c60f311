"""Deduplicates records that a source delivers more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tallyfold.operators.joins import lookup_join
from tallyfold.sources.scratch import materialize

_DUPLICATES_PER_BLOCK = 100_000


def deduplicate_by_id(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``id``, selecting only ``id`` and ``columns`` if any are given.

    Rows with the same id are identical, so a plain distinct is enough: each task drops its local
    duplicates before the shuffle, no matter how often a row was delivered.
    """
    return (df.select("id", *columns) if columns else df).distinct()


def filter_new_records(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row for each ``id`` in ``df`` that is not in the much larger ``stored``.

    An anti join cannot broadcast its left side. Filtering ``stored`` to the incoming ids first
    lets Spark broadcast a small batch and avoid shuffling the stored rows. A large batch is
    shuffled once, by id, for both the deduplication and the join.
    """
    incoming = df.dropDuplicates(["id"])
    existing_ids = stored.select("id").join(
        df.select("id").distinct(), "id", "left_semi"
    )
    return incoming.join(existing_ids, "id", "left_anti")


def subtract_stored_records(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the multiset difference, by ``id``, of ``df`` minus the much larger ``stored``."""
    incoming_counts = materialize(df.groupBy("id").agg(count("*").alias("_sent")))
    stored_counts = (
        lookup_join(stored.select("id"), incoming_counts, "id")
        .groupBy("id", "_sent")
        .count()
    )
    missing_counts = materialize(
        stored_counts.select("id", (col("_sent") - col("count")).alias("_lacking"))
    )
    if missing_counts.isEmpty():
        return df
    new_records = lookup_join(df, missing_counts, "id", "left_anti")
    partially_stored = deduplicate_by_id(
        lookup_join(df, missing_counts.filter(col("_lacking") > 0), "id")
    )
    return materialize(
        new_records.unionByName(repeated(partially_stored, "_lacking")).select(
            *df.columns
        )
    )


def repeated(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times and drop that column. Counts must be positive."""
    block_ends = explode(sequence(count_col, lit(1), lit(-_DUPLICATES_PER_BLOCK)))
    block_positions = explode(
        sequence(lit(1), least(count_col, lit(_DUPLICATES_PER_BLOCK)))
    )
    return (
        df.withColumn(count_col, block_ends)
        .withColumn(count_col, block_positions)
        .drop(count_col)
    )
