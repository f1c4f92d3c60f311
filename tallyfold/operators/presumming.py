"""Map-side pre-aggregation to reduce skew in streaming operators with no partial aggregate.

Spark partially aggregates rows before the shuffle for streaming aggregations, but not for joins,
deduplication or keyed state. These stateless operators do so within each Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Keep one row per ``id`` within each Arrow batch."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["id"].unique(), batch["id"]))

    return df.mapInArrow(deduplicate, df.schema)


def preaggregate_batches(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Aggregate ``measures`` (``sum``, ``min`` or ``max``) per batch, grouped by all other columns."""
    keys = [name for name in df.columns if name not in measures]
    result_cols = [
        f"{name}_{measures[name]}" if name in measures else name for name in df.columns
    ]

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            aggregated = groups.aggregate(list(measures.items())).select(result_cols)
            yield from aggregated.rename_columns(batch.schema.names).cast(
                batch.schema
            ).to_batches()

    return df.mapInArrow(aggregate, df.schema)
