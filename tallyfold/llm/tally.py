"""Exact corpus-wide counts of 64-bit keys, at a scale of roughly one key per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyfold.llm.batches import to_list_array, iter_slices
from tallyfold.llm.words import mix64
from tallyfold.operators.sizing import estimate_size_bytes, get_shuffle_parallelism

_KEYS_PER_FLUSH = 1 << 22
_INPUT_BYTES_PER_BUCKET = 1 << 20
_MAX_BUCKETS = 1 << 30


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], at_least: int = 1
) -> DataFrame:
    """Return ``key`` and ``count`` for each extracted key that occurs ``at_least`` times or more.

    ``df`` has a single string or binary column. Map-side aggregation keeps frequent keys from
    skewing the shuffle, and tasks emit one list per bucket instead of one row per key. The number
    of buckets scales with the input, so their size stays bounded.
    """
    num_buckets = _estimate_bucket_count(df)

    def count_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences in _iter_buffered_keys(batches, extract_keys):
            keys, counts = np.unique(occurrences, return_counts=True)
            yield _group_by_bucket(mix64(keys), num_buckets, counts, keys=keys)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        flat = pa.table(
            {name: pc.list_flatten(bucket[name]) for name in ("keys", "counts")}
        )
        sums = flat.group_by("keys", use_threads=False).aggregate([("counts", "sum")])
        totals = pa.table({"key": sums["keys"], "count": sums["counts_sum"]})
        return totals.filter(pc.greater_equal(totals["count"], at_least))

    partial_counts = df.mapInArrow(
        count_locally, "bucket int, keys array<long>, counts array<int>"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "key long, count long"
    )


def count_key_pairs(
    df: DataFrame, extract_pairs: Callable[[pa.Array], np.ndarray], at_least: int = 1
) -> DataFrame:
    """Like ``count_keys``, for key pairs. Returns ``key``, ``first``, ``second`` and ``count``."""
    num_buckets = _estimate_bucket_count(df)

    def count_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _iter_buffered_keys(batches, extract_pairs):
            keys, indices, counts = np.unique(
                hash_key_pairs(*pairs.T), True, return_counts=True
            )
            # Sort so that equal keys are adjacent, which improves shuffle compression.
            order = np.argsort(pairs[indices, 1])
            first, second = pairs[indices[order]].T
            yield _group_by_bucket(
                keys[order], num_buckets, counts[order], first=first, second=second
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        key_cols = ["first", "second"]
        flat = pa.table(
            {name: pc.list_flatten(bucket[name]) for name in (*key_cols, "counts")}
        )
        sums = flat.group_by(key_cols, use_threads=False).aggregate([("counts", "sum")])
        sums = sums.filter(pc.greater_equal(sums["counts_sum"], at_least))
        first, second = (sums[name].to_numpy() for name in key_cols)
        key = hash_key_pairs(first, second).view(np.int64)
        return pa.table(
            {"key": key, "first": first, "second": second, "count": sums["counts_sum"]}
        )

    partial_schema = (
        "bucket int, first array<long>, second array<long>, counts array<int>"
    )
    grouped = df.mapInArrow(count_locally, partial_schema).groupBy("bucket")
    return grouped.applyInArrow(
        merge_counts, "key long, first long, second long, count long"
    )


def hash_key_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of keys."""
    return mix64(mix64(~first.view(np.uint64)) + second.view(np.uint64))


def _estimate_bucket_count(df: DataFrame) -> int:
    num_buckets = max(
        estimate_size_bytes(df) // _INPUT_BYTES_PER_BUCKET,
        4 * get_shuffle_parallelism(df),
    )
    return min(num_buckets, _MAX_BUCKETS)


def _iter_buffered_keys(
    batches: Iterator[pa.RecordBatch], extract_keys: Callable[[pa.Array], np.ndarray]
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        for chunk in iter_slices(batch.column(0)):
            buffer.append(extract_keys(chunk).view(np.uint64))
            if sum(keys.size for keys in buffer) >= _KEYS_PER_FLUSH:
                flushed_keys, buffer = np.concatenate(buffer), []
                yield flushed_keys
    if buffer:
        yield np.concatenate(buffer)


def _group_by_bucket(
    hashes: np.ndarray, num_buckets: int, counts: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, lengths = np.unique(
        bucket_ids.astype(np.int32), return_counts=True
    )
    return pa.record_batch(
        {
            "bucket": nonempty_buckets,
            **{
                name: to_list_array(keys[order].view(np.int64), lengths)
                for name, keys in columns.items()
            },
            "counts": to_list_array(counts[order].astype(np.int32), lengths),
        }
    )
