"""Process Spark columns with NumPy in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 1 << 19


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole strings, each up to about ``SLICE_BYTES`` plus one string."""
    byte_lengths = pc.binary_length(values).fill_null(0).to_numpy()
    split_indices = (
        np.flatnonzero(np.diff(lengths_to_offsets(byte_lengths)[:-1] // SLICE_BYTES))
        + 1
    )
    for start, end in pairwise([0, *split_indices, len(values)]):
        yield values[start:end]


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, result_type: str
) -> Column:
    """Apply ``func`` to each slice of a string or binary ``column`` using an Arrow UDF."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch_slice) for batch_slice in iter_slices(batch)]
        )

    return arrow_udf(process_batch, result_type)(column)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate every ``range(start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per argument."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
