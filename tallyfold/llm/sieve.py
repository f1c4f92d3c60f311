"""A size-bounded Bloom filter for dropping non-matching rows before a join's shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, shiftrightunsigned, xxhash64

# 16 MB. False positives increase as the filter fills up, but there are never false negatives.
MAX_CELLS = 1 << 21
_BLOCKS_PER_HASH = 4
_BIT_SHIFTS = (0, 6, 12)
_BLOCK_SHIFT = 18


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. Each hash sets three bits in a single 64-bit block (cell)."""

    cells: Broadcast[np.ndarray]

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        hashes = hashes.view(np.uint64)
        blocks = self.cells.value[(hashes >> _BLOCK_SHIFT) % len(self.cells.value)]
        return np.all(
            [(blocks >> ((hashes >> shift) & 63)) & 1 for shift in _BIT_SHIFTS], axis=0
        )


def build_bloom_filter(hashes: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a single column of 64-bit hashes. Scans the input twice."""
    num_blocks = min(MAX_CELLS, _BLOCKS_PER_HASH * hashes.count() + 1)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_blocks = (
        hashes.toDF("hash")
        .groupBy((shiftrightunsigned("hash", _BLOCK_SHIFT) % num_blocks).alias("cell"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return BloomFilter(
        hashes.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))
    )


def approx_isin(value: Column, wanted: DataFrame) -> Column:
    """Test whether ``value`` is in the single column of ``wanted``, with rare false positives."""
    bloom_filter = build_bloom_filter(wanted.select(xxhash64(*wanted.columns)))

    def might_contain(batch: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.passes(batch.to_numpy()))

    return arrow_udf(might_contain, "boolean")(xxhash64(value))
