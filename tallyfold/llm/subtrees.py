"""The lower levels of a signature tree: two subtrees of bounded size, traversed within one task.

Here a bitmap has one bit for each token that two or more of the sets at hand contain. It has no
collisions, so at the leaves the bound on the overlap is the exact size of the intersection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

_FANOUT = 4
_BITMAP_WORDS_PER_BATCH = 1 << 17


def meets_jaccard_threshold(overlap, left_size, right_size, threshold: Fraction):
    """Whether sets of these sizes with this overlap reach the threshold; on arrays or columns."""
    union = left_size + right_size - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


def link_members(
    members: pa.StructArray,
    sets: Sequence[np.ndarray],
    left_count: int,
    threshold: Fraction,
) -> pa.RecordBatch:
    """Link the first ``left_count`` members with the rest, or with each other if there is no rest.

    Each linked member gives one row, however many links it has: its ``digest`` and ``doc_id``, the
    number of documents it ``links`` to here, and as ``root`` the smallest id it is connected to.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    leaves = _TreeLevel(_build_bitmaps(np.concatenate(sets), sizes), sizes, sizes)
    if left_count == len(members):
        a, b = _find_candidate_node_pairs(leaves, leaves, threshold)
    else:
        a, b = _find_candidate_node_pairs(
            leaves[:left_count], leaves[left_count:], threshold
        )
        b += left_count

    # A pair that meets in several trees belongs to the first of them.
    earlier = members.field("earlier_trees")
    trees = earlier.flatten().to_numpy(zero_copy_only=False)
    met = _build_bitmaps(trees, earlier.value_lengths().to_numpy())
    owned = (a != b) & (_common_bits(met, a, met, b) == 0)
    ends = np.concatenate([a[owned], b[owned]])
    partners = np.concatenate([b[owned], a[owned]])

    links = np.bincount(
        ends, members.field("copies").to_numpy()[partners], len(members)
    )
    ids = members.field("doc_id")
    by_id = np.argsort(ids.to_numpy(zero_copy_only=False))
    rank = np.argsort(by_id)
    rows = {
        "digest": members.field("digest"),
        "doc_id": ids,
        "root": ids.take(
            by_id[_find_component_roots(rank[ends], rank[partners], len(members))[rank]]
        ),
        "links": links.astype(np.int64),
    }
    return pa.record_batch(rows).filter(links > 0)


@dataclass(frozen=True)
class _TreeLevel:
    """One level of a tree: per node, the OR of its sets' bitmaps and the range of their sizes."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def __getitem__(self, part: slice) -> _TreeLevel:
        return _TreeLevel(self.bitmaps[part], self.smallest[part], self.largest[part])

    def parents(self) -> _TreeLevel:
        first_children = np.arange(0, len(self), _FANOUT)
        return _TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, first_children),
            np.minimum.reduceat(self.smallest, first_children),
            np.maximum.reduceat(self.largest, first_children),
        )


def _find_candidate_node_pairs(
    left: _TreeLevel, right: _TreeLevel, threshold: Fraction
) -> Sequence[np.ndarray]:
    """The pairs of nodes that may hold a link. Only children of such pairs are ever looked at."""
    if max(len(left), len(right)) <= _FANOUT:
        above_a = above_b = np.zeros(1, np.int64)
    else:
        above = left.parents()
        above_a, above_b = _find_candidate_node_pairs(
            above, above if left is right else right.parents(), threshold
        )
    step_a, step_b = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    a = np.add.outer(above_a * _FANOUT, step_a).ravel()
    b = np.add.outer(above_b * _FANOUT, step_b).ravel()
    exists = (a <= b if left is right else a < len(left)) & (b < len(right))
    a, b = a[exists], b[exists]

    common = _common_bits(left.bitmaps, a, right.bitmaps, b)
    overlap = np.minimum(common, np.minimum(left.largest[a], right.largest[b]))
    alive = meets_jaccard_threshold(
        overlap, left.smallest[a], right.smallest[b], threshold
    )
    return a[alive], b[alive]


def _build_bitmaps(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of bits for each set, with a bit for each value that is in more than one set."""
    codes = pd.factorize(values)[0]
    is_shared = np.bincount(codes) > 1
    kept = is_shared[codes]
    bits = (np.cumsum(is_shared) - 1)[codes[kept]]
    owners = np.repeat(np.arange(len(sizes)), sizes)[kept]
    width = is_shared.sum() // 64 + 1
    words = np.zeros(len(sizes) * width, np.int64)
    np.add.at(words, owners * width + bits // 64, 1 << bits % 64)
    return words.view(np.uint64).reshape(len(sizes), width)


def _common_bits(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """For each pair of rows ``a`` and ``b``, how many bits are set in both."""
    counts = np.empty(len(a), np.int64)
    step = _BITMAP_WORDS_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(a), step):
        part = slice(start, start + step)
        counts[part] = np.bitwise_count(left[a[part]] & right[b[part]]).sum(axis=1)
    return counts


def _find_component_roots(
    ends: np.ndarray, partners: np.ndarray, count: int
) -> np.ndarray:
    """For each member, the first one that it is connected to. Links are given both ways."""
    roots = np.arange(count)
    while (roots[ends] != roots[partners]).any():
        np.minimum.at(roots, roots[ends], roots[partners])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
