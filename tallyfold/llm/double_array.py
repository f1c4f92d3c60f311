"""A double-array trie (Aoe, 1989) that is built and traversed one level at a time."""

from __future__ import annotations

import numpy as np

ROOT = 0
FREE_SLOT = -1
_CANDIDATES_PER_ATTEMPT = 32


class DoubleArrayTrie:
    """A trie over non-negative integer labels, stored in two arrays with one slot per node.

    The child of ``state`` for ``label`` is ``base[state] + label``, provided ``check`` at that slot
    equals ``state``. ``check`` therefore also holds each node's parent.
    """

    def __init__(self) -> None:
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, ROOT, np.int64)
        # No slot before _first_hole is free. Sibling groups are never tried before _first_roomy.
        self._first_hole = self._first_roomy = 1

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each state's child for the corresponding label, or ``FREE_SLOT`` if it has none."""
        slots = self.base[states] + labels
        in_bounds = (slots > ROOT) & (slots < len(self.check))
        return np.where(
            in_bounds & (self.check.take(slots, mode="clip") == states),
            slots,
            FREE_SLOT,
        )

    def branch(self, states: np.ndarray, labels: np.ndarray) -> None:
        """Insert all children of the leaf ``states``. Duplicate (state, label) pairs are allowed.

        Sibling groups are placed first-fit, and nodes without siblings fill the remaining gaps.
        """
        alphabet_size = int(labels.max()) + 1
        states, labels = np.divmod(
            np.unique(states * alphabet_size + labels), alphabet_size
        )
        parents, starts, sizes = np.unique(
            states, return_index=True, return_counts=True
        )
        is_branching = sizes > 1
        for parent, start, size in zip(
            parents[is_branching], starts[is_branching], sizes[is_branching]
        ):
            child_labels = labels[start : start + size]
            self._first_roomy = self._fit(child_labels - child_labels[0])
            self.base[parent] = self._first_roomy - child_labels[0]
            self.check[self.base[parent] + child_labels] = parent
        if not is_branching.all():
            slots = self._free_slots(self._first_hole, np.count_nonzero(~is_branching))
            self.base[parents[~is_branching]] = slots - labels[starts[~is_branching]]
            self.check[slots] = parents[~is_branching]
            self._first_hole = slots[-1] + 1

    def _fit(self, offsets: np.ndarray) -> int:
        """Find a start slot such that the slots at all ``offsets`` from it are free."""
        start = max(self._first_roomy, self._first_hole)
        while True:
            candidates = self._free_slots(start, _CANDIDATES_PER_ATTEMPT)
            self._reserve(candidates[-1] + offsets[-1] + 1)
            fits = (self.check[candidates[:, None] + offsets] == FREE_SLOT).all(axis=1)
            if fits.any():
                return candidates[fits.argmax()]
            # Skip further for larger sibling groups to keep the search cost linear in the array size.
            start = candidates[-1] + len(offsets) - 1

    def _free_slots(self, start: int, count: int) -> np.ndarray:
        span = count
        while True:
            self._reserve(start + span)
            free = np.flatnonzero(self.check[start : start + span] == FREE_SLOT)
            if len(free) >= count:
                return start + free[:count]
            span *= 2

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            extra_slots = max(size - len(self.check), len(self.check) // 2)
            self.base = np.concatenate([self.base, np.zeros(extra_slots, np.int64)])
            self.check = np.concatenate([self.check, np.full(extra_slots, FREE_SLOT)])
