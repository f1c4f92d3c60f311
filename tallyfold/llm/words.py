"""Vectorised word tokenisation and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyfold.llm.batches import lengths_to_offsets, concat_ranges

# A translation table maps each UTF-8 byte to its normalised form. Spaces delimit words.
_ALL_BYTES = [bytes([value]) for value in range(256)]
# Splits on ASCII whitespace and lowercases A-Z.
WHITESPACE_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _ALL_BYTES
)
# Also splits on ASCII punctuation and control characters.
ALPHANUMERIC_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" "
    for byte in _ALL_BYTES
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Words are hashed in 8-byte blocks. The few that exceed ``_MAX_BLOCKS`` are hashed individually.
_BLOCK, _MAX_BLOCKS = 8, 4
_PREFIX_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(_BLOCK + 1)], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts as byte ranges in ``data``, with word ``counts`` per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def stems(self, max_bytes: int) -> TokenizedTexts:
        """Return the words truncated to ``max_bytes``."""
        return replace(self, lengths=np.minimum(self.lengths, max_bytes))

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        lengths = self.lengths[indices]
        offsets = pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32))
        data = pa.py_buffer(self.data[concat_ranges(self.starts[indices], lengths)])
        return pa.StringArray.from_buffers(len(indices), offsets, data)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        blocks = np.ndarray(len(self.data) - _BLOCK + 1, "<u8", self.data, strides=(1,))
        hashes = self.lengths.view(np.uint64) * _HASH_MULTIPLIER
        pending = slice(None)
        for offset in range(0, _MAX_BLOCKS * _BLOCK, _BLOCK):
            byte_masks = _PREFIX_BYTE_MASKS.take(
                self.lengths[pending] - offset, mode="clip"
            )
            block = blocks[self.starts[pending] + offset] & byte_masks
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = np.flatnonzero(self.lengths > offset + _BLOCK)
        long_words = zip(self.starts[pending], self.lengths[pending])
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[start : start + n])
            for start, n in long_words
        ]
        return hashes


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Normalise ``texts`` with ``translation_table`` and split into words. Nulls count as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    text_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    joined = b"".join([terminated.buffers()[2][: text_offsets[-1]], b" " * _BLOCK])
    data = np.frombuffer(joined.translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return TokenizedTexts(
        data, starts, ends - starts, np.diff(np.searchsorted(starts, text_offsets))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer, so that similar inputs give dissimilar outputs."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return values ^ (values >> 32)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, in order of start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.full(n_windows, window_size, np.uint64)
    for offset in range(window_size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def hash_ngrams(
    hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes built from word ``hashes``, and the n-gram count of each text.

    A non-empty text with fewer than ``n`` words produces one n-gram.
    """
    offsets = lengths_to_offsets(word_counts + n - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = hashes
    ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    return (
        rolling_hashes(padded, n)[concat_ranges(offsets[:-1], ngram_counts)],
        ngram_counts,
    )
