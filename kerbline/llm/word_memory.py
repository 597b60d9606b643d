"""A per-worker cache from words to token ids, with a fixed memory limit.

Words and ids are stored in one flat buffer and looked up with vectorized operations. This uses about a third of the
memory of a ``dict`` of Python objects, so more words fit in the cache, and avoids per-word interpreter overhead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.batches import strings_to_buffers, expand_ranges

# Per-entry overhead on top of the word and its ids: two offsets, a hash and a share of the hash table slots.
BYTES_PER_ENTRY = 32
_WEIGHTS = np.random.default_rng(0).integers(1 << 63, size=256)


class WordCache:
    """A hash map of binary keys and values that evicts its newest entries when it would exceed ``limit`` bytes."""

    def __init__(self, limit: int):
        self.limit = limit
        self.count = 0
        max_entries = limit // BYTES_PER_ENTRY
        self.data = np.empty(limit, np.uint8)
        self.bounds = np.zeros(2 * max_entries + 1, np.int64)
        self.hashes = np.zeros(max_entries + 1, np.int64)
        self.slots = np.full(max_entries + 1, -1, np.int32)

    @property
    def used_bytes(self) -> int:
        """The number of bytes in use, including per-entry overhead."""
        return int(self.bounds[2 * self.count]) + BYTES_PER_ENTRY * self.count

    def get(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, or null on a cache miss. Keys are compared to rule out hash collisions."""
        entries = self.slots[self._slots_of(_hashes(words))]
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        cached = pa.Array.from_buffers(pa.large_binary(), 2 * self.count, buffers)
        pairs = cached.take(
            pa.array(
                (2 * entries[:, None] + [0, 1]).ravel(), mask=np.repeat(entries < 0, 2)
            )
        )
        key_indices = 2 * np.arange(len(words))
        return pairs.take(
            pc.if_else(pc.equal(pairs.take(key_indices), words), key_indices + 1, None)
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Insert as many of the new words as fit within the limit."""
        data, offsets = strings_to_buffers(
            pa.concat_arrays([words, ids]).take(
                np.arange(2 * len(ids)).reshape(2, -1).T.ravel()
            )
        )
        sizes = _cumulative_sizes(offsets)
        if self.used_bytes + sizes[-1] > self.limit:
            # Frequent words tend to be cached early, so evict the newest entries.
            self.count = (
                _cumulative_sizes(self.bounds[: 2 * self.count + 1]).searchsorted(
                    0.8 * self.limit, "right"
                )
                - 1
            )
            self.slots[self.slots >= self.count] = -1
        num_added = sizes.searchsorted(self.limit - self.used_bytes, "right") - 1
        first_entry = self.count
        start_offset = self.bounds[2 * self.count]
        hashes = _hashes(words[:num_added])
        self.count += num_added
        self.data[start_offset : start_offset + offsets[2 * num_added]] = data[
            : offsets[2 * num_added]
        ]
        self.bounds[2 * first_entry : 2 * self.count + 1] = (
            start_offset + offsets[: 2 * num_added + 1]
        )
        self.hashes[first_entry : self.count] = hashes
        # If two new words collide on a slot, one is overwritten and is cached again on its next occurrence.
        self.slots[self._slots_of(hashes)] = np.arange(first_entry, self.count)

    def _slots_of(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's slot by linear probing, or the first empty slot if the hash is absent."""
        slots = hashes % len(self.slots)
        pending = np.arange(len(hashes))
        while len(pending):
            entries = self.slots[slots[pending]]
            pending = pending[
                (entries >= 0) & (self.hashes[entries] != hashes[pending])
            ]
            slots[pending] = (slots[pending] + 1) % len(self.slots)
        return slots


def _cumulative_sizes(offsets: np.ndarray) -> np.ndarray:
    """Return the cumulative entry sizes in bytes, starting at 0, given the offsets of their words and ids."""
    return offsets[::2] + BYTES_PER_ENTRY * np.arange(len(offsets) // 2 + 1)


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = strings_to_buffers(words)
    byte_positions = expand_ranges(
        np.zeros(len(words), np.int64), np.diff(offsets)
    ).astype(np.uint8)
    prefix_sums = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_WEIGHTS[byte_positions] * data, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets]) + np.diff(offsets)
