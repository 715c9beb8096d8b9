"""A cache from words to token ids, with vectorized lookups.

A corpus has a word every few bytes, so even one Python dictionary lookup per word would dominate
the processing time.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np

from cartwright.llm.arrays import concat_ranges

SLOT_BITS = 21
_KEY_BYTES = 23
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class WordTable:
    """A fixed-size hash table with linear probing that is cleared when it fills up.

    Each slot has four integers. Three store a short word and its length, so matches are exact. The
    fourth locates the word's token ids in a pool. Longer words are re-encoded on every lookup.
    """

    def __init__(self, encode: Callable[[bytes], Sequence[int]]):
        self._encode, self._bits = encode, SLOT_BITS
        self._clear()

    def ids(
        self, text: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Return the concatenated token ids of the given words, and the token count per word."""
        padded = text + bytes(_KEY_BYTES + 1)
        batch_size = len(self._slots) // 64
        parts = [(np.empty(0, "<u4"), np.empty(0, np.int64))]
        for i in range(0, len(starts), batch_size):
            if self._filled > 0.6 * len(self._slots) or self._pooled > 8 * len(
                self._slots
            ):
                self._clear()
            spans = self._spans(
                padded, starts[i : i + batch_size], lengths[i : i + batch_size]
            )
            offsets, counts = spans >> 32, spans & 0xFFFFFFFF
            parts.append((self._pool[concat_ranges(offsets, offsets + counts)], counts))
        return [np.concatenate(part) for part in zip(*parts)]

    def _clear(self) -> None:
        self._slots, self._pool = np.zeros((1 << self._bits, 4), np.uint64), np.empty(
            0, "<u4"
        )
        self._filled = self._pooled = 0

    def _spans(
        self, text: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each word's span in the token pool, encoding and adding any cache misses."""

        def encode_words(words: np.ndarray) -> np.ndarray:
            bounds = zip(starts[words].tolist(), lengths[words].tolist())
            return self._add_to_pool(
                text[start : start + length] for start, length in bounds
            )

        uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        keys = [
            uint64_view[starts + offset]
            & _LOW_BYTE_MASKS[np.clip(lengths - offset, 0, 8)]
            for offset in (0, 8, 16)
        ]
        keys[2] |= lengths.astype(np.uint64) << 56
        hashes = (
            (keys[2] * _HASH_MULTIPLIER + keys[1]) * _HASH_MULTIPLIER + keys[0]
        ) * _HASH_MULTIPLIER
        spans = np.empty(len(starts), np.uint64)
        is_long = lengths > _KEY_BYTES
        spans[is_long] = encode_words(is_long)

        pending = np.flatnonzero(~is_long)
        slot_indices = (hashes[pending] >> 64 - self._bits).view(np.int64)
        while pending.size:
            entries = self._slots.take(slot_indices, axis=0)
            misses = np.flatnonzero(entries[:, 2] == 0)
            new_slots, first_indices = np.unique(
                slot_indices[misses], return_index=True
            )
            new_words = pending[misses[first_indices]]
            self._slots[new_slots] = np.stack(
                [*(key[new_words] for key in keys), encode_words(new_words)], axis=1
            )
            self._filled += len(new_words)
            entries[misses] = self._slots[slot_indices[misses]]
            spans[pending] = entries[:, 3]
            is_collision = np.any(
                [entries[:, i] != key[pending] for i, key in enumerate(keys)], axis=0
            )
            pending, slot_indices = pending[is_collision], (
                slot_indices[is_collision] + 1
            ) % len(self._slots)
        return spans.view(np.int64)

    def _add_to_pool(self, words: Iterable[bytes]) -> np.ndarray:
        """Encode words into the pool and return their spans, packed as `start << 32 | count`."""
        encoded = list(map(self._encode, words))
        counts = np.fromiter(map(len, encoded), np.uint64)
        start, self._pooled = self._pooled, self._pooled + int(counts.sum())
        if self._pooled > len(self._pool):
            self._pool = np.resize(self._pool, 2 * self._pooled)
        self._pool[start : self._pooled] = np.fromiter(
            chain.from_iterable(encoded), "<u4"
        )
        return (start + np.cumsum(counts) - counts) << 32 | counts
