"""MinHash band keys for the paragraphs and sliding windows of a batch of texts."""

import math
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_BASE = 0x9E3779B97F4A7C15


class LshBanding(NamedTuple):
    """LSH parameters: two sets collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 48) -> Self:
        """Return the most selective banding that achieves `recall` for pairs at `similarity`."""
        for rows in range(max_hashes, 0, -1):
            match_prob = similarity**rows
            bands = (
                1
                if match_prob >= recall
                else math.ceil(math.log1p(-recall) / math.log1p(-match_prob))
            )
            if bands * rows <= max_hashes:
                break
        return cls(bands, rows)

    def recall(self, similarity: float) -> float:
        """Return the collision probability of two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class KeyedSpans(NamedTuple):
    """Half-open word spans [start, stop), each with one band key."""

    starts: np.ndarray
    stops: np.ndarray
    keys: np.ndarray


class WordBatch:
    """The concatenated words of UTF-8 texts, split on ASCII whitespace and ASCII-lowercased."""

    def __init__(self, texts: Sequence[bytes]):
        lines_by_text = [text.lower().split(b"\n") for text in texts]
        words_by_line = [line.split() for line in chain.from_iterable(lines_by_text)]
        self.line_starts = np.cumsum([0, *map(len, words_by_line)])
        self.text_starts = self.line_starts[np.cumsum([0, *map(len, lines_by_text)])]
        hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words_by_line)), np.uint64
        )
        self.count = len(hashes)
        self._sums = np.zeros(self.count + 1, np.uint64)
        np.cumsum(hashes * _powers(_HASH_BASE, self.count), out=self._sums[1:])
        self._unshift = _powers(pow(_HASH_BASE, -1, 1 << 64), self.count)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.text_starts, positions, side="right") - 1

    def span_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of the words in each span."""
        return _mix64((self._sums[stops] - self._sums[starts]) * self._unshift[starts])

    def shingles(
        self, size: int, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the hash of every shingle of `size` consecutive words."""
        starts = np.arange(start, (self.count if stop is None else stop) - size + 1)
        return self.span_hashes(starts, starts + size)

    def line_borders(self, start: int, stop: int) -> np.ndarray:
        """Return the offsets from `start` of a paragraph's non-blank lines and of its end."""
        first, last = np.searchsorted(self.line_starts, [start, stop])
        return np.unique(self.line_starts[first : last + 1] - start).astype(np.int32)

    def paragraph_bands(
        self, min_words: int, shingle_words: int, banding: LshBanding
    ) -> KeyedSpans:
        """Return one span per signature band for each paragraph of at least `min_words` words.

        A paragraph is a single line of at least that length, or a maximal run of consecutive
        shorter lines within one text.
        """
        long_lines = np.flatnonzero(np.diff(self.line_starts) >= min_words)
        breaks = np.union1d(
            self.text_starts, self.line_starts[np.r_[long_lines, long_lines + 1]]
        )
        is_long = np.diff(breaks) >= min_words
        starts = breaks[:-1][is_long]
        stops = breaks[1:][is_long]
        shingles = np.append(self.shingles(shingle_words), np.uint64(0))
        boundaries = np.stack([starts, stops - shingle_words + 1], axis=1).ravel()
        multipliers = (
            _mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)) | 1
        )
        keys = np.zeros((banding.bands, len(starts)), np.uint64)
        for i, multiplier in enumerate(multipliers):
            minhashes = np.minimum.reduceat(shingles * multiplier, boundaries)[::2]
            keys[i // banding.rows] = _mix64(keys[i // banding.rows] + minhashes)
        return KeyedSpans(
            np.tile(starts, banding.bands), np.tile(stops, banding.bands), keys.ravel()
        )

    def window_bands(self, window_words: int, shingle_words: int) -> KeyedSpans:
        """Key each sliding window of `window_words` words by a single-row band.

        Adjacent windows with the same key are merged into one span. Sliding a window by one word
        rarely changes its MinHash, so there are few spans.
        """
        minhashes = self.shingles(shingle_words)
        covered = shingle_words
        while step := min(covered - shingle_words + 1, window_words - covered):
            minhashes = np.minimum(minhashes[:-step], minhashes[step:])
            covered = covered + step
        text_ends = np.repeat(self.text_starts[1:], np.diff(self.text_starts))
        starts = np.flatnonzero(np.arange(self.count) + window_words <= text_ends)
        keys = minhashes[starts]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) != 1) | (keys[1:] != keys[:-1])
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        return KeyedSpans(
            starts[is_first], starts[is_last] + window_words, keys[is_first]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
